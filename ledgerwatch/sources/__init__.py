"""Readers for input tables, landed pull files and the watchlist."""
