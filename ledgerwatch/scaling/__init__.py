"""Joins, windows and rankings that stay distributed under heavy key skew."""
