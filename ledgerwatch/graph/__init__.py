"""Iterative algorithms on the graph of transfers between addresses."""
