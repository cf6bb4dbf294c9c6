"""Monitoring logic, implemented as DataFrame transformations."""
