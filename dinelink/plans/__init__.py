"""Data models defined as DataFrame transformations."""
