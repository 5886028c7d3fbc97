"""Reusable DataFrame transformations that stay distributed regardless of key skew."""
