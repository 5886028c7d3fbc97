"""Standard analytical queries over the stored readings."""
