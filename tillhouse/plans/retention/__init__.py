"""Data retention: archiving expired rows and processing customer erasure requests."""
