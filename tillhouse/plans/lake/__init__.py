"""Incrementally updated order tables."""
