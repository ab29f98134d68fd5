"""Tillhouse: the analytics warehouse of an online shop, built on Spark."""

__version__ = "0.1.0"
