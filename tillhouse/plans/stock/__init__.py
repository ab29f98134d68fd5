"""Inventory and stock alerts."""
