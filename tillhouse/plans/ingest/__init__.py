"""Ingestion of partner CSV uploads into raw and staging tables."""
