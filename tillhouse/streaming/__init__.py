"""Structured Streaming versions of the jobs that need near-real-time results.

``batches`` provides exactly-once micro-batch processing, ``sinks`` defines each stream's per-batch
logic, and ``jobs`` runs the streams over the raw tables.
"""
