"""Loyalty segmentation and recommendation jobs."""
