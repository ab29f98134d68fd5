"""Delivery SLA and distributor network jobs."""
