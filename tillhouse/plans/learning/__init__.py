"""Forecasting and model scoring jobs."""
