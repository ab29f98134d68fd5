"""Support signals and trust scores."""
