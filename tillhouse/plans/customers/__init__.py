"""Customer search, update and data privacy jobs."""
