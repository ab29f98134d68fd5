"""Order query, export and update jobs."""
