"""Scheduled refresh jobs that rebuild multiple tables in one run."""
