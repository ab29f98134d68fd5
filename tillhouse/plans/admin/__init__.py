"""Admin listings and exports."""
