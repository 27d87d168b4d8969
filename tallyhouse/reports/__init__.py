"""Monthly reports and their incremental refresh."""
