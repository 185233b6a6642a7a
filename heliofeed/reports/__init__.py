"""Read-only reports on runs, data quality and solar activity. Each returns a DataFrame."""
