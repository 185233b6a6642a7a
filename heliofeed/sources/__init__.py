"""Data sources: Parquet tables, response files in the landing zone and the remote feed."""
