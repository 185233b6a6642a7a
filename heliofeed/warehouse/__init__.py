"""Storage layer: Parquet tables in a warehouse directory, or a table in a relational database."""
