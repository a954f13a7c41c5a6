"""Data quality checks for raw exports and the star schema. Results are returned as DataFrames."""
