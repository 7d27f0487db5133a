"""Data quality checks and suggested corrections for the input tables."""
