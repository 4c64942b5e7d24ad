"""Data quality checks to run on the input tables before relying on downstream reports."""
