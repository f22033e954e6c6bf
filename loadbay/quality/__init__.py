"""Read-only data quality checks for inputs and delivered outputs."""
