"""Data quality checks for raw files, decoded records and staged tables. Each returns a DataFrame."""
