"""Data sources and storage: tables, raw snapshots, the API and working directories."""
