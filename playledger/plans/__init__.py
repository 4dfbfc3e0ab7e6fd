"""The scheduled jobs: ingest, transform and load, the daily run that chains them, and decode."""
