"""Fetch from the stats service, land the responses in the raw zone and track ingestion state."""
