"""Snapshot-based segmentation, propensity, forecasting, bot detection and recommendation models."""
