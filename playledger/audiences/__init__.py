"""Audience analytics: overlap, identity resolution, reach and abuse detection."""
