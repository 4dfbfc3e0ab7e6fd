"""Structured Streaming jobs that update tables as snapshots arrive.

Snapshots can arrive arbitrarily late and must never be dropped, so no job sets a watermark.
"""
