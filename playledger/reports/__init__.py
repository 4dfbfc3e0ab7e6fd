"""Video and visitor reports. Counters are cumulative, so snapshots are compared, never summed."""
