"""Data sources and sinks: input directories, the landing zone, scratch space and stored tables."""
