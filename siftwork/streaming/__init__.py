"""Building blocks for restartable Structured Streaming jobs."""
