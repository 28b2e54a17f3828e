"""Structured Streaming jobs. All jobs retain late data and provide exactly-once results across restarts."""
