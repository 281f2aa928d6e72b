"""Structured Streaming jobs. All accept late data and resume exactly where they stopped."""
