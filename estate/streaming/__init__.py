"""Structured Streaming jobs for log feeds: reading, per-batch counts, archiving and relaying."""
