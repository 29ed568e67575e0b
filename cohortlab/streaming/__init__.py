"""Structured Streaming jobs: incremental patient records and live run monitoring."""
