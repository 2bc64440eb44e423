"""Structured Streaming jobs: payloads and uploads landed once, live run-log status and alerts."""
