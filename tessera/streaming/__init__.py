"""Structured Streaming jobs: file landing, per-batch word statistics, socket sources."""
