"""Structured Streaming jobs: micro-batch loads and continuously maintained job runs."""
