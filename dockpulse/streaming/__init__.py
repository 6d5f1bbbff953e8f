"""Structured Streaming jobs: enrichment with fan-out, landing, bucket statistics, notifier."""
