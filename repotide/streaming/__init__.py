"""Shared streaming utilities: job execution with retries, deduplication and Kafka I/O."""
