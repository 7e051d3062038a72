"""Durable sinks that cannot be corrupted by retried or interrupted writes."""
