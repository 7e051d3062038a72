"""Batch and streaming enrichment of each commit with the push that delivered it."""
