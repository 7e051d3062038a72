"""Text preprocessing for LLM training: extraction, scoring, deduplication and mixing."""
