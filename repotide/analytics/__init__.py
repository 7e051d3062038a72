"""End-to-end analytics pipeline, from the raw feed to enriched commits and hourly statistics."""
