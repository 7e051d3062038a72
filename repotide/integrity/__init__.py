"""Completeness and data quality checks for mirrored commits and pushes, and the commit archive."""
