"""Hourly commit statistics by file extension: backfills, changelogs, streaming jobs and rollups."""
