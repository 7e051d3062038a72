"""Document indexing: JSON serialization of records and handling of failed requests."""
