"""Query plan utilities: lineage truncation and the catalog of named queries."""
