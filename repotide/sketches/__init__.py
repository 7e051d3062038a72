"""Fixed-size sketches for distinct counts, quantiles and frequent items, plus set similarity."""
