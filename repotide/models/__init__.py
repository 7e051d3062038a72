"""Models trained on the mirrored data. Predictive models train only on data before a cutoff."""
