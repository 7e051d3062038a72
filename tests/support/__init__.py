"""Shared test data builders and comparison helpers. All generated rows are synthetic."""
