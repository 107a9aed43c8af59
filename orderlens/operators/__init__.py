"""Reusable DataFrame operators: deduplication, history, temporal joins,
event sequences, baskets, period comparison, cohorts and data checks."""
