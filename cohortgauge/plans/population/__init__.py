"""Yearly cohort population counts, mortality, and benchmarking against external estimates."""
