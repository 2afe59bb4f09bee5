"""Cohort selection from the census and record linkage quality."""
