"""Completeness of hospital diagnosis and procedure coding across the 2020 schema change."""
