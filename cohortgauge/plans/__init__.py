"""The study's analyses, one package per subject.

In each package, ``jobs`` contains the entry points, which read inputs and write outputs. The
other modules contain DataFrame transformations, and ``sql`` provides equivalent DuckDB queries
that the tests use as a reference.
"""
