"""Prepare a text corpus for language-model training: filter, deduplicate, encode and pack.

Nothing else in the library depends on this package. Its operators share these conventions:

* null text is treated as an empty string, and text is never truncated;
* an output column overwrites an input column of the same name, and all other input columns are
  preserved, regardless of their names;
* empty input produces an empty DataFrame with the usual output schema.
"""
