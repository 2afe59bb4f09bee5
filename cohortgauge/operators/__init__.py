"""Generic ``DataFrame -> DataFrame`` operators, independent of study columns, codes and dates."""
