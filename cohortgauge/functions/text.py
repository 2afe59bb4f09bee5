"""String cleaning. The study is case-sensitive and treats only the ASCII space as blank."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, trim, upper


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces, so that postcodes match regardless of spacing."""
    return replace(text, lit(" "))


def canonical_key(text: Column | str) -> Column:
    """Normalise a code to upper case and remove all whitespace, including non-breaking spaces."""
    return upper(regexp_replace(text, r"[\h\v]", ""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))
