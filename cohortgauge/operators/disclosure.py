"""Disclosure control: keyed pseudonymisation and suppression of rare value combinations."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

# SHA-256 block size and HMAC key padding bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def make_pseudonymiser(
    spark: SparkSession, secret: bytes
) -> Callable[[Column], Column]:
    """Return a function that computes an identifier's hex HMAC-SHA-256, keyed by ``secret``.

    Nulls stay null. The key is passed as row data to keep it out of query plans and their logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_df = create_literal_df(spark, [padded_keys], "inner binary, outer binary")

    def hash_with_key(key_col: str, message: Column) -> Column:
        return sha2(concat(keys_df.select(key_col).scalar(), message), 256)

    def pseudonymise(identifier: Column) -> Column:
        inner_digest = hash_with_key("inner", identifier.cast("string").cast("binary"))
        return hash_with_key("outer", unhex(inner_digest))

    return pseudonymise


def suppress_rare(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    k: int,
    suppress_cols: Sequence[str],
) -> DataFrame:
    """Set ``suppress_cols`` to null where fewer than ``k`` rows share all ``quasi_identifiers``.

    Null is treated as a regular value. Only the rare combinations are joined back to the rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keyed = staged(df.withColumn("_traits", to_json(struct(*quasi_identifiers))))
    rare_groups = staged(
        keyed.groupBy("_traits").agg(count("*").alias("_few")).filter(col("_few") < k)
    )
    suppressed = {name: when(isnull("_few"), col(name)) for name in suppress_cols}
    return (
        lookup_join(keyed, rare_groups, ["_traits"])
        .withColumns(suppressed)
        .select(*df.columns)
    )
