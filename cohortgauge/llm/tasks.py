"""Helpers for running Python over Arrow text batches and broadcasting models once per worker."""

import pickle
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

PASSAGE_BYTES = 2**18
_WHITE_SPACE = re.compile(rb"\s")


class CachedBroadcast[T]:
    """A broadcast object unpickled once per Python worker, so its caches persist across tasks.

    Unlike a plain broadcast, it pickles the class by value, so executors do not need this package.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """This process's copy of the object, unpickled on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def release_memory() -> None:
    """Release unused memory to the OS, as Arrow and numpy cannot reuse each other's pools."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding the batch in memory twice."""
    return (value.as_py() for value in values)


def apply_text_udf(
    function: Callable[[bytes], object],
    text: Column | str,
    return_type: str,
    *,
    once: bool = False,
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes, producing a column of ``return_type``.

    Spark recomputes the column for each Python UDF that reads it. ``once`` prevents this by marking
    the UDF nondeterministic, at the cost of blocking filter pushdown past it.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(function, each(texts)), arrow_type, size=len(texts))

    udf = arrow_udf(process_batch, spark_type)
    return (udf.asNondeterministic() if once else udf)(utf8(text))


def split_passages(text: bytes) -> Iterator[bytes]:
    """Split a text into passages of about ``PASSAGE_BYTES``, breaking only at whitespace."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + PASSAGE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
