"""Write streams to saved tables with exactly-once semantics."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgauge.sources import filesystem
from cohortgauge.sources.tables import BatchAppendTable, AtomicSwapTable
from cohortgauge.sources.workspace import Workspace

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Prevent each state store from preallocating 4 MB of disk on open, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A query copies the session config at startup, so only one query may modify it at a time.
_QUERY_START_LOCK = Lock()

Transform = Callable[[DataFrame], DataFrame]


@contextmanager
def cached(table: DataFrame) -> Iterator[None]:
    """Cache a static table while a stream runs to avoid recomputing it for each micro-batch."""
    table.cache()
    try:
        yield
    finally:
        table.unpersist()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    defaults = dict(STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition opens its own state store, so the default of 200 is too high in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _identity(df: DataFrame) -> DataFrame:
    return df


class StreamRunner:
    """Runs a named streaming query, storing its checkpoint and result table in a workspace.

    If ``every`` sets a trigger interval (such as ``"10 minutes"``), the query runs until stopped.
    Otherwise it processes the available files and returns; the next run resumes from the checkpoint.
    """

    def __init__(self, workspace: Workspace, name: str, every: str | None = None):
        self._workspace = workspace
        self._name = name
        self._checkpoint = workspace.path("checkpoints", name)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @property
    def _has_begun(self) -> bool:
        """Whether the checkpoint has offsets for any micro-batch, committed or not."""
        return (
            filesystem.count_glob_matches(
                self._workspace.spark, f"{self._checkpoint}/offsets/*"
            )
            > 0
        )

    def pin(self, **options: int) -> None:
        """Persist options that the stream's state depends on, and reject later changes to them."""
        spark = self._workspace.spark
        options_dir = f"{self._checkpoint}_options"
        requested_options = ",".join(
            f"{name}={value}" for name, value in options.items()
        )
        for marker_path in filesystem.glob(spark, f"{options_dir}/*"):
            if (saved_options := marker_path.rpartition("/")[2]) != requested_options:
                raise ValueError(
                    f"{self._name} was started with {saved_options}; use a new output"
                )
        filesystem.touch(spark, f"{options_dir}/{requested_options}")

    def settle(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute and persist a JSON value that the stream's state depends on.

        Once the first batch has started, returns the stored value without recomputing it, or None
        if the stream started without one.
        """
        spark = self._workspace.spark
        path = f"{self._checkpoint}/{name}.json"
        if not self._has_begun:
            filesystem.write_text(spark, path, json.dumps(compute_value()))
        if not filesystem.is_file(spark, path):
            return None
        return json.loads(filesystem.read_text(spark, path))

    def run(
        self,
        stream: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch. The last batch may be replayed on restart."""
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**self._trigger)
        )
        with _QUERY_START_LOCK, _apply_state_defaults(self._workspace.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, stream: DataFrame, mode: str) -> DataFrame:
        """Append the stream's rows to the table exactly once and return the table."""
        table = BatchAppendTable(self._workspace, self._name, stream.schema)
        return self._publish(stream, mode, table, _identity)

    def replace(self, aggregates: DataFrame) -> DataFrame:
        """Overwrite the table with the complete streaming aggregate on each batch and return it."""
        table = AtomicSwapTable(self._workspace, self._name)
        return self._publish(aggregates, "complete", table, _identity)

    def accumulate(
        self,
        stream: DataFrame,
        count: Transform,
        keys: Sequence[str],
        sums: Sequence[str],
        finish: Transform = _identity,
    ) -> DataFrame:
        """Maintain and return running totals over a stream of first occurrences (see ``state``).

        ``count`` converts a batch to deltas of the ``sums`` columns grouped by ``keys``, and
        ``finish`` derives the output table from the totals.
        """
        table = AtomicSwapTable(self._workspace, self._name)

        def update_totals(batch_df: DataFrame) -> DataFrame:
            deltas = count(batch_df).select(*keys, *sums)
            if table.exists:
                deltas = deltas.unionByName(table.read().select(*keys, *sums))
            return finish(
                deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))
            )

        return self._publish(stream, "update", table, update_totals)

    def _publish(
        self,
        stream: DataFrame,
        mode: str,
        table: AtomicSwapTable | BatchAppendTable,
        transform: Transform,
    ) -> DataFrame:
        """Publish one table version per micro-batch, keeping versions in sync with batch IDs."""
        out_of_sync_error = RuntimeError(
            f"the table and checkpoint of {self._name} are out of step"
        )
        if table.version >= 0 and not self._has_begun:
            raise out_of_sync_error

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == table.version + 1:
                table.publish(transform(batch_df))
            elif batch_id == table.version:
                # This replayed batch is already published, but must be evaluated to update state.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                raise out_of_sync_error

        self.run(stream, mode, process_batch)
        if table.version < 0:
            return transform(self._workspace.spark.createDataFrame([], stream.schema))
        return table.read()
