"""Crash-safe tables that can be updated while they are being read.

A write is committed once its empty marker file exists. The markers, not the catalog, are the
source of truth for commits, so a new session recovers each table from its last committed state.
Each table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortgauge.sources import filesystem
from cohortgauge.sources.versions import COMMIT_MARKER, list_marker_numbers
from cohortgauge.sources.workspace import Workspace, sql_text

_RETIRED_MARKER = "_RETIRED_"


class AtomicSwapTable:
    """A table with a fixed schema that is frequently overwritten in full.

    The catalog location is swapped atomically once a version is complete, so readers see either
    the old rows or the new, and a new version may be computed from the current one.
    """

    def __init__(self, workspace: Workspace, name: str):
        self._workspace = workspace
        self._name = name
        self._versions = workspace.versions(name)
        if self.exists:
            self._expose(workspace.spark.read.parquet(self._versions.current).schema)

    @property
    def version(self) -> int:
        """The zero-based current version number, or -1 if none has been published."""
        return self._versions.number

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self._versions.exists

    @property
    def n_bytes(self) -> int:
        """The size in bytes of the current version's files."""
        return filesystem.total_bytes(self._workspace.spark, self._versions.current)

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._workspace.spark.table(self._name)

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the next version."""
        df.write.parquet(self._versions.following, mode="overwrite")
        self._versions.switch()
        self._expose(df.schema)

    def _expose(self, schema: StructType) -> None:
        spark = self._workspace.spark
        current_dir = self._versions.current
        if self.version > 0 and self._workspace.claim(self._name):
            spark.sql(f"ALTER TABLE {self._name} SET LOCATION {sql_text(current_dir)}")
        else:
            self._workspace.register_table(self._name, current_dir, schema)


class BatchAppendTable:
    """A table that appends numbered batches atomically, each as an immutable partition."""

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self._spark = workspace.spark
        self._name = name
        self._root = workspace.path("tables", name)
        self.version = max(list_marker_numbers(self._spark, self._root), default=-1)
        self._first = (
            max(
                list_marker_numbers(self._spark, self._root, _RETIRED_MARKER),
                default=-1,
            )
            + 1
        )
        self._sizes: dict[int, int] = {}
        table_schema = StructType(list(schema)).add("batch", "long")
        workspace.register_table(
            name, self._root, table_schema, ["batch"], find_partitions=False
        )
        self._alter("ADD IF NOT EXISTS", self._batches)

    @property
    def n_bytes(self) -> int:
        """The size in bytes of the table's active batches."""
        for batch_id in set(self._batches) - self._sizes.keys():
            self._sizes[batch_id] = filesystem.total_bytes(
                self._spark, self._folder(batch_id)
            )
        return sum(self._sizes[batch_id] for batch_id in self._batches)

    def read(self) -> DataFrame:
        """Read all committed batches that have not been retired."""
        return self._spark.table(self._name).drop("batch")

    def publish(self, df: DataFrame) -> None:
        """Append ``df`` as the next batch."""
        batch_dir = self._folder(self.version + 1)
        df.write.parquet(batch_dir, mode="overwrite")
        filesystem.touch(self._spark, f"{batch_dir}/{COMMIT_MARKER}{self.version + 1}")
        self.version += 1
        self._alter("ADD IF NOT EXISTS", [self.version])

    def retire(self) -> None:
        """Drop all current batches from the table. Their files are retained as a change history."""
        filesystem.touch(
            self._spark, f"{self._folder(self.version)}/{_RETIRED_MARKER}{self.version}"
        )
        self._alter("DROP IF EXISTS", self._batches, separator=", ")
        self._first = self.version + 1

    @property
    def _batches(self) -> range:
        return range(self._first, self.version + 1)

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/batch={batch_id}"

    def _alter(
        self, action: str, batch_ids: Sequence[int], separator: str = " "
    ) -> None:
        if batch_ids:
            partitions = separator.join(
                f"PARTITION (batch = {batch_id})" for batch_id in batch_ids
            )
            self._spark.sql(f"ALTER TABLE {self._name} {action} {partitions}")


class PartitionedTable:
    """A partitioned table that is append-only after its initial load.

    An interrupted append may leave a partial write. Those rows are visible when the table is next
    opened, so a caller that appends only missing rows neither loses nor duplicates any.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        partition_by: Sequence[str],
        initial: DataFrame,
    ):
        """Open the table, creating it from ``initial`` if it does not exist."""
        self._spark = workspace.spark
        self._name = name
        self._partition_by = partition_by
        self._columns = initial.columns
        if workspace.versions(name).exists:
            workspace.reopen_table(name, initial.schema, partition_by)
        else:
            workspace.save_table(
                initial.hint("rebalance", *partition_by), name, partition_by
            )

    def read(self) -> DataFrame:
        """Read the table in its original column order."""
        return self._spark.table(self._name).select(*self._columns)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files in their partitions, leaving existing files untouched."""
        aligned_df = df.select(*self._spark.table(self._name).columns)
        aligned_df.hint("rebalance", *self._partition_by).write.insertInto(self._name)
