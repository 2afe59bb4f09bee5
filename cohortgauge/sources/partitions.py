"""Atomically replace selected partitions of a saved table without rewriting the others."""

import json
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    raise_error,
)
from pyspark.sql.types import StructType

from cohortgauge.sources import filesystem
from cohortgauge.sources.versions import VersionStore

_SLOT_COLUMN = "replacement_side"
_MANIFEST_FILE = "partitions.json"


class ReplacedPartitions:
    """The partitions that have been replaced since the table in ``folder`` was saved.

    Their rows are stored in a hidden subdirectory, where each partition alternates between two
    slots. A versioned manifest records the active slot, so each replacement commits atomically, an
    interrupted write leaves the previous rows intact, and repeated replacements use no extra space.

    A partition's name is its values joined with slashes, such as ``2020/op``.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_by: Sequence[str]):
        self._spark = spark
        self._partition_by = partition_by
        self._rows = f"{folder}/_replaced/rows"
        self._lists = VersionStore(spark, f"{folder}/_replaced/lists")
        self._sides: dict[str, int] = {}
        self._n_files = 0
        if self._lists.exists:
            manifest = json.loads(
                filesystem.read_text(spark, f"{self._lists.current}/{_MANIFEST_FILE}")
            )
            self._sides = manifest["sides"]
            self._n_files = manifest["n_files"]

    @property
    def folders(self) -> dict[str, str]:
        """The active directory of each replaced partition, keyed by partition name."""
        return {name: self._folder(name, slot) for name, slot in self._sides.items()}

    @property
    def is_complete(self) -> bool:
        """Whether the number of data files in the active slots matches the manifest."""
        return self._count_files(self._sides) == self._n_files

    def apply_to(self, base_df: DataFrame) -> DataFrame:
        """Overlay the replaced partitions on the original table. Stale files are never read."""
        if not self._sides:
            return base_df
        schema = StructType(list(base_df.schema)).add(_SLOT_COLUMN, "integer")
        reader = self._spark.read.schema(schema).option("basePath", self._rows)
        replacement_df = reader.parquet(*self.folders.values()).select(*base_df.columns)
        return base_df.filter(~self._name_of_row().isin(list(self._sides))).union(
            replacement_df
        )

    def replace(self, df: DataFrame, partition_names: Sequence[str]) -> None:
        """Overwrite the named partitions with ``df``. Fail if a row is in any other partition."""
        slots = {name: 1 - self._sides.get(name, 1) for name in partition_names}
        stale_files = {name: self._files(name, slot) for name, slot in slots.items()}
        slot_map = create_map(*map(lit, chain(*slots.items()))).cast("map<string, int>")
        error_message = concat(
            lit("a row lies outside the replaced partitions: "), self._name_of_row()
        )
        row_slot = coalesce(slot_map[self._name_of_row()], raise_error(error_message))
        writer = df.withColumn(_SLOT_COLUMN, row_slot).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._rows, "overwrite", [_SLOT_COLUMN, *self._partition_by])

        empty_df = df.drop(*self._partition_by).limit(0)
        for name, slot in slots.items():
            # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
            if self._files(name, slot) == stale_files[name]:
                empty_df.write.parquet(self._folder(name, slot), mode="overwrite")
        self._switch_to(self._sides | slots)

    def _switch_to(self, slots: dict[str, int]) -> None:
        n_files = self._count_files(slots)
        manifest_json = json.dumps({"sides": slots, "n_files": n_files})
        filesystem.write_text(
            self._spark, f"{self._lists.following}/{_MANIFEST_FILE}", manifest_json
        )
        self._lists.switch()
        self._sides, self._n_files = slots, n_files

    def _name_of_row(self) -> Column:
        return concat_ws(
            "/", *(col(column).cast("string") for column in self._partition_by)
        )

    def _folder(self, name: str, slot: int) -> str:
        partition_spec = zip(
            [_SLOT_COLUMN, *self._partition_by], [slot, *name.split("/")], strict=True
        )
        return self._rows + "".join(
            f"/{column}={value}" for column, value in partition_spec
        )

    def _files(self, name: str, slot: int) -> list[str]:
        return filesystem.glob(self._spark, f"{self._folder(name, slot)}/part-*")

    def _count_files(self, slots: dict[str, int]) -> int:
        return sum(len(self._files(name, slot)) for name, slot in slots.items())
