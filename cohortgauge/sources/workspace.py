"""Output directory for a run's tables, CSV results and streaming checkpoints."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from cohortgauge.sources import filesystem
from cohortgauge.sources.csv import CSV_OPTIONS, read_csv
from cohortgauge.sources.partitions import ReplacedPartitions
from cohortgauge.sources.schemas import MissingInputError
from cohortgauge.sources.scratch import new_scratch_path, staged
from cohortgauge.sources.versions import VersionStore

# Multiline CSV is not splittable, so each file must be small enough for a single task.
_CSV_ROWS_PER_FILE = 2_000_000
# Sidecar file that records a table's schema, partition columns and file count.
_METADATA_FILE = "_table.json"
# Table property that marks tables and views as owned by this library.
_OWNER_PROPERTY = "cohortgauge.output"
# Replacing a catalog entry takes several statements, which must not interleave across threads.
_CATALOG_LOCK = RLock()


class SavedTable(NamedTuple):
    """Summary of a saved table, including whether ``Workspace.restore_previous`` can revert it."""

    name: str
    version: int
    n_bytes: int
    can_restore: bool


class Workspace:
    """Saves outputs by name under ``root/tables``, ``root/csv`` and ``root/checkpoints``.

    Saving overwrites only the named output. Tables are stored as Parquet and registered in the
    session's current database; names that conflict with tables this library does not own are
    rejected. Each new version of a table is written to a separate directory, so the current
    version stays readable until the write completes.

    If ``root`` is omitted, a new scratch directory under ``spark.checkpoint.dir`` is used. Reuse
    the same ``root`` to reopen, overwrite or resume earlier work.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = filesystem.qualified(spark, str(root or new_scratch_path(spark)))
        # Spark can write to a path containing wildcards, but treats it as a glob on read.
        if re.search(r"[*?\[{\\]", self.root):
            raise ValueError(
                f"the output folder must not contain wildcards: {self.root}"
            )

    def path(self, subdir: str, name: str) -> str:
        """Return an output's directory, validating the name to prevent path traversal."""
        return f"{self.root}/{subdir}/{_validate_name(name)}"

    def versions(self, name: str) -> VersionStore:
        """Return the version store for a table or table group."""
        return VersionStore(self.spark, self.path("tables", name))

    def save_csv(
        self, df: DataFrame, name: str, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as CSV and read it back to avoid recomputation.

        With ``order_by``, rows are sorted ascending, nulls last, across files in filename order.
        New rows are staged before overwriting, so a failed query leaves existing output intact.
        """
        path = self.path("csv", name)
        if filesystem.glob(self.spark, path):
            df = staged(df)
        sorted_df = df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df
        writer = sorted_df.write.options(
            **CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
        writer.csv(path, mode="overwrite")
        return read_csv(self.spark, path, df.schema)

    def save_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save ``df`` as a catalog table and return the saved data.

        Each task writes one file per table partition it has rows for, so repartition by the
        partition columns first to avoid small files.
        """
        with self.saving_together(name) as save:
            return save(df, name, partition_by)

    @contextmanager
    def saving_together(self, group_name: str) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function like ``save_table`` for tables that must be committed together.

        Each call returns the saved data immediately, but the new tables replace the previous
        group only when the block exits, so the group never mixes tables from different runs.
        """
        versions = self.versions(group_name)
        pending_tables = []

        def save(
            df: DataFrame, name: str, partition_by: Sequence[str] = ()
        ) -> DataFrame:
            path = _table_folder(versions.following, name, group_name)
            self._vacate(name, group_name, versions)
            self._write(df, name, path, partition_by)
            self._describe(path, df.schema, partition_by)
            pending_tables.append((name, path, df.schema, partition_by))
            return self._rows_in(path, df.schema)

        yield save
        versions.switch()
        for table in pending_tables:
            self.register_table(*table)

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str],
        values: Iterable[Sequence],
    ) -> DataFrame:
        """Like ``save_table``, but overwrite only the partitions in ``values``, even if empty.

        The partitions are swapped atomically, and files in other partitions are untouched.
        ``df`` must match the table's schema and contain only rows from these partitions.
        """
        versions = self.versions(name)
        if not versions.exists:
            return self.save_table(df, name, partition_by)
        if not (metadata := self._description(versions.current)):
            raise _incomplete_write_error(self.path("tables", name))
        schema, partition_cols = metadata
        if (schema.simpleString(), partition_cols) != (
            df.schema.simpleString(),
            list(partition_by),
        ):
            raise ValueError(
                f"{name} was saved with other columns or partitions; save it whole"
            )
        partition_keys = ["/".join(map(_validate_name, row)) for row in values]
        # After an interrupted run, the catalog may still point to files about to be overwritten.
        self.register_table(name, versions.current, schema, partition_by)
        ReplacedPartitions(self.spark, versions.current, partition_by).replace(
            df, partition_keys
        )
        return self.reopen_table(name, schema, partition_by)

    def open_table(self, name: str, group_name: str | None = None) -> DataFrame:
        """Read a previously saved table from its files, without using the catalog."""
        group_name = group_name or name
        root = self.path("tables", group_name)
        if not filesystem.glob(self.spark, root):
            raise MissingInputError(f"no table {name} has been saved in {self.root}")
        versions = self.versions(group_name)
        path = _table_folder(versions.current, name, group_name)
        if versions.exists and (metadata := self._description(path)):
            return self._current_rows(path, *metadata)
        raise _incomplete_write_error(root)

    def saved_tables(self) -> Iterator[SavedTable]:
        """Yield complete tables written by ``save_table`` in name order, reading only metadata."""
        for path in sorted(filesystem.glob(self.spark, f"{self.root}/tables/*")):
            versions = VersionStore(self.spark, path)
            if versions.exists and self._description(versions.current):
                yield SavedTable(
                    name=path.rpartition("/")[2],
                    version=versions.number,
                    n_bytes=filesystem.total_bytes(self.spark, versions.current),
                    can_restore=self._previous_description(versions) is not None,
                )

    def restore_previous(self, name: str) -> DataFrame:
        """Roll a table back to the version before its latest ``save_table`` and return it.

        No files are copied and the reverted version is retained, so a second call undoes the
        rollback. Raises if a later failed save has overwritten the previous version's directory.
        """
        versions = self.versions(name)
        if not (metadata := self._previous_description(versions)):
            raise MissingInputError(
                f"no complete earlier version of {name} is in {self.root}"
            )
        self.claim(name)
        versions.switch()
        return self.reopen_table(name, *metadata)

    def reopen_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Register a saved table's current version in the catalog and return its data."""
        path = self.versions(name).current
        self.register_table(name, path, schema, partition_by)
        return self._current_rows(path, schema, partition_by)

    def save_split(
        self, df: DataFrame, split_col: str, names: Sequence[str]
    ) -> list[DataFrame]:
        """Save several tables in one pass, routing each row to one of ``names`` by ``split_col``."""
        versions = self.versions(f"{names[0]}_split")
        for name in names[1:]:
            self.claim(name)
        self._write(df, names[0], versions.following, [split_col])
        paths = {name: f"{versions.following}/{split_col}={name}" for name in names}
        for path in paths.values():
            filesystem.touch(self.spark, f"{path}/_SUCCESS")
        versions.switch()
        schema = df.drop(split_col).schema
        for name, path in paths.items():
            self.register_table(name, path, schema)
        return [self._rows_in(path, schema) for path in paths.values()]

    def register_table(
        self,
        name: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        *,
        find_partitions: bool = True,
    ) -> None:
        """Register existing files as the external table ``name``.

        An unpartitioned table with an unchanged schema has its location updated atomically. Other
        replacements use a staging table, so readers never see an incomplete set of partitions.
        """
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        with _CATALOG_LOCK:
            target_name = f"{name}__next" if self.claim(name) else name
            if (
                target_name != name
                and not partition_by
                and self._can_move(name, schema)
            ):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
                return
            if target_name != name and self.claim(target_name):
                self.spark.sql(f"DROP TABLE {target_name}")
            self.spark.sql(
                f"""CREATE TABLE {target_name} ({columns_ddl}) USING parquet {partition_clause}
                    LOCATION {sql_text(path)} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true')"""
            )
            if partition_by and find_partitions:
                self._add_partitions(target_name, path, partition_by)
            if target_name != name:
                self.spark.sql(f"DROP TABLE {name}")
                self.spark.sql(f"ALTER TABLE {target_name} RENAME TO {name}")

    def register_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name`` from a query over saved tables."""
        command = "CREATE OR REPLACE" if self.claim(name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true') AS {query}"
        )

    def claim(self, name: str) -> bool:
        """Return whether ``name`` is in the catalog, raising if this library does not own it."""
        with _CATALOG_LOCK:
            if not self.spark.catalog.tableExists(name):
                return False
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if _OWNER_PROPERTY not in properties:
            raise ValueError(
                f"{name} exists and was not made by cohortgauge; use another database"
            )
        return True

    def _catalog_entry(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _can_move(self, name: str, schema: StructType) -> bool:
        entry = self._catalog_entry(name)
        is_relocatable = entry["type"] == "EXTERNAL" and not entry.get(
            "partition_columns"
        )
        return (
            is_relocatable
            and self.spark.table(name).schema.simpleString() == schema.simpleString()
        )

    def _add_partitions(
        self, table_name: str, path: str, partition_by: Sequence[str]
    ) -> None:
        self.spark.catalog.recoverPartitions(table_name)
        for key, new_path in ReplacedPartitions(
            self.spark, path, partition_by
        ).folders.items():
            values = zip(partition_by, map(sql_text, key.split("/")))
            partition = f"PARTITION ({', '.join(map(' = '.join, values))})"
            location = f"LOCATION {sql_text(new_path)}"
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition} {location}"
            )
            self.spark.sql(f"ALTER TABLE {table_name} {partition} SET {location}")

    def _vacate(self, name: str, group_name: str, versions: VersionStore) -> None:
        """Repair a catalog entry that an interrupted run left pointing to the next write path."""
        if versions.number < 1 or not self.claim(name):
            return
        current_path = _table_folder(versions.current, name, group_name)
        next_path = _table_folder(versions.following, name, group_name)
        is_stale = self._catalog_entry(name).get("location") == next_path
        if is_stale and (metadata := self._description(current_path)):
            self.register_table(name, current_path, *metadata)

    def _rows_in(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _current_rows(
        self, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> DataFrame:
        replacements = ReplacedPartitions(self.spark, path, partition_by)
        return replacements.apply_to(self._rows_in(path, schema))

    def _write(
        self, df: DataFrame, name: str, path: str, partition_by: Sequence[str]
    ) -> None:
        self.claim(name)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, "overwrite", list(partition_by) or None)

    def _description(self, path: str) -> tuple[StructType, list[str]] | None:
        """Return a saved table's schema and partition columns, or None if files are missing."""
        if not filesystem.is_file(self.spark, f"{path}/{_METADATA_FILE}"):
            return None
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{path}/{_METADATA_FILE}")
        )
        partition_cols = metadata["partition_by"]
        replacements = ReplacedPartitions(self.spark, path, partition_cols)
        # Appends add files, so the actual count may exceed the recorded one.
        if (
            self._count_files(path, partition_cols) < metadata["n_files"]
            or not replacements.is_complete
        ):
            return None
        return StructType.fromJson(metadata["schema"]), partition_cols

    def _previous_description(
        self, versions: VersionStore
    ) -> tuple[StructType, list[str]] | None:
        return self._description(versions.following) if versions.has_previous else None

    def _describe(
        self, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "n_files": self._count_files(path, partition_by),
        }
        filesystem.write_text(
            self.spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def _count_files(self, path: str, partition_by: Sequence[str]) -> int:
        glob_parts = [path, *(f"{column}=*" for column in partition_by), "part-*"]
        return filesystem.count_glob_matches(self.spark, "/".join(glob_parts))


def read_saved_table(spark: SparkSession, output: str | None, name: str) -> DataFrame:
    """Read a saved table from the ``output`` directory, falling back to the catalog."""
    if output and name.isidentifier():
        workspace = Workspace(spark, output)
        if filesystem.glob(spark, workspace.path("tables", name)):
            return workspace.open_table(name)
    if not spark.catalog.tableExists(name):
        raise MissingInputError(
            f"{name} is neither in the output folder nor in the catalog"
        )
    return spark.table(name)


def _table_folder(version_path: str, name: str, group_name: str) -> str:
    """Return the version directory for a standalone table, or a subdirectory for a grouped one."""
    return (
        version_path if name == group_name else f"{version_path}/{_validate_name(name)}"
    )


def _incomplete_write_error(path: str) -> MissingInputError:
    return MissingInputError(f"the table in {path} is only half written; save it again")


def _validate_name(name: object) -> str:
    if not re.fullmatch(r"\w+", str(name), re.ASCII):
        raise ValueError(
            f"output names take only letters, digits and underscores: {name!r}"
        )
    return str(name)


def sql_text(value: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
