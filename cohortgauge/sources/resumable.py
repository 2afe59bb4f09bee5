"""Save outputs with completion markers so that a later run can resume."""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame

from cohortgauge.sources import filesystem
from cohortgauge.sources.csv import read_csv
from cohortgauge.sources.partitions import ReplacedPartitions
from cohortgauge.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def fingerprint_inputs(suffix: str, tables: Sequence[DataFrame]) -> str:
    """Return a short hash of the suffix and each input file's path, size and modification time."""
    files = [sorted(table.inputFiles()) for table in tables]
    escaped_paths = {
        re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri)) for uri in chain(*files)
    }
    # Spark lists the files in parallel, and does not open them for these metadata columns.
    files_df = (
        tables[0].sparkSession.read.format("binaryFile").load(sorted(escaped_paths))
    )
    (metadata_hash,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return _short_hash(suffix, files, metadata_hash)


def _short_hash(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


class ResumableOutputs:
    """Saves outputs, skipping those already completed by a run over the same delivery.

    A completed output has a marker file whose name holds the delivery fingerprint and row count.
    The marker is written last, and overwriting the output removes it. ``manifest`` lists the name,
    kind and row count of each output so far.
    """

    def __init__(self, workspace: Workspace, fingerprint: str, resume: bool):
        self._workspace = workspace
        self._marker = f"_FINISHED_{fingerprint}_"
        self._resume = resume
        self.manifest: list[tuple[str, str, int]] = []

    def depending_on(self, *options: object) -> "ResumableOutputs":
        """Return a writer for this run whose outputs are also rebuilt when ``options`` change."""
        outputs = ResumableOutputs(
            self._workspace, _short_hash(self._marker, *options), self._resume
        )
        outputs.manifest = self.manifest
        return outputs

    def table(
        self,
        output_name: str,
        df: DataFrame,
        table_name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save ``df`` as a table unless it is already complete, and return the saved rows."""
        current_dir = self._workspace.versions(table_name).current
        return self._once(
            (output_name, "table"),
            folder=lambda: self._workspace.versions(table_name).current,
            save=lambda: self._workspace.save_table(df, table_name, partition_by),
            reopen=lambda: self._workspace.reopen_table(
                table_name, df.schema, partition_by
            ),
            is_altered=bool(
                ReplacedPartitions(df.sparkSession, current_dir, partition_by).folders
            ),
        )

    def csv(
        self, output_name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save ``df`` as CSV unless it is already complete, and return the saved rows."""
        output_dir = self._workspace.path("csv", output_name)
        return self._once(
            (output_name, "csv"),
            folder=lambda: output_dir,
            save=lambda: self._workspace.save_csv(df, output_name, order_by),
            reopen=lambda: read_csv(self._workspace.spark, output_dir, df.schema),
        )

    def _once(
        self,
        output: tuple[str, str],
        folder: Callable[[], str],
        save: Callable[[], DataFrame],
        reopen: Callable[[], DataFrame],
        is_altered: bool = False,
    ) -> DataFrame:
        spark = self._workspace.spark
        marker_prefix = f"{folder()}/{self._marker}"
        is_complete = False
        if (
            self._resume
            and not is_altered
            and filesystem.glob(spark, f"{marker_prefix}*")
        ):
            df = reopen()
            n_rows = df.count()
            is_complete = filesystem.is_file(spark, f"{marker_prefix}{n_rows}")
        if not is_complete:
            df = save()
            n_rows = df.count()
            filesystem.touch(spark, f"{folder()}/{self._marker}{n_rows}")
        logger.info(
            "%s %s: %d rows", "kept" if is_complete else "wrote", output[0], n_rows
        )
        self.manifest.append((*output, n_rows))
        return df
