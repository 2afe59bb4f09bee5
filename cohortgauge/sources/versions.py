"""Crash-safe overwrites that write each new version alongside the current one."""

from pyspark.sql import SparkSession

from cohortgauge.sources import filesystem

COMMIT_MARKER = "_FINISHED_"


def list_marker_numbers(
    spark: SparkSession, root: str, marker: str = COMMIT_MARKER
) -> list[int]:
    """List the numeric suffixes of the ``marker`` files in the subdirectories of ``root``."""
    paths = filesystem.glob(spark, f"{root}/*/{marker}*")
    return [
        int(suffix)
        for path in paths
        if (suffix := path.rpartition(marker)[2]).isdigit()
    ]


class VersionStore:
    """Tracks the versions of one output, alternating between two directories under ``root``.

    A version is committed once its directory contains an empty marker file with its ``number``.
    Nothing is renamed, so this is as safe on an object store as on a file system. The previous
    version is retained until the next is written, so in-flight queries can finish reading it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.number = max(list_marker_numbers(spark, root), default=-1)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.number >= 0

    @property
    def has_previous(self) -> bool:
        """Whether ``following`` still contains the previous version's commit marker."""
        return filesystem.is_file(
            self._spark, f"{self.following}/{COMMIT_MARKER}{self.number - 1}"
        )

    @property
    def current(self) -> str:
        """The directory of the latest committed version."""
        return self._folder(self.number)

    @property
    def following(self) -> str:
        """The directory to write the next version to."""
        return self._folder(self.number + 1)

    def switch(self) -> None:
        """Commit the contents of ``following`` as the current version."""
        filesystem.touch(
            self._spark, f"{self.following}/{COMMIT_MARKER}{self.number + 1}"
        )
        self.number += 1

    def _folder(self, version: int) -> str:
        return f"{self._root}/{'odd' if version % 2 else 'even'}"
