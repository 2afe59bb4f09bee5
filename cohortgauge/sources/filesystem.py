"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a regular file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or ())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. An empty file is never partially written."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)
