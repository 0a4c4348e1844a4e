"""File operations that Spark has no API for. They work on any file system the session can access."""

import json
import re
from contextlib import closing
from datetime import datetime

from pyspark.sql import SparkSession

# By default, file streams skip files more than a week older than the newest, which can include files moved in late.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def validate_path_segment(name: str) -> str:
    """Return ``name`` after checking that it is a single path segment with no traversal or glob characters."""
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ValueError(
            f"use letters and digits, with underscores and hyphens between them, not {name!r}"
        )
    return name


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` as Spark's readers and writers do. The catalog resolves relative paths differently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths in one JVM call, since a streaming table has a marker for every micro-batch in its history.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the sorted values of the ``column=VALUE`` partitions under ``directory``."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_names(spark, directory)
        if name.startswith(f"{column}=")
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_marker_file(
    spark: SparkSession, path: str, text: str, modified_at: datetime
) -> None:
    """Atomically create a small text file, setting its modification time if the file system supports it."""
    directory, _, name = path.rpartition("/")
    (fs, final_path), (_, tmp_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, f"{directory}/_{name}")
    with closing(fs.create(tmp_path, False)) as stream:
        stream.write(text.encode())
    fs.setTimes(tmp_path, int(modified_at.timestamp() * 1000), -1)
    if not fs.rename(tmp_path, final_path):
        raise OSError(f"{path} can't be created")


def register_external_table(
    spark: SparkSession, table: str, definition: str, directory: str
) -> None:
    """Register ``directory`` as an external table if needed. Raise if the table exists with a different location."""
    location = resolve_path(spark, directory)
    if not spark.catalog.tableExists(table):
        statement = (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} LOCATION :path"
        )
        spark.sql(statement, args={"name": table, "path": location})
        return
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": table}
        ).first()[0]
    )
    if (
        "location" not in metadata
        or resolve_path(spark, metadata["location"]) != location
    ):
        raise ValueError(
            f"the catalog has a table {table} that doesn't lie in {location}"
        )
