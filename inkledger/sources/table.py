"""Parquet tables with atomic commits.

A plain Parquet directory can't be overwritten while it is being read, and an interrupted append leaves partial data.
Each write therefore goes to a new directory and is committed by creating an empty marker file of the same name. Creating
a single file is atomic even on object stores, where renaming a directory is not. Nothing is ever deleted.
"""

import uuid
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from inkledger.sources.folders import (
    create_marker,
    resolve_path,
    list_names,
    validate_path_segment,
    register_external_table,
)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while this write was in progress."""


class Commit(NamedTuple):
    """A single table commit. Its fields, joined by dots, name its data directory and marker file."""

    number: str
    mode: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @property
    def folder(self) -> str:
        return f"change={self.name}"


@dataclass(frozen=True)
class Table:
    """A table stored under ``path`` that supports one writer at a time and any number of readers.

    ``initial`` holds the table's rows before its first commit. They are read in place, so that a large
    existing table can be appended to without copying it.

    A commit's optional label is an idempotency key: each label commits only once, so an interrupted step is safe to retry.
    """

    spark: SparkSession
    path: str
    schema: StructType
    initial: DataFrame | None = None

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit(*name.split("."))
            for name in list_names(self.spark, f"{self.path}/_commits")
        ]

    def exists(self) -> bool:
        return self.initial is not None or bool(self.commits())

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def live_commits(self, before: str | None = None) -> list[Commit]:
        """Return the commits that make up the table: the last replace and all subsequent appends."""
        commits = list(takewhile(lambda commit: commit.label != before, self.commits()))
        replace_indices = [
            index for index, commit in enumerate(commits) if commit.mode == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def buckets(self) -> int | None:
        """Return the number of ``id`` buckets, or None if the table isn't bucketed."""
        return next(map(int, list_names(self.spark, f"{self.path}/_buckets")), None)

    def bucket_by_id(self, buckets: int) -> None:
        """Enable bucketing on a new table, so that a join on ``id`` shuffles only the other side."""
        if self.buckets() == buckets:
            return
        if self.exists() or self.buckets() or buckets < 1:
            raise ValueError(
                f"{self.path} can't get {buckets} buckets: they are chosen once, before it has rows"
            )
        create_marker(self.spark, f"{self.path}/_buckets/{buckets}")

    def unused_folders(self) -> list[str]:
        """List the directories of superseded versions and uncommitted writes, for the caller's retention policy."""
        in_use = {
            "_commits",
            "_buckets",
            *(commit.folder for commit in self.live_commits()),
        }
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name not in in_use
        ]

    def read(self, before: str | None = None) -> DataFrame:
        """Read a snapshot isolated from later commits. If the label ``before`` has committed, read the version preceding it."""
        commits = self.live_commits(before)
        if self.initial is None or (commits and commits[0].mode == "replace"):
            return self._scan(commits)
        initial_df = self.initial.select(self.schema.names)
        return initial_df.unionByName(self._scan(commits)) if commits else initial_df

    def read_change(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self._scan(
            [commit for commit in self.commits() if commit.label == label]
        )

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the last replace, or to the initial rows if there was none."""
        return self._scan(
            [commit for commit in self.live_commits() if commit.mode == "append"]
        )

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as written."""
        return self._commit(rows, "append", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return them as written."""
        return self._commit(rows, "replace", label)

    def publish_as(self, name: str) -> None:
        """Publish the current rows as the catalog view ``name`` without copying data.

        The view selects from the external table ``NAME_changes`` and is replaced atomically, so readers never see a mix
        of two versions or uncommitted data.
        """
        commits = self.live_commits()
        if self.initial is not None and not (commits and commits[0].mode == "replace"):
            raise ValueError(
                f"{self.path} continues from rows that lie elsewhere, which the catalog can't show"
            )
        changes_table = self._register(commits, f"{name}_changes")
        commit_names = ", ".join(f"'{commit.name}'" for commit in commits) or "NULL"
        columns = ", ".join(self.schema.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {changes_table} WHERE change IN ({commit_names})"
        )

    def _commit(self, rows: DataFrame, mode: str, label: str | None) -> DataFrame:
        stored_label = "" if label is None else validate_path_segment(label)
        prior_commits = self.commits()
        if already_committed := [
            commit for commit in prior_commits if commit.label == label
        ]:
            return self._scan(already_committed)
        commit = Commit(
            f"{len(prior_commits) + 1:010d}", mode, stored_label, uuid.uuid4().hex[:12]
        )
        self._write(rows.select(self.schema.names).to(self.schema), commit)
        if self.commits() != prior_commits:
            raise ConcurrentWriteError(self.path)
        create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        return self._scan([commit])

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        if buckets := self.buckets():
            one_file_per_bucket = rows.repartition(buckets, "id").withColumn(
                "change", lit(commit.name)
            )
            one_file_per_bucket.write.insertInto(self._register([commit]))
        else:
            rows.write.parquet(f"{self.path}/{commit.folder}")

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            )
        if self.buckets():
            table = self.spark.table(self._register(commits))
            return table.filter(
                col("change").isin([commit.name for commit in commits])
            ).drop("change")
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )

    def _register(self, commits: list[Commit], name: str | None = None) -> str:
        """Register an external table partitioned by commit and return its name. Spark's bucketing requires the catalog."""
        location = resolve_path(self.spark, self.path)
        buckets = self.buckets()
        name = (
            name
            or f"inkledger_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}_{buckets}"
        )
        bucket_clause = f"CLUSTERED BY (id) INTO {buckets} BUCKETS" if buckets else ""
        definition = f"({self.schema.toDDL()}, change STRING) USING parquet PARTITIONED BY (change) {bucket_clause}"
        register_external_table(self.spark, name, definition, self.path)
        if commits:
            partitions = " ".join(
                f"PARTITION (change = '{commit.name}')" for commit in commits
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        return name
