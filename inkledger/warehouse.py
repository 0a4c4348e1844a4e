"""Storage layout and accessors for job outputs."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from inkledger.operators.keys import latest_per_key
from inkledger.schemas import DOCUMENT, USER
from inkledger.session import get_checkpoint_dir
from inkledger.sources.archive import CONTENT_TYPE, RECEIPT_SCHEMA
from inkledger.sources.batches import BatchFolder, BatchLayout
from inkledger.sources.folders import resolve_path, list_names, validate_path_segment
from inkledger.sources.inputs import Inputs, Source
from inkledger.sources.snapshots import SnapshotFolder
from inkledger.sources.table import Table

log = logging.getLogger(__name__)


class Warehouse:
    """A directory on shared storage containing all data managed by the pipeline::

        landing/users/current/                    the CSV user snapshot
        landing/users/dated/snapshot=yyyyMMdd/    historical snapshots, if retained
        landing/documents/dataloader=yyyyMMdd/    one JSON batch per load date
        landing/arrivals/                         completion markers for fully landed dates
        archive/contracts/OWNER/TIME/NAME.pdf     the signed files
        tables/temp_user, user, document          staging and target tables
        tables/archive_receipt                    size and checksum of every archived file
        rejects/KIND/load=LOAD/                   rows rejected by a load, with the reason
        runs/RUN/                                 each nightly run's report, which also tracks its progress
        published/NAME/                           registers, summaries and models
        streams/NAME/                             streaming checkpoints and state

    Jobs overwrite only their own outputs inside these directories, never the root itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        users: DataFrame | None = None,
        documents: DataFrame | None = None,
        batch_layout: BatchLayout = BatchLayout.LINES,
        keep_snapshots: bool = False,
        trust_receipts: bool = False,
    ):
        """Open the warehouse at ``root``.

        Args:
            users, documents: existing tables to use as the initial state. They are neither copied nor modified.
            batch_layout: the record layout of the landed JSON files.
            keep_snapshots: also retain each extracted snapshot by date, for historical reports.
            trust_receipts: skip an upload if the latest receipt for its key has the same checksum. Overlapping windows
                refetch most files, but with this option a file deleted or modified since its upload is not restored.
        """
        self.spark = spark
        self.root = root
        self.keep_snapshots = keep_snapshots
        self.trust_receipts = trust_receipts
        self.archive = f"{root}/archive"
        self.snapshots = SnapshotFolder(spark, f"{root}/landing")
        self.batches = BatchFolder(spark, f"{root}/landing", batch_layout)
        self.staging = self.table("temp_user", USER)
        self.users = self.table("user", USER, users)
        self.documents = self.table("document", DOCUMENT, documents)
        self.receipts = self.table("archive_receipt", RECEIPT_SCHEMA)

    @classmethod
    def fresh(cls, spark: SparkSession, **options) -> "Warehouse":
        """Create a scratch warehouse in the session's checkpoint directory, for runs that must not touch a real one."""
        root = f"{get_checkpoint_dir(spark)}/inkledger-{uuid.uuid4().hex}"
        log.info("writing to %s", root)
        return cls(spark, root, **options)

    @classmethod
    def or_fresh(
        cls, spark: SparkSession, warehouse: "Warehouse | None"
    ) -> "Warehouse":
        """Return the warehouse to publish to: ``warehouse`` if given, otherwise a scratch one for a dry run."""
        return warehouse or cls.fresh(spark)

    def table(
        self, name: str, schema: StructType, initial_df: DataFrame | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}", schema, initial_df)

    def unused_folders(self) -> list[str]:
        """List unused folders across all tables. They are safe to delete once no job is running or awaiting restart."""
        tables = (
            self.table(name, StructType())
            for name in list_names(self.spark, f"{self.root}/tables")
        )
        return [folder for table in tables for folder in table.unused_folders()]

    def refresh_catalog(self, database: str) -> list[str]:
        """Register the current users, documents and landed batches in a catalog database and return their stable names.

        No data is copied or rewritten, and the call is idempotent for an unchanged warehouse.
        """
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(
                f"a database name has letters, digits and underscores, unlike {database!r}"
            )
        location = resolve_path(self.spark, f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", args=[location]
        )
        users, documents, batches = names = [
            f"{database}.{name}" for name in ("user", "document", "document_batch")
        ]
        self.users.publish_as(users)
        self.documents.publish_as(documents)
        self.batches.register(batches)
        return names

    def archive_listing(self) -> DataFrame:
        """Return the archived files from their latest receipts, which avoids an expensive storage listing."""
        latest_df = latest_per_key(self.receipts.read(), ["s3_id"], ["modified_at"])
        return latest_df.withColumn("content_type", lit(CONTENT_TYPE))

    def archive_uploads(self) -> DataFrame:
        """Return the full upload history, including uploads that were later overwritten."""
        upload_id = xxhash64("s3_id", "modified_at", "sha256")
        return self.receipts.read().withColumns(
            {"upload_id": upload_id, "content_type": lit(CONTENT_TYPE)}
        )

    def overlay(self, inputs: Inputs) -> Inputs:
        """Combine service data from ``inputs`` with this warehouse's landed and stored data, for audits and reports."""
        overrides = {
            "user_snapshots": self.snapshots.read_all,
            "document_batches": self.batches.read,
            "archive_objects": self.archive_listing,
            "archive_uploads": self.archive_uploads,
            "staged_users": self.staging.read,
            "stored_users": self.users.read,
            "stored_documents": self.documents.read,
        }
        return inputs.replacing(overrides)

    def reject(self, kind: str, load_id: str, df: DataFrame) -> None:
        """Write a load's rejected rows. Rerunning the load overwrites its partition, so no rows are duplicated."""
        df.write.mode("overwrite").parquet(
            f"{self.root}/rejects/{validate_path_segment(kind)}/load={validate_path_segment(load_id)}"
        )

    def rejected(self, kind: str) -> DataFrame:
        """Read the rejected rows of the given kind across all loads."""
        return self.spark.read.parquet(f"{self.root}/rejects/{kind}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the output ``name`` and return it as read back from storage."""
        path = f"{self.root}/published/{validate_path_segment(name)}"
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").format(
            file_format
        ).save(path)
        return (
            self.spark.read.schema(df.schema)
            .format(file_format)
            .load(path)
            .select(df.columns)
        )

    def published(self, name: str) -> DataFrame:
        """Read a Parquet output published by an earlier job."""
        return self.spark.read.parquet(f"{self.root}/published/{name}")


def set_up_trial_run(
    spark: SparkSession, source: Source, batch_layout: BatchLayout = BatchLayout.LINES
) -> tuple[Inputs, Warehouse]:
    """Return the inputs in ``source`` and a scratch warehouse seeded with their stored users and documents."""
    inputs = Inputs.of(spark, source)
    initial_tables = {
        "users": inputs["stored_users"],
        "documents": inputs["stored_documents"],
    }
    return inputs, Warehouse.fresh(spark, batch_layout=batch_layout, **initial_tables)
