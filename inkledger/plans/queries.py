"""Load jobs exposed as named queries over a folder of input tables.

Each query writes to a new warehouse in the session's shared folder, seeded from the input folder's
``stored_users`` and ``stored_documents``. Inputs are never modified. To load a persistent warehouse or other dates,
call the jobs directly or use the CLI. Publish-only queries accept a persistent warehouse as ``into``.
"""

from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from inkledger.audits.batches import summarize_dates
from inkledger.operators.joins import flag_membership, lookup_join
from inkledger.plans import repair
from inkledger.plans.drill import simulate_crash_recovery
from inkledger.plans.takeover import create_tables, describe_tables
from inkledger.runs import CATCH_UP_RUN, DUE_RUN, LAST_LANDED_RUN, Run
from inkledger.session import checkpoint
from inkledger.sources.batches import BatchLayout
from inkledger.sources.inputs import Inputs, Source
from inkledger.sources.pages import parse_search_responses
from inkledger.warehouse import Warehouse, set_up_trial_run

JDBC_URL_SETTING = "spark.inkledger.jdbc.url"


def _filter_last_landed(rows: DataFrame) -> DataFrame:
    return rows.filter(col("dataloader") == LAST_LANDED_RUN.date)


def _with_owner(documents: DataFrame, owners: DataFrame, *columns: str) -> DataFrame:
    return lookup_join(
        documents,
        owners.select([col(name).alias(f"owner_{name}") for name in ("id", *columns)]),
        "owner_id",
    )


def _count_rows_by_date(spark: SparkSession, name: str) -> DataFrame:
    df = spark.table(name)
    load_date = (
        col("dataloader") if "dataloader" in df.columns else lit(None).cast("string")
    )
    grouped = df.groupBy(
        lit(name.partition(".")[2]).alias("table_name"), load_date.alias("dataloader")
    )
    return grouped.agg(
        count("*").alias("row_count"), count_distinct("id").alias("distinct_ids")
    )


def daily_run_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Fail and restart the nightly load twice, then return the documents with each owner's email and load date."""
    inputs, warehouse = set_up_trial_run(spark, source)
    simulate_crash_recovery(warehouse, inputs, DUE_RUN)
    return _with_owner(
        warehouse.documents.read(), warehouse.users.read(), "email", "dataloader"
    )


def create_target_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Create and populate the staging, user and document tables, rerun to exercise idempotency, and return counts."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    source_dfs = (
        inputs["staged_users"],
        inputs["stored_users"],
        inputs["stored_documents"],
    )
    create_tables(warehouse, *source_dfs)
    create_tables(warehouse, *source_dfs)
    return describe_tables(warehouse)


def catalog_batch_partitions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the date-partitioned JSON batches as a table, add the latest partition, and summarize each partition."""
    batches = Inputs.of(spark, source)["document_batches"]
    batch_folder = Warehouse.fresh(spark).batches
    is_latest = col("dataloader") == batches.agg(F.max("dataloader")).first()[0]
    table_name = f"landed_batches_{uuid4().hex}"
    batch_folder.land(batches.filter(~is_latest))
    batch_folder.register(table_name)
    batch_folder.land(batches.filter(is_latest))
    batch_folder.register(table_name)
    return summarize_dates(spark.table(table_name))


def backfill_document_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill all missed nightly extracts from the change feed, each into its own date partition."""
    inputs = Inputs.of(spark, source)
    change_feed = inputs["document_feed"]
    emails = inputs["export_emails"]
    return repair.backfill_batches(
        Warehouse.fresh(spark), change_feed, emails, CATCH_UP_RUN.date, DUE_RUN.date
    )


def refresh_resigned_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Update stored documents that were re-signed, and return the table with a ``refreshed`` flag."""
    inputs, warehouse = set_up_trial_run(spark, source)
    refreshed_df = repair.refresh_resigned(warehouse, inputs["document_feed"])
    return flag_membership(
        warehouse.documents.read(), "id", refreshed_df.select("id"), "refreshed"
    )


def release_orphan_documents(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Track documents quarantined for an unknown owner, and release those whose owner record has since arrived."""
    inputs, warehouse = set_up_trial_run(spark, source)
    return repair.release_orphans(
        warehouse, inputs["document_batches"], inputs["user_snapshots"], into
    )


def compact_document_batches(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Compact the overlapping batches into a deduplicated table."""
    return repair.compact_batches(
        Warehouse.or_fresh(spark, into), Inputs.of(spark, source)["document_batches"]
    )
