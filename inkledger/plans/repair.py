"""Backfill and repair jobs for records that the nightly load missed, held back or left stale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    format_string,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from inkledger.functions.names import storage_key
from inkledger.functions.times import (
    floor_div,
    parse_load_date,
    format_load_date,
    epoch_to_pacific_ntz,
)
from inkledger.functions.values import all_not_null, is_signed
from inkledger.operators.joins import hot_keys, filter_by_membership, lookup_join
from inkledger.operators.keys import latest_per_key, filter_unique_key_rows, upsert
from inkledger.plans.documents import batch_columns
from inkledger.runs import (
    DAY,
    NIGHTLY_LOOKBACK_DAYS,
    WINDOW_END_OF_DAY,
    Run,
    load_dates,
)
from inkledger.schemas import BATCH_RECORD
from inkledger.session import checkpoint, materialize
from inkledger.warehouse import Warehouse


def build_missed_batches(
    feed: DataFrame,
    emails: DataFrame,
    first_date: str,
    last_date: str,
    lookback_days: int,
) -> DataFrame:
    """Build the batch records that the scheduled runs from ``first_date`` to ``last_date`` would have extracted.

    A run extracts each document's latest signing within its window. A signing therefore appears from the first run
    that ends after it, until it leaves the window or is superseded by the document's next signing. That range of runs
    is computed once per signing, and is exploded into one row per date only after the last shuffle.
    """
    start_run, end_run = (
        Run.on(date, lookback_days=lookback_days) for date in (first_date, last_date)
    )
    updated = col("updated")
    in_range = (updated > start_run.window_start) & (updated < end_run.window_end)
    signings = filter_by_membership(
        feed.filter(is_signed() & col("id").isNotNull() & in_range), "owner", emails
    )

    # Runs are numbered by their date, in days since the Unix epoch.
    signings = signings.withColumn(
        "first_run", floor_div(updated - WINDOW_END_OF_DAY, DAY) + 1
    )
    candidates = latest_per_key(signings, ["id", "first_run"], ["updated", "change_id"])
    last_in_window = floor_div(updated - WINDOW_END_OF_DAY - 1, DAY) + lookback_days
    last_before_next = (
        lead("first_run").over(Window.partitionBy("id").orderBy("first_run")) - 1
    )
    run_ranges = candidates.select(
        *batch_columns(),
        greatest("first_run", lit(start_run.window_end // DAY))
        .cast("int")
        .alias("from_run"),
        least(last_in_window, last_before_next, lit(end_run.window_end // DAY))
        .cast("int")
        .alias("to_run"),
    ).filter(col("from_run") <= col("to_run"))
    exploded = run_ranges.withColumn("run", explode(sequence("from_run", "to_run")))
    return exploded.select(
        *BATCH_RECORD.names,
        format_load_date(date_from_unix_date("run")).alias("dataloader"),
    )


def backfill_batches(
    warehouse: Warehouse,
    feed: DataFrame,
    emails: DataFrame,
    first_date: str,
    last_date: str,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite a date range's batch partitions from the change feed and read them back. Other dates are untouched."""
    dates = load_dates(first_date, last_date)
    warehouse.batches.replace_dates(
        build_missed_batches(feed, emails, first_date, last_date, lookback_days), dates
    )
    return warehouse.batches.read().filter(
        col("dataloader").between(first_date, last_date)
    )


def find_resigned_documents(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored documents that the feed shows as re-signed, with updated names, signing time and storage key."""
    signings = feed.filter(
        is_signed() & all_not_null("id", "updated", "owner", "document_name")
    ).select(
        "id", "updated", "change_id", "owner", "document_name", "original_filename"
    )
    latest = latest_per_key(signings, ["id"], ["updated", "change_id"])
    stored = documents.select(
        "id", "owner_id", "created", "added", col("updated").alias("stored_updated")
    )
    return (
        latest.withColumn("updated", epoch_to_pacific_ntz(col("updated")))
        .join(stored, "id")
        .filter(
            col("stored_updated").isNull() | (col("updated") > col("stored_updated"))
        )
        .withColumn(
            "s3_id", storage_key(col("owner"), col("updated"), col("document_name"))
        )
        .select(documents.columns)
    )


def refresh_resigned(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Atomically upsert re-signed documents to reference their latest file, and return the updated rows."""
    documents = warehouse.documents.read()
    updates = materialize(find_resigned_documents(documents, feed))
    warehouse.documents.replace(upsert(documents, updates))
    return updates


def release_orphans(
    warehouse: Warehouse,
    batches: DataFrame,
    snapshots: DataFrame,
    into: Warehouse | None = None,
) -> DataFrame:
    """Split the batch rows held back for an unknown owner by whether that owner has appeared in a snapshot.

    The rows are published as ``released_documents`` and ``held_documents`` to ``into``, or by default to ``warehouse``.
    Returns one row per document and owner, with the start and end dates of the hold.
    """
    keyed_rows = batches.filter(all_not_null("id", "owner_id"))
    hot_ids = hot_keys(keyed_rows, "id")
    hot_owners = hot_keys(keyed_rows, "owner_id")
    known_owners = warehouse.users.read().select(col("id").alias("owner_id"))
    unknown_owner_rows = lookup_join(
        keyed_rows, known_owners, "owner_id", "left_anti", hot=hot_owners
    )
    orphans = lookup_join(
        unknown_owner_rows,
        warehouse.documents.read().select("id"),
        "id",
        "left_anti",
        hot=hot_ids,
    )
    owner_first_seen = (
        filter_unique_key_rows(
            snapshots.select("id", "dataloader"), ["id", "dataloader"]
        )
        .groupBy(col("id").alias("owner_id"))
        .agg(F.min(parse_load_date(col("dataloader"))).alias("owner_arrived_on"))
    )
    joined = checkpoint(
        lookup_join(orphans, owner_first_seen, "owner_id", hot=hot_owners)
    )
    has_owner = col("owner_arrived_on").isNotNull()
    target = into or warehouse
    target.publish("released_documents", joined.filter(has_owner))
    target.publish("held_documents", joined.filter(~has_owner).drop("owner_arrived_on"))
    return (
        joined.groupBy("id", "owner_id", "owner_arrived_on")
        .agg(F.min(parse_load_date(col("dataloader"))).alias("held_since"))
        .withColumn(
            "released_on", when(has_owner, greatest("held_since", "owner_arrived_on"))
        )
        .withColumn("days_held", datediff("released_on", "held_since"))
        .drop("owner_arrived_on")
    )


def compact_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Deduplicate the overlapping batches, then publish and return each record with its first and last load dates."""
    # Integer dates are fixed-width, which lets Spark use hash aggregation for both steps.
    load_date = col("dataloader").cast("int")
    records = (
        batches.groupBy(*BATCH_RECORD.names, load_date.alias("date"))
        .count()
        .groupBy(*BATCH_RECORD.names)
        .agg(
            format_string("%08d", F.min("date")).alias("first_dataloader"),
            format_string("%08d", F.max("date")).alias("last_dataloader"),
            count("*").alias("batches"),
            F.sum("count").alias("copies"),
        )
    )
    return warehouse.publish(
        "compacted_batches", records, partition_by="first_dataloader"
    )
