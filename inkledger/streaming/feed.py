"""Streaming jobs on the change feed, which contains late, out-of-order and duplicate events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from inkledger.functions.times import (
    epoch_seconds,
    floor_div,
    format_load_date,
    epoch_to_utc_ntz,
)
from inkledger.functions.values import all_not_null, is_signed
from inkledger.operators.keys import latest_per_key
from inkledger.plans.documents import batch_columns
from inkledger.runs import DAY, HOUR, NIGHTLY_LOOKBACK_DAYS
from inkledger.schemas import BATCH, BIGINT, STRING, TIMESTAMP_NTZ, struct
from inkledger.streaming.runtime import MergeOnReadTable, start, start_foreach_batch
from inkledger.streaming.skew import distinct_rows, filter_by_allowlist
from inkledger.warehouse import Warehouse

EXTRACT_SCHEMA = struct(change_id=BIGINT, **dict.fromkeys(BATCH.names, STRING))
HOURLY_COUNTS_SCHEMA = struct(
    user_id=STRING, hour_start=TIMESTAMP_NTZ, signed_records=BIGINT, late_records=BIGINT
)
DOCUMENT_STATE_SCHEMA = struct(
    id=STRING,
    change_id=BIGINT,
    user_id=STRING,
    document_name=STRING,
    status=STRING,
    updated=BIGINT,
    times_signed=BIGINT,
    first_signed=BIGINT,
    revision=BIGINT,
)


def _extract_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/landing/signed_changes"


def extract_signed(
    warehouse: Warehouse,
    feed: DataFrame,
    export_emails: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated signed changes for allowlisted owners as JSON Lines, partitioned by date received.

    The streaming state holds one ``change_id`` per extracted record.
    """
    signed_changes = feed.filter(is_signed() & all_not_null("id", "updated")).drop(
        "status", "changed"
    )
    records = distinct_rows(
        filter_by_allowlist(signed_changes, "owner", export_emails, "change_id"),
        "change_id",
    ).select(
        "change_id",
        *batch_columns(),
        format_load_date(col("received_at")).alias("dataloader"),
    )
    writer = records.writeStream.format("json").partitionBy("dataloader")
    writer = writer.options(path=_extract_folder(warehouse), ignoreNullFields=False)
    return start(warehouse, "signed_extract", writer, every)


def extracted(warehouse: Warehouse) -> DataFrame:
    """Read the committed output of ``extract_signed``. Spark's sink log excludes files from incomplete micro-batches."""
    return warehouse.spark.read.schema(EXTRACT_SCHEMA).json(_extract_folder(warehouse))


def _hourly_table(warehouse: Warehouse) -> MergeOnReadTable:
    # Counts only increase, so the row with the highest count is the latest.
    deduplicate = partial(
        latest_per_key, keys=["user_id", "hour_start"], order=["signed_records"]
    )
    return MergeOnReadTable(
        warehouse.table("hourly_signings", HOURLY_COUNTS_SCHEMA), deduplicate
    )


def count_hourly(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count signed changes per owner and UTC signing hour, and how many arrived after the nightly lookback window."""
    is_late = (
        epoch_seconds(col("received_at")) - col("updated")
        >= NIGHTLY_LOOKBACK_DAYS * DAY
    )
    hour_start = epoch_to_utc_ntz(floor_div(col("updated"), HOUR) * HOUR)
    counts = (
        feed.filter(is_signed() & all_not_null("user_id", "updated"))
        .select(
            "change_id",
            "user_id",
            hour_start.alias("hour_start"),
            is_late.alias("late"),
        )
        .transform(distinct_rows, "change_id")
        .groupBy("user_id", "hour_start")
        .agg(count("*").alias("signed_records"), count_if("late").alias("late_records"))
    )
    return start_foreach_batch(
        warehouse,
        "hourly_signings",
        counts,
        _hourly_table(warehouse).add,
        every,
        "update",
    )


def hourly_counts(warehouse: Warehouse) -> DataFrame:
    """Read the current counts written by ``count_hourly``."""
    return _hourly_table(warehouse).read()


def _state_table(warehouse: Warehouse) -> MergeOnReadTable:
    deduplicate = partial(latest_per_key, keys=["id"], order=["revision"])
    return MergeOnReadTable(
        warehouse.table("document_state", DOCUMENT_STATE_SCHEMA), deduplicate
    )


def track_documents(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each document's latest change, ordered by ``changed`` then ``change_id``, and count its distinct signings.

    Signings are deduplicated before aggregation, so a document's aggregation state has a fixed size however often it is
    signed.
    """
    feed = feed.filter(all_not_null("id"))
    change = F.struct(
        "changed", "change_id", "user_id", "document_name", "status", "updated"
    )
    signings = feed.filter(is_signed() & all_not_null("updated")).select(
        "id", col("updated").alias("signed")
    )
    states = (
        feed.select("id", change.alias("change"))
        .unionByName(distinct_rows(signings, "id", "signed"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("change").alias("latest"),
            count("signed").alias("times_signed"),
            F.min("signed").alias("first_signed"),
            count("*").alias("revision"),
        )
        .select("id", "latest.*", "times_signed", "first_signed", "revision")
    )
    return start_foreach_batch(
        warehouse,
        "document_state",
        states,
        _state_table(warehouse).add,
        every,
        "update",
    )


def document_states(warehouse: Warehouse) -> DataFrame:
    """Read the current document states written by ``track_documents``."""
    return _state_table(warehouse).read().drop("revision")
