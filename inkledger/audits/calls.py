"""Audits of API calls to the service: rate limit usage and avoidable downloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from inkledger.functions.times import epoch_seconds, floor_div, epoch_to_utc_ntz
from inkledger.operators.joins import lookup_join
from inkledger.runs import HOUR
from inkledger.session import checkpoint

CALLS_PER_HOUR = 500

_REQUEST_KEY_COLUMNS = [
    "organization_id",
    "endpoint",
    "searched_email",
    "page",
    "document_id",
    "document_updated",
]


def request_budget(calls: DataFrame, limit: int = CALLS_PER_HOUR) -> DataFrame:
    """Count total, over-limit and wasted calls per organization and clock hour.

    A call is wasted if it failed or duplicated an earlier success: the same page on the same UTC date, or the same
    signing's file at any time. Every success after a request's first is a duplicate, so only the hour of the first is
    needed. This lets calls from a stuck client be aggregated map-side instead of sorted.
    """
    is_download = col("endpoint") == "download"
    successes = col("successes")
    remaining_quota = when(
        col("rate_remaining").rlike(r"\A[0-9]{1,9}\z"),
        col("rate_remaining").try_cast("bigint"),
    )
    # The window input is pre-aggregated to one row per request and hour.
    request_window = Window.partitionBy(
        *_REQUEST_KEY_COLUMNS, when(~is_download, floor_div(col("hour"), 24))
    )
    has_first_success = col("hour").eqNullSafe(
        F.min(when(successes > 0, col("hour"))).over(request_window)
    )
    duplicates = when(is_download & col("document_id").isNull(), 0).otherwise(
        successes - has_first_success.cast("int")
    )
    wasted_call_columns = ["failed_calls", "repeated_downloads", "repeated_pages"]
    return (
        calls.groupBy(
            *_REQUEST_KEY_COLUMNS,
            floor_div(epoch_seconds(col("called_at")), HOUR).alias("hour"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(col("http_status") == 200).alias("successes"),
            F.min(remaining_quota).alias("remaining"),
        )
        .withColumn("repeats", duplicates)
        .groupBy("organization_id", "hour")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(col("calls") - successes).alias("failed_calls"),
            F.sum(when(is_download, col("repeats")).otherwise(0)).alias(
                "repeated_downloads"
            ),
            F.sum(when(is_download, 0).otherwise(col("repeats"))).alias(
                "repeated_pages"
            ),
            F.min("remaining").alias("min_remaining"),
        )
        .select(
            "organization_id",
            epoch_to_utc_ntz(col("hour") * HOUR).alias("hour_start"),
            "calls",
            greatest(col("calls") - limit, lit(0)).alias("over_limit"),
            *wasted_call_columns,
            sum(map(col, wasted_call_columns)).alias("wasted_calls"),
            "min_remaining",
        )
    )


def build_download_plan(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return ``needs_download`` and the first matching ``reason`` for each distinct id and key in the manifest.

    ``no_id`` and ``no_key`` entries cannot be stored. ``missing`` and ``empty`` files need downloading, as do
    ``shared_key`` files, which may hold another document. ``stored`` files, most of a seven-day window, are skipped.
    """
    entries = checkpoint(
        manifest.groupBy("id", "s3_id").agg(count("*").alias("extracted_rows"))
    )
    latest_size = max_by("size_bytes", struct("modified_at", "upload_id"))
    upload_stats = uploads.groupBy("s3_id").agg(
        count("*").alias("stored_copies"), latest_size.alias("size_bytes")
    )
    key_stats = (
        entries.groupBy("s3_id")
        .agg(count("id").alias("ids"))
        .join(upload_stats, "s3_id", "left")
    )
    reason = (
        when(col("id").isNull(), "no_id")
        .when(col("s3_id").isNull(), "no_key")
        .when(col("stored_copies") == 0, "missing")
        .when(col("size_bytes") == 0, "empty")
        .when(col("ids") > 1, "shared_key")
        .otherwise("stored")
    )
    return (
        lookup_join(entries, key_stats, "s3_id")
        .fillna({"stored_copies": 0})
        .select(*entries.columns, "stored_copies", "size_bytes", reason.alias("reason"))
        .withColumn(
            "needs_download", col("reason").isin("missing", "empty", "shared_key")
        )
    )
