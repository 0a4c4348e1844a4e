"""Audits of how well the nightly lookback window covers late-arriving signings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from inkledger.functions.times import epoch_seconds, floor_div
from inkledger.functions.values import all_not_null, is_signed
from inkledger.runs import DAY, NIGHTLY_LOOKBACK_DAYS, WINDOW_END_OF_DAY


def compute_required_lookback(feed: DataFrame) -> DataFrame:
    """Return each signing with its first arrival time and the minimum lookback, in days, needed to capture it.

    The minimum applies to the first run whose window ends after both the signing time and the arrival time.
    Each later run needs one more day.
    """
    available_at = greatest(epoch_seconds(col("first_received")), "updated")
    first_run_end = (
        floor_div(available_at - WINDOW_END_OF_DAY, DAY) + 1
    ) * DAY + WINDOW_END_OF_DAY
    return (
        feed.filter(is_signed() & all_not_null("id", "updated"))
        .groupBy("id", "updated")
        .agg(F.min("received_at").alias("first_received"))
        .withColumn(
            "days_needed",
            (floor_div(first_run_end - col("updated"), DAY) + 1).cast("int"),
        )
    )


def find_missed_signings(
    feed: DataFrame, lookback_days: int = NIGHTLY_LOOKBACK_DAYS
) -> DataFrame:
    """Return the signings that arrive too late for any run with the given lookback."""
    return compute_required_lookback(feed).filter(col("days_needed") > lookback_days)


def compute_lookback_coverage(feed: DataFrame, max_days: int = 30) -> DataFrame:
    """Count the signings captured and the rows extracted across all runs for each lookback up to ``max_days``.

    With a lookback of L, a signing that needs n days is extracted by L - n + 1 runs, so a single histogram of n
    is enough to evaluate every lookback.
    """
    capped_days = least("days_needed", lit(max_days + 1)).alias("needed")
    bucket_counts = compute_required_lookback(feed).groupBy(capped_days).count()
    histogram = bucket_counts.agg(collect_list(struct("needed", "count")).alias("bars"))
    lookbacks = histogram.select(
        "bars", explode(sequence(lit(1), lit(max_days))).alias("lookback_days")
    )

    def sum_weighted(weight_fn):
        return aggregate(
            "bars",
            lit(0).cast("bigint"),
            lambda acc, bucket: acc + bucket["count"] * weight_fn(bucket),
        )

    def count_runs(bucket):
        return greatest(col("lookback_days") - bucket["needed"] + 1, lit(0))

    return lookbacks.select(
        "lookback_days",
        sum_weighted(lambda bucket: 1).alias("signings"),
        sum_weighted(lambda bucket: least(count_runs(bucket), lit(1))).alias("caught"),
        sum_weighted(count_runs).alias("extracted_rows"),
    ).withColumn("caught_share", try_divide("caught", "signings"))
