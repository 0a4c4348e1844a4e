"""Approximate aggregations using mergeable sketches whose size doesn't grow with the feed.

Each scan task produces one sketch. A large scan has hundreds of thousands of tasks, so sketches are merged in two
stages: first within merge buckets (the ``lane`` column), then across them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from inkledger.functions.times import epoch_seconds
from inkledger.functions.values import all_not_null
from inkledger.schemas import BINARY, DATE, struct
from inkledger.warehouse import Warehouse

DAILY_SKETCHES = struct(received_on=DATE, documents=BINARY, owners=BINARY)

# 2^14 HyperLogLog registers take 8 kB and have a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size takes up to 200 kB and has a rank error below 0.04 percent at 99 percent confidence.
KLL_SIZE = 8192
MERGE_BUCKETS = 256

_SKETCH_TABLE = "daily_distinct_sketches"


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def build_daily_distinct_sketches(feed: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``documents`` and ``owners``, with one row per received date."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_LOG_REGISTERS
        )

    return (
        feed.select(
            "id",
            "user_id",
            col("received_at").cast("date").alias("received_on"),
            _merge_bucket(),
        )
        .groupBy("received_on", "lane")
        .agg(
            build_sketch("id").alias("documents"),
            build_sketch("user_id").alias("owners"),
        )
        .groupBy("received_on")
        .agg(*(hll_union_agg(name).alias(name) for name in ("documents", "owners")))
    )


def get_incremental_changes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return feed rows from the latest sketch date onward, as that date may be incomplete. The scan skips earlier dates."""
    latest_date = (
        warehouse.table(_SKETCH_TABLE, DAILY_SKETCHES)
        .read()
        .agg(F.max("received_on"))
        .first()[0]
    )
    return (
        feed.filter(col("received_at") >= lit(latest_date).cast("timestamp_ntz"))
        if latest_date
        else feed
    )


def upsert_daily_sketches(warehouse: Warehouse, new_changes: DataFrame) -> DataFrame:
    """Append sketches of the new feed rows to the warehouse and return all stored sketches.

    Sketches for the same date merge as a union, so it is safe to load a date incrementally or to reprocess rows.
    """
    table = warehouse.table(_SKETCH_TABLE, DAILY_SKETCHES)
    table.append(build_daily_distinct_sketches(new_changes))
    return table.read()


def estimate_weekly_distinct(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct documents and owners per date and per trailing window, using only the daily sketches."""
    window_ends = sequence("received_on", date_add("received_on", window_days - 1))
    is_same_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    sketch_columns = ("documents", "owners")
    return (
        sketches.select(
            *sketch_columns, posexplode(window_ends).alias("age", "received_on")
        )
        .groupBy("received_on")
        .agg(
            bool_or(is_same_day).alias("received"),
            *(
                estimate_distinct(when(is_same_day, col(name))).alias(f"day_{name}")
                for name in sketch_columns
            ),
            *(
                estimate_distinct(col(name)).alias(f"week_{name}")
                for name in sketch_columns
            ),
        )
        .filter("received")
        .drop("received")
    )


def estimate_arrival_delays(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from a change to its arrival, per status. Duplicate deliveries are counted."""
    delay = (epoch_seconds(col("received_at")) - col("updated")).alias("delay")
    ranks = lit([percentile / 100 for percentile in percentiles])
    delays = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", KLL_SIZE), ranks
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "delays")
    return (
        feed.filter(all_not_null("status", "updated"))
        .select("status", delay, _merge_bucket())
        .groupBy("status", "lane")
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint("delay", KLL_SIZE).alias("sketch"),
        )
        .groupBy("status")
        .agg(F.sum("records").alias("records"), delays.alias("delays"))
        .select(
            "status",
            "records",
            explode(by_percentile).alias("percentile", "delay_seconds"),
        )
        .select("status", "percentile", "records", "delay_seconds")
    )


def find_frequent_owners(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all owners with at least ``min_share`` of the feed's rows, and none with less than half that share.

    A frequent-items sketch with m counters has a count error below 3.5 / m of all rows. With 16 / ``min_share``
    counters the error is under a quarter of ``min_share``, so a threshold at three quarters guarantees both bounds.
    """
    num_counters = int(16 / min_share)
    max_candidates = int(2 / min_share)
    merged = call_function("approx_top_k_combine", col("sketch"), lit(num_counters))
    candidates = call_function("approx_top_k_estimate", merged, lit(max_candidates))
    return (
        feed.filter(all_not_null("user_id"))
        .select("user_id", _merge_bucket())
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("user_id"), lit(num_counters)
            ).alias("sketch"),
        )
        # Group by a constant so that an empty feed yields no rows. A global aggregate would fail with no sketches to merge.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("total_rows"), candidates.alias("candidates"))
        .select(inline("candidates").alias("user_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
