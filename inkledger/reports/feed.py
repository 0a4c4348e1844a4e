"""Reports on the change feed, which contains out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    desc_nulls_last,
    explode,
    flatten,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)

from inkledger.functions.times import floor_div, epoch_to_pacific_ntz
from inkledger.functions.values import all_not_null, is_signed
from inkledger.operators.joins import hot_keys
from inkledger.operators.keys import latest_per_key
from inkledger.operators.ordering import rank_within, slice_groups, with_previous
from inkledger.runs import NIGHTLY_LOOKBACK_DAYS
from inkledger.schemas import SEARCH_RECORD
from inkledger.sources.pages import PAGE_SIZE, envelope_fields, page_count


def signed_listing(feed: DataFrame) -> DataFrame:
    """Reproduce the service's paginated search for all owners: currently signed documents, latest change first.

    Each row includes its 1-based ``page`` and ``position``, and its owner's ``total_pages``.
    """
    latest = latest_per_key(
        feed.filter(all_not_null("id")).drop("received_at"),
        ["id"],
        ["changed", "change_id"],
    )
    signed = latest.filter(is_signed() & all_not_null("owner")).select(
        SEARCH_RECORD.names
    )
    return rank_within(signed, "owner", [desc_nulls_last("changed"), "id"]).select(
        *SEARCH_RECORD.names,
        (floor_div(col("rank"), PAGE_SIZE) + 1).alias("page"),
        (col("rank") % PAGE_SIZE + 1).cast("int").alias("position"),
        page_count(col("group_size")).alias("total_pages"),
    )


def listing_envelopes(listing: DataFrame) -> DataFrame:
    """Group a listing into one row per owner and page, in the service's response format."""
    # The collected list is bounded: a page holds at most PAGE_SIZE records.
    records = sort_array(
        collect_list(struct("position", struct(*SEARCH_RECORD.names).alias("record")))
    )
    pages = listing.groupBy("owner", "page", "total_pages").agg(
        records["record"].alias("records")
    )
    return pages.select(
        "owner", "page", *envelope_fields(col("records"), col("total_pages"))
    )


def rolling_volume(
    feed: DataFrame, window_days: int = NIGHTLY_LOOKBACK_DAYS
) -> DataFrame:
    """Count each owner's distinct signed documents per Pacific date, and over the rolling window ending on that date.

    A document counts once towards every date whose window contains one of its signings. Exploding these dates per
    document turns the rolling distinct count into a plain count, which supports partial aggregation.
    """
    signed_on = epoch_to_pacific_ntz(col("updated")).cast("date")
    window_ends = array_distinct(
        flatten(transform("dates", lambda day: sequence(day, day + (window_days - 1))))
    )
    return (
        feed.filter(is_signed() & all_not_null("id", "user_id", "updated"))
        .groupBy("user_id", "id")
        # The collected set is bounded: at most one entry per calendar day.
        .agg(collect_set(unix_date(signed_on)).alias("dates"))
        .select("user_id", "dates", explode(window_ends).alias("day"))
        .groupBy("user_id", date_from_unix_date("day").alias("signed_on"))
        .agg(
            count_if(array_contains("dates", col("day"))).alias("day_documents"),
            count("*").alias("week_documents"),
        )
        .filter(col("day_documents") > 0)
        .withColumn("week_pages", page_count(col("week_documents")))
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count status transitions and measure the seconds between entering one status and entering the next.

    Consecutive changes with the same status are collapsed, which also removes duplicate events. Documents usually
    have only a few changes; if one is a hot key, its history is split into slices to mitigate skew.
    """
    order_by = ["updated", "change_id"]
    changes = feed.filter(all_not_null("id", "status", "updated")).select(
        "id", "status", *order_by
    )
    if hot_keys(changes, "id"):
        changes = slice_groups(changes.distinct(), "id", order_by)
    collapsed = with_previous(changes, "id", order_by, ["status"]).filter(
        ~col("previous.status").eqNullSafe(col("status"))
    )
    transitions = with_previous(
        collapsed.drop("previous"), "id", order_by, ["status", "updated"]
    ).filter(all_not_null("previous"))
    elapsed = col("updated") - col("previous.updated")
    return (
        transitions.groupBy(
            "id",
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("steps"),
            F.sum(elapsed.cast("double")).alias("seconds"),
            F.max(elapsed).alias("longest"),
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("steps").alias("transitions"),
            count("*").alias("document_count"),
            (F.sum("seconds") / F.sum("steps")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )
