"""User reports, including history rebuilt from the daily snapshots because the merge overwrites previous values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    lpad,
    nullif,
    posexplode,
    row_number,
    struct,
    when,
)

from inkledger.functions.times import floor_div, parse_load_date, parse_batch_time
from inkledger.functions.values import all_not_null
from inkledger.operators.joins import lookup_join
from inkledger.operators.keys import filter_unique_key_rows
from inkledger.operators.ordering import build_load_calendar
from inkledger.runs import DAY

TRACKED_COLUMNS = (
    "email",
    "status",
    "access_rights",
    "banned",
    "subscription_status",
    "subscription_type",
)
STANDING_COLUMNS = ("status", "banned", "access_rights", "subscription_status")


def _get_daily_states(snapshots: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return at most one row per user and date, which bounds per-user windows. Rows with duplicate keys are all dropped."""
    states = filter_unique_key_rows(
        snapshots.select("id", "dataloader", *columns), ["id", "dataloader"]
    )
    return states.select(
        "id", parse_load_date(col("dataloader")).alias("snapshot_date"), *columns
    )


def build_user_history(snapshots: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 history of the tracked columns, with an exclusive ``valid_to``.

    A user's absence from a snapshot neither closes nor opens a version.
    """
    user_window = Window.partitionBy("id").orderBy("snapshot_date")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        _get_daily_states(snapshots, TRACKED_COLUMNS)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(user_window)),
        )
        .filter(~col("unchanged"))
        .select(
            "id",
            row_number().over(user_window).alias("version"),
            *TRACKED_COLUMNS,
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(user_window).alias("valid_to"),
        )
    )


def daily_changes(snapshots: DataFrame) -> DataFrame:
    """Diff consecutive snapshots into ``added`` users, ``removed`` users and ``changed`` values.

    Each row is exploded into the new side of its own date and the old side of the next, so a single aggregation
    compares all dates. An id that is duplicated on either side is excluded from that comparison.
    """
    columns = [name for name in snapshots.columns if name not in ("id", "dataloader")]
    current_load = when(col("previous_load").isNotNull(), col("dataloader"))
    with_calendar = snapshots.filter(all_not_null("id")).join(
        broadcast(build_load_calendar(snapshots)), "dataloader"
    )
    comparisons = posexplode(array("next_load", current_load)).alias(
        "is_new", "dataloader"
    )
    exploded = with_calendar.select("id", struct(*columns).alias("row"), comparisons)
    old_row, new_row = (when(col("is_new") == side, col("row")) for side in (0, 1))
    changed_pairs = (
        exploded.filter(all_not_null("dataloader"))
        .groupBy("dataloader", "id")
        .agg(
            any_value(old_row, True).alias("old"),
            any_value(new_row, True).alias("new"),
            greatest(count(old_row), count(new_row)).alias("copies"),
        )
        .filter((col("copies") == 1) & ~col("old").eqNullSafe(col("new")))
    )

    def build_diff(name: str, old_value=None, new_value=None):
        values = lit(old_value).cast("string").alias("old_value"), lit(new_value).cast(
            "string"
        ).alias("new_value")
        return struct(lit(name).alias("column_name"), *values)

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    column_diffs = array(
        *(build_diff(name, col("old")[name], col("new")[name]) for name in columns)
    )
    entries = when(change_type == "changed", column_diffs).otherwise(
        array(build_diff("id"))
    )
    return (
        changed_pairs.select(
            "dataloader", "id", change_type.alias("kind"), inline(entries)
        )
        .filter(
            (col("kind") != "changed") | ~col("old_value").eqNullSafe(col("new_value"))
        )
        .select("dataloader", "id", "column_name", "kind", "old_value", "new_value")
    )


def owner_as_of_signing(batches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each landed signing to its owner's latest snapshot on or before that date (``basis`` is ``before``).

    Signings that predate the owner's first snapshot use that one (``after``); owners with no snapshot get nulls (``none``).
    """
    user_window = Window.partitionBy("id").orderBy("snapshot_date")
    states = _get_daily_states(snapshots, STANDING_COLUMNS).select(
        col("id").alias("owner_id"),
        "snapshot_date",
        *STANDING_COLUMNS,
        lag("snapshot_date").over(user_window).isNull().alias("is_first"),
        lead("snapshot_date").over(user_window).alias("replaced_on"),
    )
    signings = (
        batches.select(
            "id", "owner_id", parse_batch_time(col("updated")).alias("signed_at")
        )
        .filter(all_not_null("id", "owner_id", "signed_at"))
        .distinct()
    )
    signed_on = col("signed_at").cast("date")
    has_started = col("snapshot_date") <= signed_on
    join_condition = (has_started | col("is_first")) & (
        col("replaced_on").isNull() | (signed_on < col("replaced_on"))
    )
    basis = when(has_started, "before").when(~has_started, "after").otherwise("none")
    joined = lookup_join(signings, states, "owner_id", where=join_condition)
    return joined.select(
        *signings.columns, basis.alias("basis"), "snapshot_date", *STANDING_COLUMNS
    )


def _with_document_count(users: DataFrame, documents: DataFrame) -> DataFrame:
    owner_stats = documents.groupBy(col("owner_id").alias("id")).agg(
        count("*").alias("document_count"), F.max("updated").alias("last_signed_at")
    )
    return users.join(owner_stats, "id", "left").fillna({"document_count": 0})


def find_dormant_users(
    users: DataFrame, documents: DataFrame, as_of: int, idle_days: int = 90
) -> DataFrame:
    """Find active subscribers who never logged in, or have no login in the ``idle_days`` before epoch second ``as_of``."""
    last_login = nullif("last_login", lit(0))
    is_idle = last_login.isNull() | (last_login <= as_of - idle_days * DAY)
    dormant = users.filter((col("subscription_status") == "active") & is_idle)
    days_since_login = floor_div(as_of - last_login, DAY).alias("idle_days")
    return _with_document_count(
        dormant.select("id", "email", "subscription_type", days_since_login), documents
    )


def find_departed_users(
    users: DataFrame, snapshots: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find stored users missing from the latest snapshot. They are ``removable`` if no document references them."""
    # Integer dates are fixed-width, which lets Spark use hash aggregation.
    max_load_date = F.max(col("dataloader").cast("int"))
    last_seen = col("last_seen")
    departed = (
        users.select("id", "email")
        .join(
            snapshots.groupBy("id").agg(max_load_date.alias("last_seen")), "id", "left"
        )
        .filter(
            last_seen.isNull() | (last_seen < snapshots.agg(max_load_date).scalar())
        )
        .withColumn("last_seen", lpad(last_seen.cast("string"), 8, "0"))
    )
    return (
        _with_document_count(departed, documents)
        .drop("last_signed_at")
        .withColumn("removable", col("document_count") == 0)
    )
