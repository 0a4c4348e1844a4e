"""Primary and foreign key checks, deduplication and upserts, implemented as joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, first, max_by, struct, when

from inkledger.functions.values import all_not_null
from inkledger.operators.joins import flag_membership, hot_keys, lookup_join

NULL_ID = "null_id"
REPEATED_ID = "repeated_id"
UNKNOWN_OWNER = "unknown_owner"


def _non_key_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in rows.columns if column not in keys]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls lowest. Each task shuffles only one row per key."""
    latest_row = max_by(struct(*_non_key_columns(rows, keys)), struct(*order))
    return (
        rows.groupBy(*keys)
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(rows.columns)
    )


def filter_unique_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key contains no nulls and occurs exactly once."""
    return (
        rows.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("_copies"),
            *(first(column).alias(column) for column in _non_key_columns(rows, keys))
        )
        .filter(col("_copies") == 1)
        .select(rows.columns)
    )


def check_primary_key(rows: DataFrame) -> DataFrame:
    """Add a rejection ``reason``: ``null_id``, ``repeated_id`` for every row with a duplicate id, or null if valid."""
    duplicate_ids = (
        rows.groupBy("id").agg(count("*").alias("_copies")).filter(col("_copies") > 1)
    )
    reason = when(col("id").isNull(), NULL_ID).when(
        col("_copies").isNotNull(), REPEATED_ID
    )
    return lookup_join(rows, duplicate_ids, "id", hot=hot_keys(rows, "id")).select(
        *rows.columns, reason.alias("reason")
    )


def check_owner_foreign_key(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Set ``reason`` to ``unknown_owner`` where a non-null ``owner_id`` matches no user, keeping existing reasons."""
    owner_violation = when(col("owner_id").isNotNull() & ~col("_known"), UNKNOWN_OWNER)
    reason = (
        coalesce("reason", owner_violation)
        if "reason" in rows.columns
        else owner_violation
    )
    return (
        flag_membership(rows, "owner_id", users.select("id"), "_known")
        .withColumn("reason", reason)
        .drop("_known")
    )


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks."""
    return checked_df.filter(col("reason").isNull()).drop("reason")


def get_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their rejection ``reason``."""
    return checked_df.filter(col("reason").isNotNull())


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``id``. Matched rows are fully replaced, even where source values are null.

    Ids must be unique on both sides. Only the source's ``id`` column is used in the join.
    """
    return target.join(source.select("id"), "id", "left_anti").unionByName(
        source.select(target.columns)
    )
