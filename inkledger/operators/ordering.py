"""Rank and lag operators for ordered groups that may be too large for one task.

A window function processes each group in a single task. These operators range-partition the rows into slices of
similar size regardless of group, process each slice separately, and carry one row per group and slice across the
partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from inkledger.operators.joins import lookup_join
from inkledger.session import checkpoint

SLICE_COLUMN = "_slice"


def rank_within(
    df: DataFrame, group_key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` in its group, and ``group_size``. ``order`` should not produce large ties."""
    # Checkpoint to fix the sampled range boundaries, so both uses below see the same slices.
    numbered_df = checkpoint(
        df.repartitionByRange(group_key, *order)
        .sortWithinPartitions(group_key, *order)
        .withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                "_number": monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(group_key)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy(SLICE_COLUMN)) - col(
        "_rows"
    )
    offsets = (
        numbered_df.groupBy(group_key, SLICE_COLUMN)
        .agg(count("*").alias("_rows"), F.min("_number").alias("_first"))
        .select(
            group_key,
            SLICE_COLUMN,
            (preceding_row_count - col("_first")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    joined_df = lookup_join(
        numbered_df, offsets, [group_key, SLICE_COLUMN], "inner", match_nulls=True
    )
    return joined_df.select(
        *df.columns, (col("_number") + col("_offset")).alias("rank"), "group_size"
    )


def slice_groups(df: DataFrame, group_key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition the groups into slices for ``with_previous``. The slices remain valid after filtering."""
    return checkpoint(
        df.repartitionByRange(group_key, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_previous(
    df: DataFrame, group_key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row.

    Input from ``slice_groups`` is processed per slice; other input uses one window partition per group.
    """
    row_struct = struct(*columns)
    if SLICE_COLUMN not in df.columns:
        return df.withColumn(
            "previous",
            lag(row_struct).over(Window.partitionBy(group_key).orderBy(*order)),
        )
    boundary_df = (
        df.groupBy(group_key, SLICE_COLUMN)
        .agg(max_by(row_struct, struct(*order)).alias("_last"))
        .select(
            group_key,
            SLICE_COLUMN,
            lag("_last")
            .over(Window.partitionBy(group_key).orderBy(SLICE_COLUMN))
            .alias("_carried"),
        )
    )
    lagged_df = df.withColumn(
        "previous",
        lag(row_struct).over(
            Window.partitionBy(group_key, SLICE_COLUMN).orderBy(*order)
        ),
    )
    return (
        lagged_df.join(
            boundary_df.filter(col("_carried").isNotNull()),
            [group_key, SLICE_COLUMN],
            "left",
        )
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop("_carried")
    )


def build_load_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct load date (``dataloader``) with its ``previous_load`` and ``next_load``.

    There is at most one row per calendar day regardless of table size, so the result is safe to broadcast.
    """
    date_window = Window.orderBy("dataloader")
    load_dates = df.select("dataloader").distinct()
    return load_dates.withColumns(
        {
            "previous_load": lag("dataloader").over(date_window),
            "next_load": lead("dataloader").over(date_window),
        }
    )
