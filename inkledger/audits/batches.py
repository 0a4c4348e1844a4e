"""Audits of the landed document batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lag,
    lit,
    struct,
    when,
)

from inkledger.functions.times import parse_batch_time
from inkledger.functions.values import all_not_null


def summarize_dates(batches: DataFrame) -> DataFrame:
    """Return the row count, distinct id count, and earliest and latest parseable signing time per load date."""
    return (
        batches.select(
            "dataloader", "id", parse_batch_time(col("updated")).alias("updated")
        )
        .groupBy("dataloader")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("updated").alias("first_updated"),
            F.max("updated").alias("last_updated"),
        )
    )


def compute_batch_overlap(batches: DataFrame) -> DataFrame:
    """Count the ids per batch that are new, carried over from the previous batch, returning after a gap, or dropped."""
    # The window input has at most one row per id and load date. Null ids are kept but not counted, so no date is lost.
    previous_date = lag("dataloader").over(
        Window.partitionBy("id").orderBy("dataloader")
    )
    id_history = (
        batches.select("id", "dataloader")
        .distinct()
        .withColumn("seen_on", previous_date)
    )
    per_date = (
        id_history.groupBy("dataloader", "seen_on")
        .agg(count("id").alias("ids"))
        .groupBy("dataloader")
        .agg(
            F.sum("ids").alias("ids"),
            F.sum(when(col("seen_on").isNull(), col("ids")).otherwise(0)).alias(
                "first_seen"
            ),
            F.max(struct("seen_on", "ids")).alias("most_recent"),
        )
    )
    # An unpartitioned window is safe here: only one row per load date remains.
    date_window = Window.orderBy("dataloader")
    in_previous_batch = col("most_recent.seen_on") == lag("dataloader").over(
        date_window
    )
    return per_date.withColumn(
        "carried", when(in_previous_batch, col("most_recent.ids")).otherwise(0)
    ).select(
        "dataloader",
        "ids",
        "first_seen",
        "carried",
        (col("ids") - col("first_seen") - col("carried")).alias("returned"),
        (lag("ids", default=0).over(date_window) - col("carried")).alias("dropped"),
    )


def reconcile_with_table(batches: DataFrame, documents: DataFrame) -> DataFrame:
    """Check whether the document table holds the latest version of each landed document.

    A missing document is flagged ``lost`` if it is absent from the latest batch, since no later load will include it.
    """
    landed_documents = (
        batches.filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.max(parse_batch_time(col("updated"))).alias("landed_updated"),
            F.max(col("dataloader").cast("int")).alias("last_date"),
        )
    )
    stored_documents = documents.select(
        "id", col("updated").alias("stored_updated"), lit(True).alias("stored")
    )
    is_missing = col("stored").isNull()
    state = (
        when(is_missing, "missing")
        .when(col("landed_updated") > col("stored_updated"), "stale")
        .when(col("landed_updated") < col("stored_updated"), "ahead")
        .when(col("landed_updated") == col("stored_updated"), "current")
        .otherwise("unknown")
    )
    latest_load_date = batches.agg(F.max(col("dataloader").cast("int"))).scalar()
    return landed_documents.join(stored_documents, "id", "left").select(
        "id",
        "landed_updated",
        "stored_updated",
        state.alias("state"),
        format_string("%08d", "last_date").alias("last_dataloader"),
        (is_missing & (col("last_date") < latest_load_date)).alias("lost"),
    )
