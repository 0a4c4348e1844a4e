"""Reports on the stored documents and their files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    element_at,
    floor,
    grouping_id,
    lit,
    row_number,
    when,
)

from inkledger.functions.names import (
    is_regular_key,
    extract_key_folder,
    extract_key_month,
)
from inkledger.functions.times import (
    clock_change_kind,
    epoch_seconds,
    format_month,
    pacific_to_utc,
)
from inkledger.functions.values import all_not_null
from inkledger.operators.joins import lookup_join
from inkledger.operators.ordering import rank_within


def convert_times_to_utc(documents: DataFrame) -> DataFrame:
    """Convert each document's Pacific timestamps to UTC, flag DST gaps and overlaps, and compute its load delay."""
    columns = []
    for name in ("created", "updated"):
        columns.append(pacific_to_utc(col(name)).alias(f"{name}_utc"))
        columns.append(clock_change_kind(col(name)).alias(f"{name}_kind"))
    load_delay = epoch_seconds(col("added")) - epoch_seconds(
        pacific_to_utc(col("updated"))
    )
    return documents.select("id", *columns, load_delay.alias("load_delay_seconds"))


def register(documents: DataFrame, users: DataFrame, objects: DataFrame) -> DataFrame:
    """Enrich every document with its signing month, owner details and archived file size."""
    owners = users.select(
        col("id").alias("owner_id"),
        col("full_name").alias("owner_name"),
        col("email").alias("owner_email"),
        col("status").alias("owner_status"),
        "subscription_type",
    )
    with_file_size = lookup_join(
        documents, objects.select("s3_id", "size_bytes"), "s3_id"
    )
    return lookup_join(with_file_size, owners, "owner_id").select(
        "id",
        "document_name",
        col("updated").alias("signed_at"),
        coalesce(format_month(col("updated")), lit("unknown")).alias("signed_month"),
        "s3_id",
        "size_bytes",
        *owners.columns,
    )


def _count_by_month_and_owner(documents: DataFrame) -> DataFrame:
    signed = documents.filter(all_not_null("updated"))
    month = format_month(col("updated")).alias("signed_month")
    return signed.groupBy(month, "owner_id").agg(count("*").alias("document_count"))


def monthly_rollup(documents: DataFrame, users: DataFrame) -> DataFrame:
    """Count signed documents and distinct owners by month and subscription type, by month, and in total."""
    subscription_types = users.select(col("id").alias("owner_id"), "subscription_type")
    counts = _count_by_month_and_owner(documents).join(
        subscription_types, "owner_id", "left"
    )
    # A rollup of empty input has no grand total, so add a zero-count placeholder. Its own groups are filtered out below.
    placeholder = documents.sparkSession.range(1, numPartitions=1).toDF(
        "document_count"
    )
    level = element_at(
        lit(["month_and_type", "month", None, "total"]), grouping_id().cast("int") + 1
    )
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .rollup("signed_month", "subscription_type")
        .agg(
            level.alias("level"),
            F.sum("document_count").alias("document_count"),
            count_distinct("owner_id").alias("owner_count"),
        )
        .filter(col("signed_month").isNotNull() | (col("level") == "total"))
        .select(
            "level",
            "signed_month",
            "subscription_type",
            "document_count",
            "owner_count",
        )
    )


def top_owners(documents: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top owners by signed documents, with their share of the month. Ties are broken by id."""
    counts = _count_by_month_and_owner(documents.filter(all_not_null("owner_id")))
    totals = counts.groupBy("signed_month").agg(
        F.sum("document_count").alias("month_total")
    )
    # Spark applies the limit in every task before the shuffle, so no single partition has to hold all of a month's owners.
    rank_window = Window.partitionBy("signed_month").orderBy(
        desc("document_count"), "owner_id"
    )
    top_ranked = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    share = (col("document_count") / col("month_total")).alias("share")
    return (
        top_ranked.join(totals, "signed_month")
        .join(users.select(col("id").alias("owner_id"), "email"), "owner_id", "left")
        .select("signed_month", "place", "owner_id", "email", "document_count", share)
    )


def time_to_sign(documents: DataFrame) -> DataFrame:
    """Compute each owner's mean, exact median and exact 90th percentile of the seconds from creation to signature.

    Spark's ``percentile`` holds an owner's values in one task's memory. Instead, durations are ranked across tasks,
    and each percentile is interpolated from the one or two rows at its position.
    """
    duration = (epoch_seconds(col("updated")) - epoch_seconds(col("created"))).alias(
        "duration"
    )
    valid_documents = documents.filter(
        all_not_null("owner_id") & (col("updated") >= col("created"))
    )
    # The tiebreaker allows many rows with the same duration to be split across tasks too.
    durations = valid_documents.select(
        "owner_id", duration, F.hash("id").alias("tie_break")
    )

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("group_size") - 1) * fraction
        lower, upper = (
            F.max(when(col("rank") == bound(position), col("duration")))
            for bound in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        rank_within(durations, "owner_id", ["duration", "tie_break"])
        .groupBy("owner_id")
        .agg(
            count("*").alias("document_count"),
            avg("duration").alias("mean_seconds"),
            interpolate_percentile(0.5).alias("median_seconds"),
            interpolate_percentile(0.9).alias("p90_seconds"),
        )
    )


def archive_usage(objects: DataFrame) -> DataFrame:
    """Sum files and bytes by owner folder and signing month, with running totals. Irregular keys form a null group."""
    key = when(is_regular_key(col("s3_id")), col("s3_id"))
    cumulative_window = Window.partitionBy("folder").orderBy("signed_month")
    return (
        objects.select(key.alias("key"), "size_bytes")
        .groupBy(
            extract_key_folder(col("key")).alias("folder"),
            extract_key_month(col("key")).alias("signed_month"),
        )
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("running_bytes", F.sum("total_bytes").over(cumulative_window))
    )
