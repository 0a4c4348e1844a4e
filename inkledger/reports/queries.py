"""Named report queries over a directory of input tables.

Published outputs overwrite their previous version in the ``into`` warehouse. If it is omitted, a new warehouse is used.
"""

from pyspark.sql import DataFrame, SparkSession

from inkledger.reports import documents, feed, users
from inkledger.runs import LAST_MERGED_RUN, Run
from inkledger.sources.inputs import Inputs, Source
from inkledger.warehouse import Warehouse


def document_times_to_utc(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the document table's Pacific timestamps to UTC, and flag those in a DST gap or overlap."""
    return documents.convert_times_to_utc(Inputs.of(spark, source)["stored_documents"])


def contract_register(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Publish the register of all signed documents with their owner and file, partitioned by signing month."""
    inputs = Inputs.of(spark, source)
    register = documents.register(
        inputs["stored_documents"], inputs["stored_users"], inputs["archive_objects"]
    )
    return Warehouse.or_fresh(spark, into).publish(
        "contract_register", register, partition_by="signed_month"
    )


def monthly_signing_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed documents and active owners by month and subscription type, with subtotals and a grand total."""
    inputs = Inputs.of(spark, source)
    return documents.monthly_rollup(inputs["stored_documents"], inputs["stored_users"])


def top_owners_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ten owners with the most signed documents in each month."""
    inputs = Inputs.of(spark, source)
    return documents.top_owners(inputs["stored_documents"], inputs["stored_users"])


def time_to_sign_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each owner's mean, median and 90th percentile time from document creation to signature."""
    return documents.time_to_sign(Inputs.of(spark, source)["stored_documents"])


def archive_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the archive's files and bytes by owner folder and signing month."""
    return documents.archive_usage(Inputs.of(spark, source)["archive_objects"])


def page_signed_documents(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Paginate every owner's signed documents, 30 per page, and publish the pages as JSON Lines."""
    listing = feed.signed_listing(Inputs.of(spark, source)["document_feed"])
    Warehouse.or_fresh(spark, into).publish(
        "signed_pages", feed.listing_envelopes(listing), file_format="json"
    )
    return listing.select("id", "owner", "changed", "page", "position", "total_pages")


def rolling_week_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count each owner's signed documents per day and over the trailing seven days."""
    return feed.rolling_volume(Inputs.of(spark, source)["document_feed"])


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count document status transitions and measure their durations."""
    return feed.status_transitions(Inputs.of(spark, source)["document_feed"])


def user_history(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Publish each user's versions of email, status, rights and subscription, with their dates of validity."""
    history = users.build_user_history(Inputs.of(spark, source)["user_snapshots"])
    return Warehouse.or_fresh(spark, into).publish("user_history", history)


def snapshot_daily_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the daily snapshots into a change log of added users, removed users and changed values."""
    return users.daily_changes(Inputs.of(spark, source)["user_snapshots"])


def owner_as_of_signing(spark: SparkSession, source: Source) -> DataFrame:
    """Join each landed signing to its owner's account state as of the signing date."""
    inputs = Inputs.of(spark, source)
    return users.owner_as_of_signing(
        inputs["document_batches"], inputs["user_snapshots"]
    )


def dormant_users(
    spark: SparkSession, source: Source, run: Run = LAST_MERGED_RUN
) -> DataFrame:
    """List paying users with no login for 90 days as of ``run``, by default the last run that merged the user table."""
    inputs = Inputs.of(spark, source)
    return users.find_dormant_users(
        inputs["stored_users"], inputs["stored_documents"], run.window_end
    )


def departed_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored users missing from the latest snapshot, and whether documents still reference them."""
    inputs = Inputs.of(spark, source)
    return users.find_departed_users(
        inputs["stored_users"], inputs["user_snapshots"], inputs["stored_documents"]
    )
