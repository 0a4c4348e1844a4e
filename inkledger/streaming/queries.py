"""Named queries for the streaming jobs. Each processes all available data in an input folder into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from inkledger.runs import DUE_RUN
from inkledger.sources.inputs import Inputs, Source
from inkledger.streaming import downloads, feed, loads
from inkledger.warehouse import Warehouse, set_up_trial_run


def stream_document_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the JSON batches as they land, and return the newly appended documents."""
    inputs, warehouse = set_up_trial_run(spark, source)
    warehouse.batches.land(inputs["document_batches"])
    loads.load_documents(warehouse)
    return warehouse.documents.read_appended()


def stream_user_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the CSV snapshots as they land, and return the user table."""
    inputs, warehouse = set_up_trial_run(spark, source)
    warehouse.snapshots.land_dated(inputs["user_snapshots"])
    loads.upsert_users(warehouse)
    return warehouse.users.read()


def stream_signed_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the signed documents of allowlisted owners from the change feed, deduplicating changes."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    feed.extract_signed(
        warehouse, inputs.stream("document_feed"), inputs["export_emails"]
    )
    return feed.extracted(warehouse)


def stream_hourly_signings(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed records per owner and hour, along with how many arrived too late for the nightly extract."""
    warehouse = Warehouse.fresh(spark)
    feed.count_hourly(warehouse, Inputs.of(spark, source).stream("document_feed"))
    return feed.hourly_counts(warehouse)


def stream_document_state(spark: SparkSession, source: Source) -> DataFrame:
    """Track each document's current status and signing count."""
    warehouse = Warehouse.fresh(spark)
    feed.track_documents(warehouse, Inputs.of(spark, source).stream("document_feed"))
    return feed.document_states(warehouse)


def stream_download_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match search results to their downloads, and report documents whose file didn't arrive within an hour."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    downloads.match_downloads(
        warehouse,
        inputs.stream("search_pages"),
        inputs.stream("document_files"),
        DUE_RUN,
    )
    return downloads.download_matches(warehouse)
