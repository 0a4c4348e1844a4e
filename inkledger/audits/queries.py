"""Audits exposed as named queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.audits import (
    archive,
    batches,
    calls,
    lookback,
    quality,
    responses,
    users,
)
from inkledger.functions.times import parse_batch_time
from inkledger.runs import DUE_RUN, LAST_LANDED_RUN, Run
from inkledger.sources.inputs import Inputs, Source
from inkledger.sources.pages import parse_search_responses


def _load_responses(spark: SparkSession, source: Source) -> DataFrame:
    inputs = Inputs.of(spark, source)
    return responses.union_responses(inputs["member_pages"], inputs["search_pages"])


def page_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Check every member listing and document search for missing, failed and duplicate pages."""
    return responses.page_completeness(_load_responses(spark, source))


def pages_to_refetch(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing page ranges for each member listing and document search."""
    return responses.pages_to_refetch(_load_responses(spark, source))


def page_field_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every field and JSON type the service returns, to detect schema drift before it breaks a load."""
    return responses.build_field_inventory(_load_responses(spark, source))


def scan_until_first_miss(
    spark: SparkSession, source: Source, run: Run = DUE_RUN
) -> DataFrame:
    """Show which in-window documents a scan would reach if it stopped at the first out-of-window document."""
    return responses.scan_until_first_miss(
        Inputs.of(spark, source)["search_pages"], run
    )


def clean_file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Convert every document name to a short, safe ASCII file name."""
    return archive.get_clean_file_names(Inputs.of(spark, source)["document_feed"])


def storage_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Build the archive key of every signed change."""
    return archive.get_signed_archive_keys(Inputs.of(spark, source)["document_feed"])


def storage_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents that map to the same archive key and overwrite each other's files."""
    return archive.find_key_collisions(Inputs.of(spark, source)["document_feed"])


def reconcile_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the archive with the document table to find missing, shared and orphaned files."""
    inputs = Inputs.of(spark, source)
    return archive.reconcile(
        inputs["archive_objects"],
        inputs["stored_documents"],
        inputs["document_batches"],
    )


def archive_rename_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan the moves needed to store archived files under their owner's current email."""
    inputs = Inputs.of(spark, source)
    return archive.build_rename_plan(
        inputs["stored_documents"], inputs["stored_users"], inputs["archive_objects"]
    )


def verify_downloads(spark: SparkSession, source: Source) -> DataFrame:
    """Check that downloads are complete PDFs, and show which documents must be downloaded again."""
    return archive.verify_downloads(Inputs.of(spark, source)["document_files"])


def verify_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Verify archive uploads against download checksums, and find the upload that can restore a corrupted file."""
    inputs = Inputs.of(spark, source)
    records = parse_search_responses(inputs["search_pages"])
    return archive.verify_uploads(
        inputs["archive_uploads"], records, inputs["document_files"]
    )


def request_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each organization's hourly API calls with the rate limit of 500, and count wasted calls."""
    return calls.request_budget(Inputs.of(spark, source)["service_calls"])


def batch_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the documents per batch that are new, carried over, returning after a gap or dropped."""
    return batches.compute_batch_overlap(Inputs.of(spark, source)["document_batches"])


def reconcile_batches_and_table(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the document table holds the latest version of every landed document."""
    inputs = Inputs.of(spark, source)
    return batches.reconcile_with_table(
        inputs["document_batches"], inputs["stored_documents"]
    )


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find null keys, duplicate keys and unknown owners in the staged and landed data."""
    inputs = Inputs.of(spark, source)
    landed_tables = inputs["user_snapshots"], inputs["document_batches"]
    return quality.constraint_violations(
        inputs["staged_users"], *landed_tables, inputs["stored_users"]
    )


def classify_user_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each user by whether the merge would insert, update, keep or reject the record."""
    inputs = Inputs.of(spark, source)
    return users.classify_changes(inputs["staged_users"], inputs["stored_users"])


def export_list_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find export list entries that match no user, match several, or differ from one only by case or whitespace."""
    inputs = Inputs.of(spark, source)
    return users.audit_export_list(inputs["export_emails"], inputs["stored_users"])


def unexported_signings(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed documents that are never archived because their owner is not on the export list."""
    inputs = Inputs.of(spark, source)
    return users.unexported_signings(inputs["document_feed"], inputs["export_emails"])


def owner_email_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find signed documents whose owner email, used as the archive folder name, differs from the user's email."""
    inputs = Inputs.of(spark, source)
    return users.find_owner_mismatches(inputs["document_feed"], inputs["stored_users"])


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group user ids that have ever shared an email, since their files are stored in the same archive folders."""
    inputs = Inputs.of(spark, source)
    user_emails = (
        inputs["stored_users"]
        .select("id", "email")
        .union(inputs["user_snapshots"].select("id", "email"))
        .union(inputs["document_feed"].select("user_id", "owner"))
    )
    return users.linked_accounts(user_emails.toDF("user_id", "email"))


def missed_late_documents(spark: SparkSession, source: Source) -> DataFrame:
    """List late-arriving signings missed by the seven-day lookback."""
    return lookback.find_missed_signings(Inputs.of(spark, source)["document_feed"])


def lookback_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the signings captured and the rows extracted for lookbacks of 1 to 30 days."""
    return lookback.compute_lookback_coverage(Inputs.of(spark, source)["document_feed"])
