"""Audits of archive keys, archived files and downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    contains,
    count,
    greatest,
    lit,
    max_by,
    octet_length,
    sha2,
    startswith,
    struct,
    substring,
    when,
)

from inkledger.functions.names import clean_name, record_key, storage_key
from inkledger.functions.values import all_not_null, is_signed
from inkledger.operators.joins import flag_membership, lookup_join
from inkledger.session import checkpoint

# A complete PDF starts with the header marker and has the EOF marker within its last 1024 bytes.
PDF_START = b"%PDF-"
PDF_END = b"%%EOF"
PDF_END_WITHIN = 1024


def get_clean_file_names(records: DataFrame) -> DataFrame:
    """Return each distinct ``document_name`` with its sanitized file name, ``clean_name``."""
    names = (
        records.select("document_name").filter(all_not_null("document_name")).distinct()
    )
    return names.withColumn("clean_name", clean_name(col("document_name")))


def get_signed_archive_keys(feed: DataFrame) -> DataFrame:
    """Return the archive key of each signed change. The key is null if the owner, signing time or name is null."""
    changes = (
        feed.filter(is_signed())
        .select("change_id", "id", "owner", "updated", "document_name")
        .distinct()
    )
    return changes.select("change_id", "id", record_key().alias("s3_id"))


def find_key_collisions(feed: DataFrame) -> DataFrame:
    """Return one row per document and colliding archive key. ``survives`` flags the document uploaded last.

    ``clock_change`` flags collisions caused by two timestamps having the same local time when daylight saving ends.
    """
    signings = feed.filter(
        is_signed() & all_not_null("id", "owner", "updated", "document_name")
    )
    documents = checkpoint(
        signings.select(record_key().alias("s3_id"), "id", "change_id", "updated")
        .groupBy("s3_id", "id")
        .agg(
            F.max("change_id").alias("upload"),
            F.min("updated").alias("earliest"),
            F.max("updated").alias("latest"),
        )
    )
    shared_keys = (
        documents.groupBy("s3_id")
        .agg(
            count("*").alias("document_count"),
            F.max("upload").alias("last_upload"),
            (F.min("earliest") != F.max("latest")).alias("clock_change"),
        )
        .filter(col("document_count") > 1)
    )
    is_latest_upload = (col("upload") == col("last_upload")).alias("survives")
    collisions = lookup_join(documents, shared_keys, "s3_id", "inner")
    return collisions.select(
        "s3_id", "id", "document_count", is_latest_upload, "clock_change"
    )


def reconcile(
    archive_objects: DataFrame, documents: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the reconciliation ``state`` of every key in the archive or the document table.

    An orphaned file is ``superseded`` if a batch maps its key to a document stored under a different key,
    ``not_loaded`` if a batch maps it to a document that was never loaded, and ``unreferenced`` otherwise.
    """
    batch_keys = batches.filter(all_not_null("s3_id")).select("s3_id", "id").distinct()
    key_records = (
        archive_objects.select("s3_id", "size_bytes")
        .unionByName(
            documents.select("s3_id", lit(1).alias("stored_row")),
            allowMissingColumns=True,
        )
        .unionByName(
            flag_membership(batch_keys, "id", documents.select("id"), "loaded").drop(
                "id"
            ),
            allowMissingColumns=True,
        )
    )
    row_count = col("stored_rows")
    size = col("size_bytes")
    is_loaded = col("loaded")
    state = (
        when(size.isNull(), "missing_file")
        .when(row_count > 1, "shared")
        .when((row_count == 1) & (size == 0), "empty_file")
        .when(row_count == 1, "ok")
        .when(is_loaded, "superseded")
        .when(~is_loaded, "not_loaded")
        .otherwise("unreferenced")
    )
    return (
        key_records.filter(all_not_null("s3_id"))
        .groupBy("s3_id")
        .agg(
            count("stored_row").alias("stored_rows"),
            F.max("size_bytes").alias("size_bytes"),
            bool_or("loaded").alias("loaded"),
        )
        .filter((row_count > 0) | size.isNotNull())
        .select("s3_id", "stored_rows", "size_bytes", state.alias("state"))
    )


def build_rename_plan(
    documents: DataFrame, users: DataFrame, archive_objects: DataFrame
) -> DataFrame:
    """Plan the moves needed to store each file under its owner's current email.

    ``action`` is ``no_file`` if the source file is missing, ``conflict`` if the target key already holds a file or is
    also another document's target, and ``move`` otherwise.
    """
    owners = users.filter(all_not_null("email")).select(
        col("id").alias("owner_id"), "email"
    )
    valid_documents = documents.filter(
        all_not_null("owner_id", "updated", "document_name")
    )
    new_key = storage_key(col("email"), col("updated"), col("document_name")).alias(
        "new_key"
    )
    key_mapping = checkpoint(
        lookup_join(valid_documents, owners, "owner_id", "inner").select(
            "id", col("s3_id").alias("old_key"), new_key
        )
    )
    file_keys = archive_objects.select("s3_id")
    # Each document contributes its target key once, so a count above 1 means a conflict with a file or another document.
    conflicts = (
        key_mapping.select("new_key")
        .union(file_keys)
        .groupBy("new_key")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    moves = key_mapping.filter(~col("old_key").eqNullSafe(col("new_key")))
    moves = flag_membership(
        flag_membership(moves, "old_key", file_keys, "has_file"),
        "new_key",
        conflicts,
        "contested",
    )
    action = (
        when(~col("has_file"), "no_file")
        .when(col("contested"), "conflict")
        .otherwise("move")
    )
    return moves.select("id", "old_key", "new_key", action.alias("action"))


def verify_downloads(downloads: DataFrame) -> DataFrame:
    """Return each document's latest complete PDF, or else its latest attempt, with ``verdict``, size and checksum.

    File contents are validated map-side, so only the validation results are shuffled.
    """
    content = col("content")
    size = octet_length("content")
    tail = substring(
        content, greatest(size - PDF_END_WITHIN, lit(0)) + 1, PDF_END_WITHIN
    )
    status = (
        when(content.isNull(), "failed")
        .when(size == 0, "empty")
        .when(~startswith(content, lit(PDF_START)), "not_pdf")
        .when(~contains(tail, lit(PDF_END)), "truncated")
        .otherwise("ok")
    )
    validation_results = downloads.filter(all_not_null("id")).select(
        "id",
        "download_id",
        status.alias("verdict"),
        size.cast("bigint").alias("size_bytes"),
        sha2(content, 256).alias("sha256"),
    )
    sort_key = struct(col("verdict") == "ok", "download_id")
    best_attempt = max_by(
        struct("download_id", "verdict", "size_bytes", "sha256"), sort_key
    )
    per_document = validation_results.groupBy("id").agg(
        count("*").alias("attempts"), best_attempt.alias("chosen")
    )
    return per_document.select("id", "attempts", "chosen.*")


def verify_uploads(
    uploads: DataFrame, records: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compare each key's uploads by checksum with the complete downloads of the signed ``records`` for that key.

    ``state`` is the first that applies: ``unchecked`` if there is nothing to compare, ``intact`` if the latest upload
    matches, ``restorable`` if an earlier one does, and ``damaged`` otherwise. ``sound_upload_id`` identifies the latest
    matching upload and ``id`` its document. File contents are never shuffled, and uploads are not fanned out across
    all documents that share their key.
    """
    valid_downloads = (
        verify_downloads(downloads)
        .filter(col("verdict") == "ok")
        .select("id", "sha256")
    )
    document_keys = (
        records.filter(is_signed()).select(record_key().alias("s3_id"), "id").distinct()
    )
    expected_checksums = checkpoint(
        lookup_join(document_keys, valid_downloads, "id", "inner")
        .groupBy("s3_id", "sha256")
        .agg(count("*").alias("documents"), F.min("id").alias("id"))
    )
    sort_key = struct("modified_at", "upload_id")
    per_key = (
        lookup_join(uploads, expected_checksums, ["s3_id", "sha256"])
        .groupBy("s3_id")
        .agg(
            max_by(struct("upload_id", "sha256"), sort_key).alias("current"),
            max_by(struct("upload_id", "id"), when(all_not_null("id"), sort_key)).alias(
                "sound"
            ),
        )
        .join(
            expected_checksums.groupBy("s3_id").agg(
                F.sum("documents").alias("documents")
            ),
            "s3_id",
            "left",
        )
    )
    state = (
        when(~all_not_null("documents", "current.sha256"), "unchecked")
        .when(col("sound.upload_id") == col("current.upload_id"), "intact")
        .when(all_not_null("sound"), "restorable")
        .otherwise("damaged")
    )
    return per_key.select(
        "s3_id",
        col("current.upload_id").alias("current_upload_id"),
        coalesce("documents", lit(0)).alias("document_count"),
        col("sound.upload_id").alias("sound_upload_id"),
        "sound.id",
        state.alias("state"),
    )
