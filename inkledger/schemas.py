"""Explicit schemas for all reads. Schemas are never inferred, so dirty or empty input can't change a column type."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_schema(*names: str) -> StructType:
    """Build a schema in which every field is a string."""
    return struct(**dict.fromkeys(names, STRING))


# Records in the service's API responses.
MEMBER_RECORD = struct(
    id=STRING,
    full_name=STRING,
    email=STRING,
    status=STRING,
    access_rights=STRING,
    banned=BOOLEAN,
    created_at=BIGINT,
    subscription=string_schema("status", "type"),
    last_login=struct(
        last_login=BIGINT, ip=STRING, application=STRING, created_at=BIGINT
    ),
)
# Epoch timestamps arrive as numbers or strings, so they are read as strings and cast afterwards.
SEARCH_EPOCH_FIELDS = ("created", "updated", "changed")
SEARCH_RECORD = string_schema(
    "id",
    "user_id",
    "owner",
    "document_name",
    "original_filename",
    "status",
    *SEARCH_EPOCH_FIELDS
)

# Target tables. The staging table shares the user table's schema.
USER = struct(
    id=STRING,
    full_name=STRING,
    email=STRING,
    status=STRING,
    last_login=BIGINT,
    access_rights=STRING,
    banned=STRING,
    ip=STRING,
    application=STRING,
    created_at=BIGINT,
    subscription_status=STRING,
    subscription_type=STRING,
    last_login_datetime=TIMESTAMP_NTZ,
    created_at_datetime=TIMESTAMP_NTZ,
    toexport=BOOLEAN,
    dataloader=STRING,
)
DOCUMENT = struct(
    id=STRING,
    owner_id=STRING,
    document_name=STRING,
    created=TIMESTAMP_NTZ,
    updated=TIMESTAMP_NTZ,
    added=TIMESTAMP_NTZ,
    original_filename=STRING,
    s3_id=STRING,
)

# Landed files. ``dataloader`` is the load date as yyyyMMdd: a data column in snapshots, the partition directory in batches.
SNAPSHOT = string_schema(*USER.names)
BATCH_RECORD = string_schema(
    "id",
    "owner_id",
    "document_name",
    "created",
    "updated",
    "original_filename",
    "s3_id",
)
BATCH = string_schema(*BATCH_RECORD.names, "dataloader")

INPUT_SCHEMAS = {
    "member_pages": struct(
        response_id=BIGINT,
        organization_id=STRING,
        page=INT,
        fetched_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
    "search_pages": struct(
        response_id=BIGINT,
        organization_id=STRING,
        searched_email=STRING,
        page=INT,
        fetched_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
    "export_emails": string_schema("email"),
    "document_files": struct(
        download_id=BIGINT, id=STRING, downloaded_at=TIMESTAMP_NTZ, content=BINARY
    ),
    "document_feed": struct(
        change_id=BIGINT,
        id=STRING,
        user_id=STRING,
        owner=STRING,
        document_name=STRING,
        original_filename=STRING,
        status=STRING,
        created=BIGINT,
        updated=BIGINT,
        changed=BIGINT,
        received_at=TIMESTAMP_NTZ,
    ),
    "user_snapshots": SNAPSHOT,
    "document_batches": BATCH,
    "archive_objects": struct(
        s3_id=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP_NTZ, content_type=STRING
    ),
    "archive_uploads": struct(
        upload_id=BIGINT,
        s3_id=STRING,
        size_bytes=BIGINT,
        modified_at=TIMESTAMP_NTZ,
        content_type=STRING,
        sha256=STRING,
    ),
    "service_calls": struct(
        call_id=BIGINT,
        organization_id=STRING,
        called_at=TIMESTAMP_NTZ,
        endpoint=STRING,
        page=INT,
        searched_email=STRING,
        document_id=STRING,
        document_updated=BIGINT,
        http_status=INT,
        rate_remaining=STRING,
        rate_reset=STRING,
    ),
    "staged_users": USER,
    "stored_users": USER,
    "stored_documents": DOCUMENT,
}
