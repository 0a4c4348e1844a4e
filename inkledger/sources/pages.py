"""The service's paginated responses: ``{"data": [record, ...], "meta": {"pagination": {"total_pages": n}}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode_outer,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from inkledger.functions.times import floor_div
from inkledger.functions.values import parse_epoch, parse_whole_number
from inkledger.schemas import BIGINT, SEARCH_EPOCH_FIELDS, SEARCH_RECORD, STRING, struct

PAGE_SIZE = 30

# Key columns that identify a paginated listing.
MEMBER_LISTING_KEYS = ("organization_id",)
SEARCH_LISTING_KEYS = ("organization_id", "searched_email")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _body_hash() -> Column:
    return xxhash64("body")


def _parse_body(element_type: DataType) -> Column:
    """Parse ``body`` as the first element of an array, followed by the sentinel ``{"end": <body hash>}``.

    Spark's parser stops after the first value and tolerates type mismatches, so on its own it would accept a truncated
    body or trailing content. The sentinel exposes both without a second parse, and the hash stops a body from forging it.
    """
    wrapped_body = concat(
        lit("["), "body", lit(',{"end":'), _body_hash().cast("string"), lit("}]")
    )
    return from_json(wrapped_body, ArrayType(element_type), _STRICT_JSON_OPTIONS)


def _is_valid_json(parsed: Column, sentinel_hash: Column) -> Column:
    return (array_size(parsed) == 2) & (sentinel_hash == _body_hash())


def parse_pages(responses: DataFrame, record_schema: DataType) -> DataFrame:
    """Add ``records`` and ``total_pages`` from each response's ``body``.

    Both are null for unreadable responses (anything but JSON with a data array). Only those keep their ``body``.
    """
    envelope_schema = struct(
        data=ArrayType(record_schema),
        meta=struct(pagination=struct(total_pages=STRING)),
        end=BIGINT,
    )
    page = get("parsed", 0)
    is_readable = (
        _is_valid_json(col("parsed"), get("parsed", 1)["end"])
        & page["data"].isNotNull()
    )
    return (
        responses.withColumn("parsed", _parse_body(envelope_schema))
        .withColumns(
            {
                "records": when(is_readable, page["data"]),
                "total_pages": when(
                    is_readable,
                    parse_whole_number(page["meta"]["pagination"]["total_pages"]),
                ),
                "body": when(is_readable, None).otherwise(col("body")),
            }
        )
        .drop("parsed")
    )


def get_unreadable_responses(pages: DataFrame) -> DataFrame:
    """Return the parsed pages that have no data array, with their body and the failure ``reason``."""
    parsed = _parse_body(STRING)
    reason = (
        when(coalesce(trim("body"), lit("")) == "", "no_body")
        .when(
            _is_valid_json(
                parsed, get_json_object(get(parsed, 1), "$.end").try_cast(BIGINT)
            ),
            "not_a_page",
        )
        .otherwise("not_json")
    )
    return (
        pages.filter(col("records").isNull())
        .drop("records", "total_pages")
        .withColumn("reason", reason)
    )


def explode_page_records(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed pages into one row per ``record``, with its 1-based ``position`` and the page's ``keep_cols``."""
    # An inner explode would make Spark infer a filter on the array, and parse each body again to evaluate it.
    return (
        pages.select(
            *keep_cols, posexplode_outer("records").alias("position", "record")
        )
        .filter(col("position").isNotNull())
        .withColumn("position", col("position") + 1)
    )


def extract_search_records(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten parsed search pages into records, with numeric epoch fields and their source response and position."""
    fields = [
        (
            parse_epoch(col("record")[name])
            if name in SEARCH_EPOCH_FIELDS
            else col("record")[name]
        ).alias(name)
        for name in SEARCH_RECORD.names
    ]
    records = explode_page_records(
        pages, "response_id", *SEARCH_LISTING_KEYS, "page", *keep_cols
    )
    return records.select(
        "response_id", "position", *SEARCH_LISTING_KEYS, "page", *fields, *keep_cols
    )


def parse_search_responses(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse raw search responses into typed records, passing through ``keep_cols``. Also works on streams."""
    return extract_search_records(parse_pages(responses, SEARCH_RECORD), *keep_cols)


def page_count(record_count: Column) -> Column:
    """Return the number of pages needed for ``record_count`` records."""
    return floor_div(record_count + (PAGE_SIZE - 1), PAGE_SIZE)


def envelope_fields(records: Column, total_pages: Column) -> list[Column]:
    """Build a page's ``data`` and ``meta`` fields in the format that ``parse_pages`` expects."""
    pagination = F.struct(
        lit(PAGE_SIZE).alias("per_page"), total_pages.alias("total_pages")
    )
    return [
        records.alias("data"),
        F.struct(pagination.alias("pagination")).alias("meta"),
    ]
