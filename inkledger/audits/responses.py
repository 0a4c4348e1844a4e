"""Audits of the service's raw responses."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    regexp_replace,
    schema_of_variant,
    shiftleft,
    size,
    struct,
    transform,
    try_parse_json,
    udf,
    when,
)

from inkledger.functions.values import all_not_null, parse_epoch
from inkledger.operators.joins import lookup_join
from inkledger.operators.listings import (
    listing_completeness,
    missing_ranges,
    tally_pages,
)
from inkledger.runs import Run
from inkledger.schemas import STRING, string_schema
from inkledger.session import checkpoint
from inkledger.sources.pages import (
    SEARCH_LISTING_KEYS,
    explode_page_records,
    parse_pages,
)

LISTING_KEY_COLUMNS = ("source", *SEARCH_LISTING_KEYS)

_SURROGATE_IN_KEY = r'\\u[dD][89a-fA-F](?:[^"\\]|\\.)*+"\s*:'
# Matches a JSON string (group 1) or a complete number token (first digit in group 2).
_STRING_OR_NUMBER = (
    r'("(?:[^"\\]++|\\.)*+")'
    r"|(?<![\w.+-])-?(?=(\d))(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\w.+-])"
)


def union_responses(member_pages: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Union member and search responses, tagged by ``source``. Member listings get a null ``searched_email``."""
    members = member_pages.withColumn("source", lit("members"))
    return members.unionByName(
        search_pages.withColumn("source", lit("search")), allowMissingColumns=True
    )


def _compute_page_counts(responses: DataFrame) -> DataFrame:
    # An empty record schema makes the parser validate the syntax without materializing any fields.
    return checkpoint(
        tally_pages(parse_pages(responses, string_schema()), LISTING_KEY_COLUMNS)
    )


def page_completeness(responses: DataFrame) -> DataFrame:
    """Return one row per listing, summarizing its failed responses and its missing and duplicate pages."""
    return listing_completeness(_compute_page_counts(responses), LISTING_KEY_COLUMNS)


def pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Return each listing's missing page ranges for the API client to refetch."""
    return missing_ranges(_compute_page_counts(responses), LISTING_KEY_COLUMNS)


def check_search_coverage(search_pages: DataFrame, emails: DataFrame) -> DataFrame:
    """Compare the expected emails with those actually searched, and count responses and records per email.

    ``state`` is the first that applies: ``not_searched``, ``not_exportable``, ``failed`` (no valid response), ``ok``.
    ``foreign_records`` counts records whose owner differs from the searched email, which the extract may skip.
    """
    email = col("searched_email")
    mismatched_records = F.filter(
        "records", lambda record: ~record["owner"].eqNullSafe(email)
    )
    page_stats = parse_pages(search_pages, string_schema("owner")).select(
        email.alias("email"),
        array_size("records").alias("size"),
        array_size(mismatched_records).alias("foreign"),
    )
    counts = page_stats.groupBy("email").agg(
        count("*").alias("responses"),
        count("size").alias("good_responses"),
        F.sum("size").alias("records"),
        F.sum("foreign").alias("foreign_records"),
    )
    expected_emails = (
        emails.toDF("email")
        .filter(all_not_null("email"))
        .distinct()
        .withColumn("wanted", lit(True))
    )
    state = (
        when(col("responses") == 0, "not_searched")
        .when(col("wanted").isNull(), "not_exportable")
        .when(col("good_responses") == 0, "failed")
        .otherwise("ok")
    )
    return (
        counts.join(expected_emails, "email", "full")
        .fillna(0)
        .select(*counts.columns, state.alias("state"))
    )


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Return every observed field path and JSON type, including nested objects, with the share of records that have it.

    Records with the same schema have the same fields, so the full scan only counts records per schema, and one
    sample record per schema is traversed.
    """

    @udf("array<struct<path: string, json_type: string>>", useArrow=True)
    def extract_field_types(record_json: str) -> list[tuple[str, str]]:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            float: "number",
            bool: "boolean",
            type(None): "null",
        }
        field_types = set()
        stack = [("", json.loads(record_json, parse_int=float))]
        while stack:
            prefix, fields = stack.pop()
            for key, value in fields.items():
                field_types.add(
                    (
                        (prefix + key).encode(errors="replace").decode(),
                        json_types[type(value)],
                    )
                )
                if isinstance(value, dict):
                    stack.append((f"{prefix}{key}.", value))
        return sorted(field_types)

    # VARIANT supports neither duplicate keys nor keys with unpaired surrogates. Group such records by their JSON text.
    variant = when(~col("record").rlike(_SURROGATE_IN_KEY), try_parse_json("record"))
    schema_key = coalesce(schema_of_variant(variant), "record")
    # Spark re-serializes records, turning numbers that overflow a double into strings. Only the type matters here.
    body = col("body")
    safe_body = when(
        body.rlike(r"\d[eE]\+?\d{2,}+[\s,}]|\d{200}"),
        regexp_replace(body, _STRING_OR_NUMBER, "$1$2"),
    )
    schema_samples = checkpoint(
        explode_page_records(
            parse_pages(
                responses.withColumn("body", safe_body.otherwise(body)), STRING
            ),
            "source",
        )
        .groupBy("source", schema_key)
        .agg(count("*").alias("records"), any_value("record").alias("example"))
        .select("source", "records", "example")
    )
    totals = schema_samples.groupBy("source").agg(F.sum("records").alias("total"))
    return (
        schema_samples.select(
            "source", "records", inline(extract_field_types("example"))
        )
        .groupBy("source", "path", "json_type")
        .agg(F.sum("records").alias("records"))
        .join(totals, "source")
        .select(
            "source",
            "path",
            "json_type",
            "records",
            (col("records") / col("total")).alias("share"),
        )
    )


def scan_until_first_miss(search_pages: DataFrame, run: Run) -> DataFrame:
    """Return the run's in-window records, flagging those ``reached`` by a scan that stops at the first out-of-window one.

    Search results are sorted by modification time rather than signing time, so stopping early misses documents. If a
    page has several responses, the first non-empty one is used.
    """
    indexed_records = transform(
        "records",
        lambda record, index: struct(
            (index + 1).alias("position"),
            record["id"].alias("id"),
            parse_epoch(record["updated"]).alias("updated"),
        ),
    )
    non_empty_response_id = when(size("records") > 0, col("response_id"))
    records = checkpoint(
        parse_pages(search_pages, string_schema("id", "updated"))
        .groupBy(*SEARCH_LISTING_KEYS, "page")
        .agg(min_by("records", non_empty_response_id).alias("records"))
        .select(*SEARCH_LISTING_KEYS, "page", inline(indexed_records))
    )
    in_window = run.covers(col("updated")).eqNullSafe(True)
    scan_position = shiftleft(col("page").cast("bigint"), 32) + col("position")
    cutoffs = (
        records.filter(~in_window)
        .groupBy(*SEARCH_LISTING_KEYS)
        .agg(F.min(scan_position).alias("first_miss"))
    )
    is_reached = col("first_miss").isNull() | (scan_position < col("first_miss"))
    return lookup_join(records.filter(in_window), cutoffs, SEARCH_LISTING_KEYS).select(
        *records.columns, is_reached.alias("reached")
    )
