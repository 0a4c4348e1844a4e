"""Test the published output, physical plans and edge cases of reports and audits."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object

from inkledger.audits.responses import build_field_inventory
from inkledger.catalog import discover_queries
from inkledger.reports import documents, feed
from inkledger.schemas import SEARCH_RECORD
from inkledger.sources.pages import explode_page_records, parse_pages
from tests.support import (
    assert_tables_equal,
    get_expected_result,
    get_physical_plan,
    sorted_rows,
)


def test_listing_round_trips_through_published_pages(spark, warehouse, sample):
    listing_df = feed.signed_listing(sample["document_feed"])
    warehouse.publish("pages", feed.listing_envelopes(listing_df), file_format="json")
    raw_df = spark.read.text(f"{warehouse.root}/published/pages").toDF("body")
    pages_df = raw_df.withColumn(
        "page", get_json_object("body", "$.page").cast("bigint")
    )
    records_df = explode_page_records(
        parse_pages(pages_df, listing_df.select(SEARCH_RECORD.names).schema),
        "page",
        "total_pages",
    )
    assert_tables_equal(
        records_df.select("record.*", "page", "position", "total_pages"), listing_df
    )
    assert listing_df.agg(F.max("page")).first()[0] > 1


def test_republishing_register_drops_stale_partitions(warehouse, awkward):
    register_df = documents.register(
        awkward["stored_documents"], awkward["stored_users"], awkward["archive_objects"]
    )
    warehouse.publish("register", register_df, partition_by="signed_month")
    warehouse.publish(
        "register",
        register_df.filter("signed_month >= '2024-11'"),
        partition_by="signed_month",
    )
    partitions = sorted(
        path.name
        for path in Path(warehouse.root).glob("published/register/signed_month=*")
    )
    assert partitions == ["signed_month=2024-11", "signed_month=unknown"]


def test_status_transitions_are_unchanged_by_hot_key_splitting(
    awkward, shuffled_plans, monkeypatch
):
    monkeypatch.setattr(feed, "hot_keys", lambda df, key: ["d0"])
    assert_tables_equal(
        feed.status_transitions(awkward["document_feed"]),
        get_expected_result("status_transitions", awkward.folder),
    )


@pytest.mark.parametrize(
    "name", ["storage_keys", "missed_late_documents", "rolling_week_volume"]
)
def test_feed_queries_use_predicate_pushdown_and_column_pruning_without_python_udfs(
    spark, sample, name
):
    plan = get_physical_plan(discover_queries()[name](spark, sample))
    assert "EqualTo(status,signed)" in plan
    assert "original_filename" not in plan
    assert "Python" not in plan


def test_top_owners_uses_partial_window_group_limit(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        discover_queries()["top_owners_per_month"](spark, sample)
    )


def test_field_inventory_handles_malformed_and_duplicate_keys(spark):
    # Synthetic records with an unpaired surrogate key and a duplicate key.
    body = r'{"data":[{"\ud800":1,"a":"\ud83d\ude00"},{"a":null,"a":"again"}]}'
    responses_df = spark.createDataFrame(
        [("search", body)], "source string, body string"
    )
    actual = sorted_rows(
        build_field_inventory(responses_df), "path", "json_type", "share"
    )
    assert actual == [("?", "number", 0.5), ("a", "string", 1)]


def test_field_inventory_classifies_overflowing_values_as_numbers(spark):
    # Synthetic edge-case responses; the second is invalid JSON.
    bodies = [
        '{"data":[{"a":-1e999,"1e999 ":"1e999","b":' + "9" * 400 + ".5}]}",
        '{"data":[{"c":1e5e999}]}',
    ]
    responses_df = spark.createDataFrame(
        [("search", body) for body in bodies], "source string, body string"
    )
    actual = sorted_rows(build_field_inventory(responses_df), "path", "json_type")
    assert actual == [("1e999 ", "string"), ("a", "number"), ("b", "number")]
