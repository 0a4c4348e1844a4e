"""Test load jobs: rejected records, and that reruns, restarts and backfills match a normal run."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from inkledger import Inputs, Run, Warehouse
from inkledger.plans import repair
from inkledger.plans.takeover import create_tables, describe_tables
from inkledger.runs import DUE_RUN
from inkledger.warehouse import set_up_trial_run
from tests.support import (
    assert_tables_equal,
    read_files_recursively,
    make_df,
    sorted_rows,
    write_inputs,
)

SIGNED_AT = DUE_RUN.window_end - 3600


def make_page_body(records, total_pages=1):
    return json.dumps(
        {"data": records, "meta": {"pagination": {"total_pages": total_pages}}}
    )


def make_signed_record(doc_id, **overrides):
    defaults = {
        "id": doc_id,
        "document_name": doc_id,
        "user_id": "new",
        "owner": "listed",
        "status": "signed",
    }
    return defaults | {"created": 1714583472, "updated": SIGNED_AT} | overrides


@pytest.fixture(scope="module")
def night(spark, tmp_path_factory):
    """Build inputs for one nightly run, with one or two rows per outcome. Names, responses and files are synthetic."""
    members = [
        {
            "id": "new",
            "email": "listed",
            "created_at": 5,
            "last_login": {"last_login": 1714583472, "created_at": 60},
        },
        {
            "id": "known",
            "email": "Listed",
            "banned": False,
            "created_at": 5,
            "last_login": None,
        },
        *[{"id": "twice"}] * 2,
        {"id": ""},
    ]
    records = [
        *(
            make_signed_record(doc_id)
            for doc_id in ("fresh", "stored", "double", "double", "undownloaded")
        ),
        make_signed_record("orphan", user_id="nobody"),
        make_signed_record("nameless", document_name=None),
        make_signed_record("unlisted", owner="Listed"),
        make_signed_record("too_late", updated=DUE_RUN.window_end),
        make_signed_record("pending", status="pending"),
    ]
    downloads = [
        (doc_id, doc_id.encode())
        for doc_id in ("fresh", "stored", "double", "orphan", "nameless", "unlisted")
    ]
    downloads += [("fresh", b"second try"), ("fresh", None), ("undownloaded", None)]
    page_key = {"organization_id": "o", "page": 1}
    folder = write_inputs(
        tmp_path_factory.mktemp("night"),
        member_pages=[
            {"body": make_page_body(members, total_pages=2), **page_key},
            {"body": "<html>", **page_key, "page": 2},
        ],
        search_pages=[
            {"body": make_page_body(records), **page_key},
            {"body": None, **page_key},
        ],
        export_emails=[{"email": "listed"}],
        document_files=[
            {"download_id": n, "id": doc_id, "content": content}
            for n, (doc_id, content) in enumerate(downloads)
        ],
        stored_users=[
            {"id": "known", "full_name": "Before"},
            {"id": "left", "dataloader": "20240101"},
        ],
        stored_documents=[{"id": "stored", "owner_id": "left", "s3_id": "first/key"}],
    )
    return Inputs(spark, folder)


def dump_warehouse_state(warehouse: Warehouse) -> dict:
    rejection_kinds = (
        "member_responses",
        "member_listings",
        "search_responses",
        "users",
        "files",
        "documents",
    )
    table_names = ("snapshots", "staging", "users", "batches", "documents")
    tables = {name: getattr(warehouse, name).read() for name in table_names}
    tables |= {f"rejected {kind}": warehouse.rejected(kind) for kind in rejection_kinds}
    return {name: sorted_rows(df) for name, df in tables.items()} | {
        "archive": read_files_recursively(warehouse.archive)
    }


def days(df):
    dates = sorted(
        row.dataloader for row in df.select("dataloader").distinct().collect()
    )
    return [(date, df.filter(col("dataloader") == date)) for date in dates]


@pytest.mark.parametrize("lookback_days", [1, 3])
def test_backfill_matches_missed_nightly_runs_and_preserves_other_dates(
    warehouse, awkward, awkward_rows, lookback_days
):
    allowed_emails = {row["email"] for row in awkward_rows["export_emails"]} - {None}
    changes = [
        row
        for row in awkward_rows["document_feed"]
        if None not in (row["id"], row["updated"])
    ]
    signed_rows = [
        row
        for row in changes
        if row["status"] == "signed" and row["owner"] in allowed_emails
    ]
    expected = {("20241031", "kept"): None}
    for day in range(1, 10):
        run = Run.on(f"202411{day:02d}", lookback_days=lookback_days)
        window_rows = [
            row
            for row in signed_rows
            if run.window_start < row["updated"] < run.window_end
        ]
        for row in sorted(
            window_rows, key=lambda row: (row["updated"], row["change_id"])
        ):
            expected[run.date, row["id"]] = row["original_filename"]

    existing_rows = [
        {"id": "kept", "dataloader": "20241031"},
        {"id": "replaced", "dataloader": "20241101"},
    ]
    warehouse.batches.land(make_df(warehouse.spark, "document_batches", existing_rows))
    feed_df = awkward["document_feed"]
    emails_df = awkward["export_emails"]
    repair.backfill_batches(
        warehouse, feed_df, emails_df, "20241101", "20241109", lookback_days
    )
    actual = sorted_rows(
        warehouse.batches.read(), "dataloader", "id", "original_filename"
    )
    assert actual == [(*key, expected[key]) for key in sorted(expected)]


def test_refresh_resigned_is_idempotent(spark, awkward):
    _, warehouse = set_up_trial_run(spark, awkward)
    assert not repair.refresh_resigned(warehouse, awkward["document_feed"]).isEmpty()
    first_refresh_df = warehouse.documents.read()
    assert repair.refresh_resigned(warehouse, awkward["document_feed"]).isEmpty()
    assert_tables_equal(warehouse.documents.read(), first_refresh_df)


def test_orphans_are_released_only_when_owner_appears_exactly_once_in_snapshot(
    spark, warehouse
):
    batches = [
        {"id": owner, "owner_id": owner, "dataloader": "20240926"}
        for owner in ("once", "twice", "never")
    ]
    snapshots = [
        {"id": owner, "dataloader": "20240929"} for owner in ("once", "twice", "twice")
    ]
    input_dfs = make_df(spark, "document_batches", batches), make_df(
        spark, "user_snapshots", snapshots
    )
    orphans_df = repair.release_orphans(warehouse, *input_dfs)
    assert sorted_rows(orphans_df, "id", "days_held") == [
        ("never", None),
        ("once", 3),
        ("twice", None),
    ]
    assert sorted_rows(warehouse.published("released_documents"), "id") == [("once",)]
    assert sorted_rows(warehouse.published("held_documents"), "id") == [
        ("never",),
        ("twice",),
    ]


def test_create_tables_enforces_key_constraints_and_skips_existing_tables(
    spark, warehouse
):
    users_df = make_df(
        spark,
        "stored_users",
        [{"id": user_id} for user_id in ("u", "twice", "twice", None)],
    )
    document_rows = [
        {"id": "a", "owner_id": "u"},
        {"id": "b"},
        {"id": "c", "owner_id": "twice"},
    ]
    create_tables(
        warehouse, users_df, users_df, make_df(spark, "stored_documents", document_rows)
    )
    files_before = read_files_recursively(warehouse.root)
    create_tables(warehouse, users_df, users_df, make_df(spark, "stored_documents", []))
    assert read_files_recursively(warehouse.root) == files_before
    assert sorted_rows(describe_tables(warehouse)) == [
        ("document", 8, 2, 1),
        ("temp_user", 16, 1, 3),
        ("user", 16, 1, 3),
    ]
