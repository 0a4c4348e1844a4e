"""Tests for audits and reports against hand-computed results, using one synthetic row per case."""

import hashlib
import json
from datetime import UTC, date, datetime

import pytest

from inkledger.catalog import discover_queries
from inkledger.runs import DAY, DUE_RUN
from tests.support import sorted_rows, write_inputs

# 02:00 Pacific on 5 November, inside the due run's window, and the archive folder of owner "a" for that timestamp.
SIGNED_AT = 1730800800
FOLDER = "contracts/a/11-05-2024T02-00-00"
PDF = b"%PDF-%%EOF"
PDF_SHA256 = hashlib.sha256(PDF).hexdigest()
MAY = datetime(2024, 5, 1, 10)
JUNE = datetime(2024, 6, 1, 10)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def body(*records: dict, pages: int = 1) -> str:
    return json.dumps({"data": records, "meta": {"pagination": {"total_pages": pages}}})


def make_search_responses(*documents: tuple) -> list[dict]:
    records = rows(
        "id document_name", *documents, owner="a", status="signed", updated=SIGNED_AT
    )
    return [
        {
            "response_id": 1,
            "organization_id": "o",
            "searched_email": "a",
            "page": 1,
            "body": body(*records),
        }
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns the selected columns as sorted rows."""
    return lambda query_name, columns, **tables: sorted_rows(
        discover_queries()[query_name](
            spark, write_inputs(tmp_path / query_name, **tables)
        ),
        *columns.split(),
    )


def test_page_completeness_and_pages_to_refetch(run):
    single_page_body = body()
    five_page_body = body(pages=5)
    responses = [
        ("done", 1, single_page_body),
        ("done", 1, single_page_body),
        ("gaps", 2, five_page_body),
        ("gaps", 3, "{"),
        ("down", 1, None),
    ]
    pages = rows("organization_id page body", *responses)
    columns = "organization_id bad_responses declared_pages missing_pages repeated_pages complete"
    assert run("page_completeness", columns, member_pages=pages) == [
        ("done", 0, 1, 0, 1, True),
        ("down", 1, None, None, 0, False),
        ("gaps", 1, 5, 4, 0, False),
    ]
    actual = run(
        "pages_to_refetch", "organization_id first_page last_page", member_pages=pages
    )
    assert actual == [("down", 1, 1), ("gaps", 1, 1), ("gaps", 3, 5)]


def test_scan_until_first_miss(run):
    first_page_body = body(
        {"id": "early", "updated": SIGNED_AT},
        {"id": "edge", "updated": DUE_RUN.window_start},
    )
    responses = (
        (1, 1, None),
        (2, 1, first_page_body),
        (3, 3, body({"id": "lost", "updated": SIGNED_AT})),
    )
    pages = rows(
        "response_id page body", *responses, organization_id="o", searched_email="a"
    )
    assert run("scan_until_first_miss", "id reached", search_pages=pages) == [
        ("early", True),
        ("lost", False),
    ]


def test_late_signings_and_lookback_coverage(run):
    def get_received_at(delay_days: int) -> datetime:
        return datetime.fromtimestamp(SIGNED_AT + delay_days * DAY, UTC).replace(
            tzinfo=None
        )

    deliveries = (
        ("prompt", get_received_at(0)),
        ("prompt", get_received_at(9)),
        ("just", get_received_at(6)),
        ("late", get_received_at(7)),
    )
    feed = rows("id received_at", *deliveries, status="signed", updated=SIGNED_AT)
    assert run("missed_late_documents", "id days_needed", document_feed=feed) == [
        ("late", 8)
    ]
    actual = run(
        "lookback_coverage", "lookback_days caught extracted_rows", document_feed=feed
    )
    assert [actual[0], *actual[5:8]] == [(1, 1, 1), (6, 1, 6), (7, 2, 8), (8, 3, 11)]


def test_request_budget(run):
    first_hour = datetime(2024, 11, 7, 23)
    second_hour = datetime(2024, 11, 8, 0)
    calls = rows(
        "called_at endpoint document_id http_status rate_remaining",
        *[(first_hour, "search", None, 200, "10")] * 501,
        (first_hour, "download", "d", 200, "9"),
        (first_hour, "download", "e", None, "-1"),
        (second_hour, "search", None, 200, None),
        (second_hour, "download", "d", 200, None),
        (second_hour, "download", "e", 200, None),
        *[(second_hour, "download", None, 200, "")] * 2,
        organization_id="o",
    )
    assert run("request_budget", "", service_calls=calls) == [
        ("o", first_hour, 503, 3, 1, 0, 500, 501, 9),
        ("o", second_hour, 5, 0, 0, 1, 0, 1, None),
    ]


def test_verify_archive(run):
    documents = [
        ("1", "a"),
        ("2", "a"),
        ("3", "b"),
        ("4", "c"),
        ("5", "d"),
        ("cut", "e"),
    ]
    files = [
        {"download_id": n, "id": doc_id, "content": PDF[: 5 if doc_id == "cut" else 10]}
        for n, (doc_id, _) in enumerate(documents)
    ]
    checksums = zip(
        "abbcdde",
        [PDF_SHA256, PDF_SHA256, "bad", "bad", PDF_SHA256, None, PDF_SHA256],
        strict=True,
    )
    uploads = (
        (upload_id, f"{FOLDER}/{key}.pdf", digest)
        for upload_id, (key, digest) in enumerate(checksums)
    )
    tables = {
        "archive_uploads": rows("upload_id s3_id sha256", *uploads, modified_at=MAY),
        "document_files": files,
    }
    columns = "current_upload_id document_count sound_upload_id id state"
    assert run(
        "verify_archive",
        columns,
        search_pages=make_search_responses(*documents),
        **tables,
    ) == [
        (0, 2, 0, "1", "intact"),
        (2, 1, 1, "3", "restorable"),
        (3, 1, None, None, "damaged"),
        (5, 1, 4, "5", "unchecked"),
        (6, 0, None, None, "unchecked"),
    ]


def test_storage_key_collisions(run):
    colliding = (
        (1, "a", SIGNED_AT, "x y"),
        (2, "b", SIGNED_AT, "x.y"),
        (3, "c", 1730622600, "z"),
        (0, "d", 1730626200, "z"),
    )
    non_colliding = (4, "e", SIGNED_AT, "own"), (5, "e", SIGNED_AT, "own")
    feed = rows(
        "change_id id updated document_name",
        *colliding,
        *non_colliding,
        owner="a",
        status="signed",
    )
    actual = run(
        "storage_key_collisions", "id survives clock_change", document_feed=feed
    )
    assert actual == [
        ("a", False, False),
        ("b", True, False),
        ("c", True, True),
        ("d", False, True),
    ]


def test_reconcile_archive(run):
    actual = run(
        "reconcile_archive",
        "s3_id state",
        archive_objects=rows(
            "s3_id size_bytes",
            ("b", 0),
            ("c", 0),
            ("d", 5),
            ("e", 5),
            ("f", 5),
            ("g", 5),
        ),
        stored_documents=rows("id s3_id", "1a", "2b", "3b", "4c", "5d"),
        document_batches=rows("id s3_id", "5e", "9e", "9f"),
    )
    expected_states = [
        "missing_file",
        "shared",
        "empty_file",
        "ok",
        "superseded",
        "not_loaded",
        "unreferenced",
    ]
    assert actual == list(zip("abcdefg", expected_states, strict=True))


def test_archive_rename_plan(run):
    documents = (
        ("1", "gone", "w"),
        ("2", "k2", "x"),
        ("3", "k3", "y"),
        ("4", f"{FOLDER}/y.pdf", "y"),
        ("5", "k5", "z"),
    )
    actual = run(
        "archive_rename_plan",
        "id action",
        stored_users=rows("id email", "ua"),
        stored_documents=rows(
            "id s3_id document_name",
            *documents,
            owner_id="u",
            updated=datetime(2024, 11, 5, 2),
        ),
        archive_objects=[
            {"s3_id": key} for key in ("k2", "k3", "k5", f"{FOLDER}/x.pdf")
        ],
    )
    assert actual == [
        ("1", "no_file"),
        ("2", "conflict"),
        ("3", "conflict"),
        ("5", "move"),
    ]


def test_verify_downloads(run):
    attempts = zip(
        range(7),
        "abcdeed",
        [None, b"", b"None", b"", PDF, None, PDF + b" " * 1020],
        strict=True,
    )
    actual = run(
        "verify_downloads",
        "id download_id verdict",
        document_files=rows("download_id id content", *attempts),
    )
    assert actual == [
        ("a", 0, "failed"),
        ("b", 1, "empty"),
        ("c", 2, "not_pdf"),
        ("d", 6, "truncated"),
        ("e", 4, "ok"),
    ]


def test_batch_overlap(run):
    ids_by_day = {"20240901": "abb", "20240903": "bc", "20240904": "acd"}
    batches = [
        {"id": doc_id, "dataloader": day}
        for day, doc_ids in ids_by_day.items()
        for doc_id in doc_ids
    ]
    actual = run("batch_overlap", "", document_batches=batches)
    assert actual == [
        ("20240901", 2, 2, 0, 0, 0),
        ("20240903", 2, 1, 1, 0, 1),
        ("20240904", 3, 1, 1, 1, 1),
    ]


def test_reconcile_batches_and_table(run):
    batches = rows("id", *"bcdef", updated="06-01-2024 10:00:00", dataloader="20240930")
    actual = run(
        "reconcile_batches_and_table",
        "id state lost",
        document_batches=[*batches, {"id": "a", "dataloader": "20240929"}],
        stored_documents=rows(
            "id updated",
            ("c", None),
            ("d", MAY),
            ("e", datetime(2024, 7, 1)),
            ("f", JUNE),
        ),
    )
    expected_states = ["missing", "missing", "unknown", "stale", "ahead", "current"]
    assert actual == [
        (doc_id, state, doc_id == "a")
        for doc_id, state in zip("abcdef", expected_states, strict=True)
    ]


def test_constraint_violations(run):
    actual = run(
        "constraint_violations",
        "",
        staged_users=rows("id", (None,), "u"),
        stored_users=rows("id", "u"),
        user_snapshots=rows("id dataloader", ("u", "20240929"), ("u", "20240930")),
        document_batches=rows(
            "id owner_id", "du", "dx", ("e", None), dataloader="20240930"
        ),
    )
    assert actual == [
        ("document_batches", "20240930", "repeated_id", "d", 2),
        ("document_batches", "20240930", "unknown_owner", "x", 1),
        ("staged_users", None, "null_id", None, 1),
    ]


def test_classify_user_changes(run):
    staged = rows(
        "id status email",
        "axy",
        "axy",
        "bxy",
        ("d", None, "Y"),
        "exy",
        dataloader="20240925",
    )
    actual = run(
        "classify_user_changes",
        "",
        staged_users=staged,
        stored_users=rows("id", *"acde", status="x", email="y"),
    )
    assert [row[1:] for row in actual] == [
        ("reject", None),
        ("insert", None),
        ("keep", None),
        ("update", "email,status"),
        ("same", None),
    ]


def test_export_list_audit_and_unexported_signings(run):
    export_emails = rows("email", *"aabcd")
    assert run(
        "export_list_audit",
        "",
        export_emails=export_emails,
        stored_users=rows("id email", "1a", "2a", "3b", "4C"),
    ) == [
        ("a", 2, 2, 0, "shared"),
        ("b", 1, 1, 0, "ok"),
        ("c", 1, 0, 1, "near_miss"),
        ("d", 1, 0, 0, "unknown"),
    ]
    feed = rows(
        "id owner updated",
        ("1", "a", 1),
        ("2", "C", 1),
        ("2", "C", 5),
        ("3", "z", 2),
        status="signed",
    )
    actual = run(
        "unexported_signings", "", export_emails=export_emails, document_feed=feed
    )
    assert actual == [("C", 1, 5, "c"), ("z", 1, 2, None)]


def test_owner_email_mismatches_and_linked_accounts(run):
    feed = rows("user_id owner", "1a", "1A", "1b", "1z", "9z", id="d", status="signed")
    tables = {"document_feed": feed, "stored_users": rows("id email", "1a", "2b", "3c")}
    assert run("owner_email_mismatches", "user_id owner kind", **tables) == [
        ("1", "A", "spelling"),
        ("1", "b", "other_user"),
        ("1", "z", "other_address"),
        ("9", "z", "unknown_user"),
    ]
    assert run("linked_accounts", "", **tables) == [
        ("1", "1", 3, 3),
        ("2", "1", 3, 3),
        ("3", "3", 1, 1),
        ("9", "1", 3, 3),
    ]


def test_reports_on_snapshots(run):
    states = (
        ("u", "on", "20240926"),
        ("u", "on", "20240927"),
        ("u", "off", "20240928"),
        ("v", "on", "20240927"),
    )
    snapshots = rows("id status dataloader", *states)
    assert run(
        "user_history",
        "id version status valid_from valid_to",
        user_snapshots=snapshots,
    ) == [
        ("u", 1, "on", date(2024, 9, 26), date(2024, 9, 28)),
        ("u", 2, "off", date(2024, 9, 28), None),
        ("v", 1, "on", date(2024, 9, 27), None),
    ]
    assert run("snapshot_daily_changes", "", user_snapshots=snapshots) == [
        ("20240927", "v", "id", "added", None, None),
        ("20240928", "u", "status", "changed", "on", "off"),
        ("20240928", "v", "id", "removed", None, None),
    ]
    batches = rows(
        "id owner_id",
        "1u",
        "2v",
        "3w",
        updated="09-26-2024 23:59:59",
        dataloader="20240930",
    )
    actual = run(
        "owner_as_of_signing",
        "id basis snapshot_date",
        user_snapshots=snapshots,
        document_batches=batches,
    )
    assert actual == [
        ("1", "before", date(2024, 9, 26)),
        ("2", "after", date(2024, 9, 27)),
        ("3", "none", None),
    ]
    stored_tables = {
        "stored_users": rows("id", *"uvw"),
        "stored_documents": rows("id owner_id", "1v"),
    }
    actual = run(
        "departed_users",
        "id last_seen removable",
        user_snapshots=snapshots,
        **stored_tables,
    )
    assert actual == [("v", "20240927", False), ("w", None, True)]


def test_dormant_users(run):
    cutoff = 1727164800 - 90 * DAY
    users = rows(
        "id last_login",
        ("a", 0),
        ("b", cutoff),
        ("c", cutoff + 1),
        subscription_status="active",
    ) + rows("id", "d")
    documents = rows("id owner_id", "1b")
    actual = run(
        "dormant_users",
        "id idle_days document_count",
        stored_users=users,
        stored_documents=documents,
    )
    assert actual == [("a", None, 0), ("b", 90, 1)]


def test_document_times_to_utc(run):
    local_times = (
        ("a", MAY),
        ("b", datetime(2024, 11, 3, 1, 30)),
        ("c", datetime(2024, 3, 10, 2, 30)),
        ("d", None),
    )
    assert run(
        "document_times_to_utc",
        "id updated_utc updated_kind",
        stored_documents=rows("id updated", *local_times),
    ) == [
        ("a", datetime(2024, 5, 1, 17), "plain"),
        ("b", datetime(2024, 11, 3, 8, 30), "repeated"),
        ("c", datetime(2024, 3, 10, 10, 30), "skipped"),
        ("d", None, None),
    ]


def test_reports_on_stored_documents(run):
    signings = (
        ("1", "u", MAY),
        ("2", "v", MAY.replace(second=10)),
        ("3", "v", MAY.replace(second=20)),
        ("4", None, JUNE),
    )
    tables = {
        "stored_documents": rows(
            "id owner_id updated", *signings, ("5", "u", None), created=MAY
        ),
        "stored_users": rows("id subscription_type", ("u", "team"), ("v", "team")),
    }
    assert run("monthly_signing_rollup", "", **tables) == [
        ("month", "2024-05", None, 3, 2),
        ("month", "2024-06", None, 1, 0),
        ("month_and_type", "2024-05", "team", 3, 2),
        ("month_and_type", "2024-06", None, 1, 0),
        ("total", None, None, 4, 2),
    ]
    assert run("top_owners_per_month", "place owner_id share", **tables) == [
        (1, "v", 2 / 3),
        (2, "u", 1 / 3),
    ]
    assert run("time_to_sign_percentiles", "", **tables) == [
        ("u", 1, 0, 0, 0),
        ("v", 2, 15, 15, pytest.approx(19)),
    ]
    actual = run("contract_register", "id signed_month subscription_type", **tables)
    assert actual[2:] == [
        ("3", "2024-05", "team"),
        ("4", "2024-06", None),
        ("5", "unknown", "team"),
    ]


def test_rolling_week_volume(run):
    signings = [
        (doc_id, SIGNED_AT + days * DAY)
        for doc_id, days in (("a", 0), ("b", 0), ("a", 6), ("c", 7))
    ]
    feed = rows("id updated", *signings, user_id="u", status="signed")
    actual = run(
        "rolling_week_volume",
        "signed_on day_documents week_documents",
        document_feed=feed,
    )
    assert actual == [
        (date(2024, 11, 5), 2, 2),
        (date(2024, 11, 11), 1, 2),
        (date(2024, 11, 12), 1, 2),
    ]


def test_status_transitions(run):
    doc_a_changes = (1, "a", "signed", 50), (2, "a", "draft", 10), (3, "a", "draft", 30)
    feed = rows(
        "change_id id status updated",
        *doc_a_changes,
        (4, "b", "draft", 0),
        (5, "b", "signed", 20),
        (6, "b", "draft", 20),
    )
    actual = run("status_transitions", "", document_feed=feed)
    assert actual == [
        ("draft", "signed", 2, 2, 30, 40),
        ("signed", "draft", 1, 1, 0, 0),
    ]


def test_archive_usage(run):
    objects = (
        (f"{FOLDER}/x.pdf", 1),
        (f"{FOLDER}/.pdf", 2),
        ("contracts/a/12-01-2023T00-00-00/x.pdf", 4),
        ("stray", 8),
    )
    actual = run(
        "archive_usage", "", archive_objects=rows("s3_id size_bytes", *objects)
    )
    assert actual == [
        (None, None, 1, 8, 8),
        ("a", "2023-12", 1, 4, 4),
        ("a", "2024-11", 2, 3, 7),
    ]
