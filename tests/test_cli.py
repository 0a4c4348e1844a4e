"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from inkledger import Warehouse, cli
from inkledger.catalog import discover_queries
from inkledger.sources.archive import store_files
from inkledger.streaming import downloads, feed
from tests.support import (
    assert_tables_equal,
    get_expected_result,
    read_files_recursively,
    sorted_rows,
)

RUN_ARGS = "--date 20241108 --time 2024-11-08T16:00"


@pytest.fixture(scope="module")
def command(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield lambda line: cli.main(line.split())


@pytest.fixture(scope="module")
def live(spark, command, sample, tmp_path_factory):
    """Return a warehouse initialized from the stored tables, after its first nightly run."""
    root = tmp_path_factory.mktemp("live")
    command(f"init --warehouse {root} --inputs {sample.folder} --buckets 4")
    command(f"nightly --warehouse {root} --inputs {sample.folder} {RUN_ARGS}")
    return Warehouse(spark, str(root))


def test_list_prints_all_query_names(command, capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_nightly_run_populates_document_table(live, sample):
    expected = get_expected_result("daily_run_restart", sample.folder).drop_columns(
        ["owner_email", "owner_dataloader"]
    )
    assert_tables_equal(live.documents.read(), expected)


@pytest.mark.parametrize(
    "job", ["load-batch", "replay-batches", "sync-documents --inputs {inputs}"]
)
def test_reloading_same_date_adds_no_documents(command, live, sample, capsys, job):
    command(
        f"{job.format(inputs=sample.folder)} --warehouse {live.root} --date 20241108"
    )
    assert capsys.readouterr().out == "0 documents added\n"


def test_audit_reads_warehouse_without_modifying_it(
    spark, command, live, sample, tmp_path
):
    files_before = read_files_recursively(live.root)
    command(
        f"query reconcile_archive --warehouse {live.root} --inputs {sample.folder} --output {tmp_path}/audit"
    )
    archived_df = spark.read.parquet(f"{tmp_path}/audit").filter(
        "size_bytes is not null"
    )
    assert {row.s3_id for row in archived_df.collect()} == set(
        read_files_recursively(live.archive)
    )
    assert read_files_recursively(live.root) == files_before


def test_republishing_overwrites_contract_register(command, warehouse, sample, awkward):
    for inputs in (sample, awkward):
        command(
            f"query contract_register --inputs {inputs.folder} --publish-to {warehouse.root}"
        )
    assert [path.name for path in Path(warehouse.root, "published").iterdir()] == [
        "contract_register"
    ]
    assert sorted_rows(warehouse.published("contract_register"), "id") == sorted_rows(
        awkward["stored_documents"], "id"
    )


def test_verify_archive_fails_on_changed_or_missing_files(spark, command, warehouse):
    files_df = spark.createDataFrame(
        [(key, key, b"signed") for key in "abc"],
        "s3_id string, id string, content binary",
    )
    warehouse.receipts.append(store_files(files_df, warehouse.archive))
    command(f"verify-archive --warehouse {warehouse.root}")
    Path(warehouse.archive, "a").write_bytes(b"edited")
    Path(warehouse.archive, "b").unlink()
    with pytest.raises(SystemExit, match="2 files"):
        command(f"verify-archive --warehouse {warehouse.root}")
    assert sorted_rows(warehouse.published("damaged_files")) == [
        ("a", "changed"),
        ("b", "missing"),
    ]


def test_superseded_table_versions_are_listed_but_not_deleted(command, live, capsys):
    command(f"unused-folders --warehouse {live.root}")
    folders = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [folder.parent.name for folder in folders if folder.is_dir()] == [
        "temp_user",
        "user",
    ]


def test_refresh_catalog_exposes_current_rows_under_stable_table_names(
    spark, command, live, tmp_path
):
    files_before = read_files_recursively(live.root)
    table_listings = []
    for _ in range(2):
        command(f"refresh-catalog --warehouse {live.root} --database ledger")
        table_listings.append(sorted_rows(spark.sql("SHOW TABLES IN ledger")))
    assert (
        table_listings[0] == table_listings[1]
        and read_files_recursively(live.root) == files_before
    )
    for name, source in {
        "user": live.users,
        "document": live.documents,
        "document_batch": live.batches,
    }.items():
        assert_tables_equal(spark.table(f"ledger.{name}"), source.read())
    with pytest.raises(ValueError, match="doesn't lie in"):
        command(f"refresh-catalog --warehouse {tmp_path} --database ledger")


def test_stream_ingests_backfilled_batches(command, warehouse, sample):
    path_args = f"--warehouse {warehouse.root} --inputs {sample.folder}"
    command(f"sync-users {path_args} --date 20241108")
    command(f"backfill {path_args} --since 20241010 --date 20241011 --lookback-days 2")
    command(f"stream documents {path_args}")
    assert warehouse.batches.dates() == ["20241010", "20241011"]
    added_timestamps = {str(row.added) for row in warehouse.documents.read().collect()}
    assert added_timestamps == {"2024-10-10 08:10:00", "2024-10-11 08:10:00"}


def test_retained_snapshots_can_be_replayed_and_later_init_preserves_users(
    command, warehouse, sample
):
    path_args = f"--warehouse {warehouse.root} --inputs {sample.folder}"
    for date in ("20241108", "20241107"):
        command(f"sync-users {path_args} --date {date} --keep-snapshots")
    command(f"replay-snapshots --warehouse {warehouse.root} --date 20241109")
    command(f"init {path_args}")
    assert {row.dataloader for row in warehouse.users.read().collect()} == {"20241108"}
    assert not warehouse.documents.read().isEmpty()


@pytest.mark.parametrize(
    ("name", "result"),
    [
        ("signed-extract", feed.extracted),
        ("hourly-signings", feed.hourly_counts),
        ("document-state", feed.document_states),
        ("download-match", downloads.download_matches),
    ],
)
def test_streams_start_by_name(command, warehouse, awkward, name, result):
    command(
        f"stream {name} --warehouse {warehouse.root} --inputs {awkward.folder} --date 20241108"
    )
    assert_tables_equal(
        result(warehouse),
        get_expected_result(f"stream_{name.replace('-', '_')}", awkward.folder),
    )


@pytest.mark.parametrize(
    "line",
    [
        "nightly --warehouse w --inputs i",
        "nightly --warehouse w --date 20241108",
        "nightly --warehouse w --inputs i --date 2024-11-08",
        "query archive_usage --inputs i --date 20241108",
        "query archive_usage --inputs i --publish-to w",
        "query unheard_of --inputs i",
    ],
)
def test_invalid_arguments_exit_with_error(command, line):
    with pytest.raises(SystemExit) as exc_info:
        command(line)
    assert exc_info.value.code
