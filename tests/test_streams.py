"""Check that each streaming job matches its batch SQL result under incremental input and injected failures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from inkledger import Inputs
from inkledger.operators.keys import latest_per_key
from inkledger.runs import DAY, DUE_RUN
from inkledger.schemas import BIGINT, INPUT_SCHEMAS, STRING, struct
from inkledger.sources import table
from inkledger.sources.batches import BatchLayout
from inkledger.streaming import downloads, feed, loads, skew
from inkledger.streaming.runtime import MergeOnReadTable, start_foreach_batch
from inkledger.warehouse import set_up_trial_run
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    get_expected_result,
    read_files_recursively,
    make_df,
    get_physical_plan,
    sorted_rows,
)


@contextmanager
def stop_before_commit():
    """Inject a failure after the stream writes its data files but before it commits them."""

    def fail_commit(*args):
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(table, "create_marker", fail_commit)
        yield


def uncommit_last_micro_batch(warehouse):
    """Delete the last checkpoint commit to simulate a crash after writing output, forcing a micro-batch replay."""
    last_commit = max(
        Path(warehouse.root).glob("streams/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def arriving(spark, tmp_path):
    for name in INPUT_SCHEMAS:
        (tmp_path / "inputs" / f"{name}.parquet").mkdir(parents=True)
    return Inputs(spark, str(tmp_path / "inputs"))


@pytest.fixture
def deliver(arriving, awkward_rows):
    def write_chunk(table_name, chunk_index):
        chunk = make_arrow_table(
            INPUT_SCHEMAS[table_name], awkward_rows[table_name][chunk_index::3]
        )
        path = f"{arriving.folder}/{table_name}.parquet/{chunk_index}.parquet"
        pq.write_table(chunk, path)
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(path, (0, DUE_RUN.window_end - chunk_index * 30 * DAY))

    return write_chunk


@pytest.mark.parametrize("layout", BatchLayout)
def test_document_load_recovers_from_failures(spark, awkward, layout):
    _, warehouse = set_up_trial_run(spark, awkward, layout)
    batches_df = awkward["document_batches"]
    warehouse.batches.land(batches_df.filter("dataloader <= '20240926'"))
    loads.load_documents(warehouse)
    uncommit_last_micro_batch(warehouse)
    warehouse.batches.land(batches_df.filter("dataloader > '20240926'"))
    with stop_before_commit():
        loads.load_documents(warehouse)
    loads.load_documents(warehouse)
    assert_tables_equal(
        warehouse.documents.read_appended(),
        get_expected_result("stream_document_load", awkward.folder),
    )
    null_id_df = warehouse.rejected("documents").filter("reason = 'null_id'")
    assert_tables_equal(
        null_id_df.select(batches_df.columns), batches_df.filter("id is null")
    )


def test_backlog_loads_in_bounded_steps_in_date_order(spark, awkward):
    _, warehouse = set_up_trial_run(spark, awkward)
    for date_filter in ("dataloader > '20240927'", "dataloader <= '20240927'"):
        warehouse.batches.land(awkward["document_batches"].filter(date_filter))
    loads.load_documents(warehouse, dates_per_step=2)
    assert len(warehouse.documents.commits()) == 3
    assert_tables_equal(
        warehouse.documents.read_appended(),
        get_expected_result("stream_document_load", awkward.folder),
    )


def test_date_partition_loads_only_when_marked_complete(warehouse):
    partition_dir = Path(warehouse.batches.path, "dataloader=20240930")
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text('{"id": "twice"}\n{"id": "once"}')
    loads.load_documents(warehouse)
    assert warehouse.documents.commits() == []
    (partition_dir / "2.json").write_text('{"id": "twice"}')
    warehouse.batches.arrivals.announce(["20240930"])
    loads.load_documents(warehouse)
    assert sorted_rows(warehouse.documents.read(), "id") == [("once",)]
    assert (
        sorted_rows(warehouse.rejected("documents"), "id", "reason")
        == [("twice", "repeated_id")] * 2
    )


def test_user_upsert_handles_out_of_order_snapshots(spark, awkward):
    _, warehouse = set_up_trial_run(spark, awkward)
    warehouse.snapshots.land_dated(
        awkward["user_snapshots"].filter("dataloader >= '20240929'")
    )
    loads.upsert_users(warehouse)
    uncommit_last_micro_batch(warehouse)
    warehouse.snapshots.land_dated(
        awkward["user_snapshots"].filter("dataloader < '20240929'")
    )
    with stop_before_commit():
        loads.upsert_users(warehouse)
    loads.upsert_users(warehouse)
    assert_tables_equal(
        warehouse.users.read(),
        get_expected_result("stream_user_upsert", awkward.folder),
    )


def test_signed_extract_is_idempotent_on_replay(warehouse, awkward, arriving, deliver):
    for chunk_index in range(3):
        deliver("document_feed", chunk_index)
        feed.extract_signed(
            warehouse, arriving.stream("document_feed"), awkward["export_emails"]
        )
        if chunk_index == 0:
            uncommit_last_micro_batch(warehouse)
    assert_tables_equal(
        feed.extracted(warehouse),
        get_expected_result("stream_signed_extract", awkward.folder),
    )


@pytest.mark.parametrize(
    ("name", "job", "result"),
    [
        ("stream_hourly_signings", feed.count_hourly, feed.hourly_counts),
        ("stream_document_state", feed.track_documents, feed.document_states),
    ],
)
def test_feed_aggregations_recover_from_failures(
    warehouse, awkward, arriving, deliver, name, job, result
):
    deliver("document_feed", 0)
    job(warehouse, arriving.stream("document_feed"))
    uncommit_last_micro_batch(warehouse)
    deliver("document_feed", 1)
    with stop_before_commit():
        job(warehouse, arriving.stream("document_feed"))
    deliver("document_feed", 2)
    job(warehouse, arriving.stream("document_feed"))
    assert_tables_equal(result(warehouse), get_expected_result(name, awkward.folder))


def test_download_match_handles_either_stream_arriving_first(
    warehouse, awkward, arriving, deliver
):
    def run_match_job():
        pages_df = arriving.stream("search_pages")
        files_df = arriving.stream("document_files")
        downloads.match_downloads(warehouse, pages_df, files_df, DUE_RUN)

    deliver("document_files", 0)
    run_match_job()
    deliver("search_pages", 0)
    deliver("search_pages", 1)
    run_match_job()
    uncommit_last_micro_batch(warehouse)
    deliver("search_pages", 2)
    deliver("document_files", 1)
    with stop_before_commit():
        run_match_job()
    deliver("document_files", 2)
    run_match_job()
    assert_tables_equal(
        downloads.download_matches(warehouse),
        get_expected_result("stream_download_match", awkward.folder),
    )


def test_arrival_log_is_append_only_and_reads_only_affected_hours(spark, warehouse):
    log = downloads.ArrivalLog(spark, f"{warehouse.root}/log")

    def add_arrivals(label, *hours):
        return log.add(
            make_df(
                spark,
                downloads.ARRIVAL_SCHEMA,
                [{"id": label, "hour": hour} for hour in hours],
            ),
            label,
        )

    add_arrivals("first", 9, 10, 50, 99)
    original_files = read_files_recursively(log.path)
    for _ in range(2):
        assert add_arrivals("late", 11, 100) == [11, 100]
    assert original_files.items() <= read_files_recursively(log.path).items()
    nearby_df = log.around([11, 100])
    assert sorted_rows(nearby_df, "hour", "id") == [
        (10, "first"),
        (11, "late"),
        (99, "first"),
        (100, "late"),
    ]
    assert len(nearby_df.inputFiles()) == 4


def test_stream_with_trigger_interval_stays_active(
    warehouse, awkward, arriving, deliver
):
    for chunk_index in range(3):
        deliver("document_feed", chunk_index)
    query = feed.count_hourly(
        warehouse, arriving.stream("document_feed", batch_bytes=1), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    finally:
        query.stop()
    assert_tables_equal(
        feed.hourly_counts(warehouse),
        get_expected_result("stream_hourly_signings", awkward.folder),
    )


def test_merge_on_read_table_compacts_commits(spark, warehouse):
    schema = struct(id=STRING, value=BIGINT)
    merge_table = MergeOnReadTable(
        warehouse.table("live", schema),
        lambda df: latest_per_key(df, ["id"], ["value"]),
        2,
    )
    for batch_id in (0, 1, 2, 2, 3):
        merge_table.add(
            make_df(spark, schema, [{"id": "a", "value": batch_id}]),
            f"batch-{batch_id}",
        )
        assert sorted_rows(merge_table.read()) == [("a", batch_id)]
        assert len(merge_table.table.live_commits()) <= 2


def test_signed_extract_handles_email_list_too_large_to_broadcast(
    warehouse, awkward, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    feed.extract_signed(
        warehouse, awkward.stream("document_feed"), awkward["export_emails"]
    )
    assert_tables_equal(
        feed.extracted(warehouse),
        get_expected_result("stream_signed_extract", awkward.folder),
    )


def test_micro_batch_joins_use_aqe_for_skew_handling(warehouse, awkward):
    plans = []

    def capture_join_plan(batch_df, label):
        plans.append(
            get_physical_plan(batch_df.join(awkward["stored_documents"], "id"))
        )

    start_foreach_batch(
        warehouse, "probe", awkward.stream("document_feed"), capture_join_plan, None
    )
    assert "AdaptiveSparkPlan" in plans[0]
