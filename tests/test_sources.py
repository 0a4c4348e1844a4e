"""Tests for readers and writers: lossless round trips, interoperability, failure recovery and idempotency."""

import csv
import hashlib
import json
import os
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock, call

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from inkledger.schemas import (
    BATCH_RECORD,
    BINARY,
    INPUT_SCHEMAS,
    SEARCH_RECORD,
    SNAPSHOT,
    STRING,
    string_schema,
    struct,
)
from inkledger.sources import archive
from inkledger.sources.archive import relative_path, store_files
from inkledger.sources.batches import BatchFolder, BatchLayout
from inkledger.sources.pages import (
    parse_pages,
    parse_search_responses,
    get_unreadable_responses,
)
from inkledger.sources.saved import with_saved_files
from inkledger.sources.snapshots import SnapshotFolder
from inkledger.sources.table import ConcurrentWriteError, Table
from tests.awkward import TEXTS
from tests.support import (
    assert_tables_equal,
    read_files_recursively,
    make_df,
    sorted_rows,
)


class TestPages:
    def responses(self, spark, bodies):
        return make_df(
            spark,
            "search_pages",
            [{"response_id": n, "body": body} for n, body in enumerate(bodies)],
        )

    def test_invalid_epoch_becomes_null_without_dropping_records(self, spark):
        records = [
            {"id": "a", "created": 5, "updated": "6", "changed": {"at": 7}},
            {"updated": "soon", "new": 1},
        ]
        body = json.dumps({"meta": [{"of": "another type"}], "data": records})
        parsed_df = parse_search_responses(self.responses(spark, [body]))
        assert sorted_rows(
            parsed_df, "position", "id", "created", "updated", "changed"
        ) == [
            (1, "a", 5, 6, None),
            (2, None, None, None, None),
        ]

    def test_unreadable_responses_yield_no_records_and_preserve_body(self, spark):
        # These malformed responses are synthetic.
        expected_reasons = {
            None: "no_body",
            "<html>gateway timeout</html>": "not_json",
            '{"data":[{"id":"a"}],"meta":{': "not_json",
            '{"data":[{"id":"a"}]} and more': "not_json",
            '{"data":[{"id":"a"}]},"meta":{}': "not_json",
            '{"data":[{"id":"a"}]},{"data":[]}': "not_json",
            '{"data":[{"id":"a"}],}': "not_json",
            '{"data":[{"id":"a"}]}],"end":true}garbage': "not_json",
            '{"data":[{"id":"b"}]}],"x":[1': "not_json",
            '{"data":[{"id":"c"}]},{"end":0}]': "not_json",
            "7": "not_a_page",
            '{"errors":[{"code":429}]}': "not_a_page",
            '{"data":{"id":"a"}}': "not_a_page",
        }
        responses_df = self.responses(spark, [*expected_reasons, '{"data":[]}'])
        assert (
            dict(
                sorted_rows(
                    get_unreadable_responses(parse_pages(responses_df, SEARCH_RECORD)),
                    "body",
                    "reason",
                )
            )
            == expected_reasons
        )
        assert parse_search_responses(responses_df).isEmpty()


class TestSnapshots:
    def test_round_trip_preserves_edge_case_strings(self, spark, tmp_path):
        rows = [
            {"id": text, "full_name": text, "dataloader": "20240930"}
            for text in TEXTS
            if text != ""
        ]
        folder = SnapshotFolder(spark, str(tmp_path))
        folder.replace(make_df(spark, SNAPSHOT, [{"id": "yesterday"}]))
        folder.replace(make_df(spark, SNAPSHOT, rows))
        assert_tables_equal(folder.read(), make_df(spark, SNAPSHOT, rows))

    def test_output_is_readable_by_standard_csv_reader(self, spark, tmp_path):
        folder = SnapshotFolder(spark, str(tmp_path))
        folder.replace(
            make_df(
                spark,
                "stored_users",
                [{"id": "u", "full_name": 'a "b",\nc\\', "toexport": True}],
            )
        )
        (csv_path,) = Path(folder.current).glob("*.csv")
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            (row,) = csv.DictReader(csv_file)
        assert (row["full_name"], row["toExport"]) == ('a "b",\nc\\', "True")

    def test_nonstandard_columns_require_explicit_header(self, spark, tmp_path):
        header = [name.upper() for name in reversed(SNAPSHOT.names)] + ["extra"]
        (tmp_path / "users/current").mkdir(parents=True)
        with (tmp_path / "users/current/users.csv").open("w", newline="") as csv_file:
            csv.writer(csv_file).writerows(
                [header, [f'the "{name.lower()}"\n' for name in header]]
            )
        (row,) = SnapshotFolder(spark, str(tmp_path), header).read().collect()
        assert row.asDict() == {name: f'the "{name}"\n' for name in SNAPSHOT.names}
        with pytest.raises(Py4JJavaError, match="CSV header"):
            SnapshotFolder(spark, str(tmp_path)).read().collect()

    def test_read_all_deduplicates_snapshots_by_date(self, spark, tmp_path):
        def make_snapshots(*dates):
            return make_df(
                spark, SNAPSHOT, [{"id": "u", "dataloader": date} for date in dates]
            )

        folder = SnapshotFolder(spark, str(tmp_path))
        folder.land_dated(make_snapshots("20240928", "20240929"))
        assert_tables_equal(folder.read_all(), make_snapshots("20240928", "20240929"))
        folder.replace(make_snapshots("20240929"))
        assert_tables_equal(folder.read_all(), make_snapshots("20240928", "20240929"))
        folder.replace(make_snapshots("20240930"))
        assert_tables_equal(
            folder.read_all(), make_snapshots("20240928", "20240929", "20240930")
        )


class TestBatches:
    def batches(self, spark, *id_date_pairs):
        return make_df(
            spark,
            "document_batches",
            [{"id": doc_id, "dataloader": date} for doc_id, date in id_date_pairs],
        )

    @pytest.mark.parametrize("layout", BatchLayout)
    def test_round_trip_preserves_edge_case_strings(
        self, spark, tmp_path, awkward, layout
    ):
        folder = BatchFolder(spark, str(tmp_path), layout)
        folder.land(awkward["document_batches"])
        assert_tables_equal(folder.read(), awkward["document_batches"])

    def test_array_layout_writes_indented_json_within_record_limit(
        self, spark, tmp_path
    ):
        rows = [
            dict.fromkeys(BATCH_RECORD.names)
            | {"id": str(n), "document_name": "Zoë 李"}
            for n in range(25)
        ]
        folder = BatchFolder(
            spark, str(tmp_path), BatchLayout.ARRAYS, records_per_array=10
        )
        folder.replace(make_df(spark, BATCH_RECORD, rows).coalesce(1), "20240930")
        texts = [
            file.read_text(encoding="utf-8").strip()
            for file in Path(folder.path).glob("*/part-*")
        ]
        arrays = [json.loads(text) for text in texts]
        assert texts == [
            json.dumps(array, indent=4, ensure_ascii=False) for array in arrays
        ]
        assert max(map(len, arrays)) <= 10
        assert (
            sorted(
                (row for array in arrays for row in array),
                key=lambda row: int(row["id"]),
            )
            == rows
        )

    @pytest.mark.parametrize("layout", BatchLayout)
    def test_replace_dates_overwrites_only_listed_partitions_even_with_no_rows(
        self, spark, tmp_path, layout
    ):
        folder = BatchFolder(spark, str(tmp_path), layout)
        folder.land(
            self.batches(spark, ("a", "20240928"), ("b", "20240929"), ("c", "20240930"))
        )
        folder.replace_dates(
            self.batches(spark, ("new", "20240930")), ["20240929", "20240930"]
        )
        assert_tables_equal(
            folder.read(), self.batches(spark, ("a", "20240928"), ("new", "20240930"))
        )
        assert folder.read("20240929").collect() == []

    def test_layout_mismatch_raises_on_read_and_write(self, spark, tmp_path):
        batches_df = self.batches(spark, ("a", "20240930"), ("b", "20240930"))
        BatchFolder(spark, str(tmp_path), BatchLayout.LINES).land(batches_df)
        mismatched_folder = BatchFolder(spark, str(tmp_path), BatchLayout.ARRAYS)
        for operation in (
            mismatched_folder.read,
            lambda: mismatched_folder.land(batches_df),
        ):
            with pytest.raises(ValueError, match="written as lines"):
                operation()

    def test_empty_array_is_valid_but_corrupt_or_missing_batch_raises(
        self, spark, tmp_path
    ):
        folder = BatchFolder(spark, str(tmp_path), BatchLayout.ARRAYS)
        # The second file is deliberately truncated.
        for date, text in {"20240928": "[]", "20240929": '[{"id": "a"}, {"id"'}.items():
            Path(folder.path, f"dataloader={date}").mkdir(parents=True)
            Path(folder.path, f"dataloader={date}", "batch.json").write_text(text)
        assert folder.read("20240928").collect() == []
        with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
            folder.read("20240929").collect()
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            folder.read("20240930")

    def test_register_discovers_new_partition_without_modifying_existing_files(
        self, spark, tmp_path
    ):
        folder = BatchFolder(spark, os.path.relpath(tmp_path / "it's relative"))
        folder.land(self.batches(spark, ("a", "20240929")))
        folder.register("landed")
        old_files = read_files_recursively(f"{folder.path}/dataloader=20240929")
        folder.land(self.batches(spark, ("b", "20240930")))
        assert sorted_rows(spark.table("landed"), "id") == [("a",)]
        for _ in range(2):
            folder.register("landed")
            assert_tables_equal(spark.table("landed"), folder.read())
        assert read_files_recursively(f"{folder.path}/dataloader=20240929") == old_files


class TestTable:
    @pytest.fixture
    def ids(self, spark):
        return lambda *values: make_df(
            spark, string_schema("id"), [{"id": value} for value in values]
        )

    @pytest.fixture
    def table(self, spark, tmp_path, ids):
        return Table(spark, str(tmp_path), string_schema("id"), initial=ids("old"))

    def test_reads_have_snapshot_isolation(self, table, ids):
        table.append(ids("new"))
        snapshot_df = table.read()
        table.replace(table.read().filter("id = 'new'"), "tidy")
        assert_tables_equal(table.read(), ids("new"))
        assert_tables_equal(snapshot_df, ids("old", "new"))
        assert_tables_equal(table.read(before="tidy"), snapshot_df)

    def test_append_is_idempotent_per_label(self, table, ids):
        table.append(ids("first"), "load")
        assert_tables_equal(table.append(ids("second"), "load"), ids("first"))
        assert_tables_equal(table.read(), ids("old", "first"))

    def test_failed_write_leaves_table_unchanged(self, spark, table, ids):
        failing_df = spark.range(8, numPartitions=4).select(
            when(col("id") == 7, raise_error("stop")).alias("id")
        )
        with pytest.raises(Exception, match="stop"):
            table.replace(failing_df.select(col("id").cast("string")))
        assert_tables_equal(table.read(), ids("old"))
        assert table.commits() == []

    def test_bucket_files_are_written_under_relative_table_path(
        self, spark, tmp_path, ids
    ):
        table = Table(spark, os.path.relpath(tmp_path / "a table"), string_schema("id"))
        table.bucket_by_id(2)
        table.append(ids(*"abcdef"))
        table.append(ids())
        assert_tables_equal(table.read(), ids(*"abcdef"))
        assert len(list(tmp_path.glob("a table/change=*/*.parquet"))) == 2
        table.replace(table.read().filter("id < 'c'"))
        assert_tables_equal(table.read(), ids(*"ab"))

    def test_detects_concurrent_write(self, table, ids):
        class ConflictingTable(Table):
            def _write(self, df, commit):
                super()._write(df, commit)
                table.append(ids("faster"))

        with pytest.raises(ConcurrentWriteError):
            ConflictingTable(**vars(table)).replace(ids("slower"))
        assert_tables_equal(table.read(), ids("old", "faster"))
        (orphaned_folder,) = table.unused_folders()
        assert_tables_equal(table.spark.read.parquet(orphaned_folder), ids("slower"))


@pytest.mark.parametrize("name", ["", "..", "../tables", "a/b", "*"])
def test_rejects_unsafe_output_names(spark, warehouse, name):
    df = spark.range(1)
    for write in (
        warehouse.publish,
        lambda load_name, df: warehouse.reject("users", load_name, df),
    ):
        with pytest.raises(ValueError):
            write(name, df)


class TestArchive:
    def files(self, spark, contents):
        rows = [
            {"s3_id": key, "id": "d", "content": content}
            for key, content in contents.items()
        ]
        return make_df(spark, struct(s3_id=STRING, id=STRING, content=BINARY), rows)

    def test_stores_exact_bytes_and_overwrites_existing_files(self, spark, tmp_path):
        root = str(tmp_path / "an archive")
        store_files(self.files(spark, {"a/x.pdf": b"earlier"}), root).collect()
        contents = {
            "a/x.pdf": bytes(range(256)),
            "a/.pdf": b"",
            "É 100%/_y.gz": b"plain",
        }
        receipts = sorted_rows(
            store_files(self.files(spark, contents), root),
            "s3_id",
            "size_bytes",
            "sha256",
        )
        assert read_files_recursively(root) == contents
        assert receipts == sorted(
            (key, len(data), hashlib.sha256(data).hexdigest())
            for key, data in contents.items()
        )

    def test_uploads_to_object_store_once_with_pdf_content_type(self):
        filesystem = MagicMock(type_name="s3")
        archive._store_file(
            filesystem,
            "bucket",
            {"s3_id": "a/x.pdf", "id": "d", "content": b"signed"},
            read_back=False,
        )
        pdf_metadata = {"Content-Type": "application/pdf"}
        assert filesystem.method_calls == [
            call.open_output_stream(
                "bucket/a/x.pdf", compression=None, metadata=pdf_metadata
            )
        ]

    @pytest.mark.parametrize(
        ("kind", "length", "kept"),
        [("s3", 300, True), ("s3", 1020, False), ("local", 300, False)],
    )
    def test_long_key_is_hashed_only_when_over_filesystem_limit(
        self, kind, length, kept
    ):
        key = f"a/{'y' * length}/x.pdf"
        receipt = archive._store_file(
            MagicMock(type_name=kind),
            "b",
            {"s3_id": key, "id": "d", "content": b""},
            False,
        )
        assert receipt["path"] == (
            key if kept else f"a/%{hashlib.sha256(b'y' * length).hexdigest()}/x.pdf"
        )

    def test_keys_cannot_cause_path_traversal_or_collisions(self, spark, tmp_path):
        keys = [
            "../x",
            "a/../../x",
            "/x",
            "a//x",
            "a/./x",
            "a/x",
            "a\0/x",
            "y" * 300,
            relative_path("../x"),
        ]
        store_files(
            self.files(spark, {key: key.encode() for key in keys}),
            str(tmp_path / "root"),
        ).collect()
        assert read_files_recursively(str(tmp_path)) == {
            f"root/{relative_path(key)}": key.encode() for key in keys
        }
        assert len(read_files_recursively(str(tmp_path))) == len(keys)

    def test_task_retry_after_write_is_idempotent(self, spark, tmp_path):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

        contents = {f"a/{number}.pdf": bytes([number]) for number in range(20)}
        receipts_df = store_files(self.files(spark, contents), str(tmp_path))
        assert (
            len(
                receipts_df.mapInArrow(fail_first_attempt, receipts_df.schema).collect()
            )
            == 20
        )
        assert read_files_recursively(str(tmp_path)) == contents


class TestSavedFiles:
    def save(self, path, content):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 1731052800))

    def test_reads_saved_files_as_input_tables(self, spark, empty, tmp_path):
        self.save(
            tmp_path / "member_pages/organization_id=007/page=2/5.json",
            "Zoë\n".encode(),
        )
        self.save(
            tmp_path
            / "search_pages/organization_id=o/searched_email=a%2Fb@x.example/page=1/6.json",
            b"{}",
        )
        self.save(tmp_path / "document_files/id=1e3/7.pdf", b"\xff")
        inputs = with_saved_files(empty, str(tmp_path))
        saved_at = datetime(2024, 11, 8, 8)
        expected_rows = {
            "member_pages": (5, "007", 2, saved_at, "Zoë\n"),
            "search_pages": (6, "o", "a/b@x.example", 1, saved_at, "{}"),
            "document_files": (7, "1e3", saved_at, b"\xff"),
        }
        for name, row in expected_rows.items():
            assert_tables_equal(
                inputs[name], spark.createDataFrame([row], INPUT_SCHEMAS[name])
            )

    def test_non_numeric_filename_fails_job(self, empty, tmp_path):
        self.save(tmp_path / "document_files/id=d/latest.pdf", b"x")
        with pytest.raises(Exception, match="not named by a number"):
            with_saved_files(empty, str(tmp_path))["document_files"].collect()
