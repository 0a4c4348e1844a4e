"""Tests for common-line removal against handwritten cases and the reference SQL."""

import random

import duckdb
import pyarrow.parquet as pq

from inkledger.llm import queries
from inkledger.llm.lines import drop_common_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    sorted_rows,
    sample_folder,
    sql_settings,
)

BANNER = "Accept all our cookies"


def run_reference_sql(data_dir: str):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return connection.sql(queries.COMMON_LINE_REMOVAL_SQL).to_arrow_table()


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    texts = [
        f"{BANNER}\nshort\n{BANNER}\n",
        f" \t{BANNER.upper()}\r",
        f"short\n{BANNER}\n{BANNER}",
        "short",
        None,
    ]
    rows = (
        drop_common_lines(with_clashing_columns(make_corpus(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_lines, row.n_dropped) for row in rows] == [
        ("short\n", 4, 2),
        ("", 1, 1),
        (texts[2], 3, 0),
        ("short", 1, 0),
        ("", 1, 0),
    ]
    assert preserves_conflicting_columns(rows)


def test_rows_with_same_id_count_as_one_document_and_keep_separate_texts(spark):
    rare_line = "Only two documents have this"
    rows = [(1, f"{BANNER}\n{rare_line}")] * 2 + [
        (1, f"{rare_line}\n{BANNER}"),
        (None, BANNER),
        (2, f"{rare_line}\n{BANNER}"),
    ]
    cleaned_df = drop_common_lines(table(spark, "doc_id long, text string", rows))
    assert sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, ""),
        *[(1, rare_line)] * 3,
        rows[-1],
    ]


def test_edge_case_lines_match_reference_sql(spark, tmp_path, shuffled_plans):
    rng = random.Random(1)
    lines = [
        "",
        "x" * 19,
        "x" * 20,
        "X" * 20,
        "😀" * 19,
        "é" * 20,
        "É" * 20,
        "\xa0" + "x" * 20,
        "\x0b" + "x" * 20 + "\x0c",
    ]
    lines += [f"Ünusual Line number {number}" for number in range(40)] + [
        f"Ünusual line NUMBER {n}" for n in range(40)
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(60)
    ]
    pq.write_table(make_corpus(spark, texts).toArrow(), tmp_path / "documents.parquet")
    assert_tables_equal(
        queries.common_line_removal(spark, str(tmp_path)),
        run_reference_sql(str(tmp_path)),
    )


def test_sample_matches_reference_sql_without_python_udfs(spark):
    result_df = queries.common_line_removal(spark, sample_folder("sf0.01"))
    assert_tables_equal(result_df, run_reference_sql(sample_folder("sf0.01")))
    assert "Python" not in get_physical_plan(result_df)


def test_processes_text_with_many_lines_in_linear_time(spark):
    cleaned_df = drop_common_lines(
        make_corpus(spark, [f"{BANNER}\nkept\n" * 100_000, BANNER, BANNER])
    )
    assert sorted_rows(cleaned_df)[0] == (0, "kept\n" * 100_000, 200_001, 100_000)


def test_line_in_every_document_triggers_skew_join(spark, shuffled_plans):
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "id as doc_id", f"concat('{BANNER}\n', id) as text"
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with sql_settings(
        spark, {f"spark.sql.adaptive.{name}": "16k" for name in size_settings}
    ):
        cleaned_df = drop_common_lines(docs)
        assert sum(row.n_dropped for row in cleaned_df.collect()) == 29_999
    assert "skew=true" in get_physical_plan(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_corpus(spark, [])).collect() == []
