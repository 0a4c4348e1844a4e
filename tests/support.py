"""Shared test helpers."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkledger.schemas import INPUT_SCHEMAS
from inkledger.sqltext import render_statement

# Disable automatic broadcast joins and partition coalescing to reproduce the query plans used for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_files_recursively(root_dir: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from row dicts, filling missing columns with nulls."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame from row dicts. `schema` is either a StructType or the name of an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def get_expected_result(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(render_statement(query_name), data_dir)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return all rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"
    assert actual.num_rows == expected.num_rows
