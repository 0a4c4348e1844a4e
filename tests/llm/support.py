"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import sample_folder

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\n\n\t",
        "a",
        "two words",
        "It's 12,5% —  isn't it?\r\n",
        "Zoë 李 😀 İ ß",
        "nul\0byte",
    ),
    *("no\xa0break line\x85next\x1cfile", "1234 5678", "!!!", "é ﻿", "<|endoftext|>"),
]
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "hash",
    "lines",
    "version",
    "rate",
    "draw",
    "count",
    "label",
    "_salt",
    "_lookup_id",
    "a.b",
    "_",
]


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_corpus(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def read_sample_rows(name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale_factor)}/{name}.parquet").to_pylist()
