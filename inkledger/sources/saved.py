"""Read input tables from responses and downloads that were saved as individual files::

    member_pages/organization_id=ID/page=N/NUMBER.json
    search_pages/organization_id=ID/searched_email=EMAIL/page=N/NUMBER.json
    document_files/id=ID/NUMBER.pdf

A file's sequence number is unique within its table and increases with every request. Spark skips
zero-byte files, so they are treated as never fetched.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_substr,
    unix_seconds,
)

from inkledger.functions.times import epoch_to_utc_ntz
from inkledger.schemas import INPUT_SCHEMAS
from inkledger.sources.inputs import Inputs

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PARTITION_SCHEMAS = {
    "member_pages": "organization_id string, page int",
    "search_pages": "organization_id string, searched_email string, page int",
    "document_files": "id string",
}


def read_saved(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from its saved files."""
    files = (
        spark.read.format("binaryFile")
        .schema(f"{_BINARY_FILE_SCHEMA}, {_PARTITION_SCHEMAS[name]}")
        .load(f"{folder}/{name}")
    )
    # Fail on a non-numeric file name, since its position in the request order is unknown.
    digits = regexp_substr("path", lit(r"(?<=/)\d+(?=\.\w+\z)"))
    sequence_number = coalesce(
        digits, raise_error(concat(lit("not named by a number: "), "path"))
    ).cast("bigint")
    saved_at = epoch_to_utc_ntz(unix_seconds("modificationTime"))
    if name == "document_files":
        columns = {"download_id": sequence_number, "downloaded_at": saved_at}
    else:
        columns = {
            "response_id": sequence_number,
            "fetched_at": saved_at,
            "body": col("content").cast("string"),
        }
    return files.withColumns(columns).select(INPUT_SCHEMAS[name].names)


def with_saved_files(inputs: Inputs, folder: str) -> Inputs:
    """Return a copy of ``inputs`` that reads responses and downloads from the files in ``folder``."""
    return inputs.replacing(
        {
            name: partial(read_saved, inputs.spark, folder, name)
            for name in _PARTITION_SCHEMAS
        }
    )
