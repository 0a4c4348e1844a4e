"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from inkledger.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 << 20


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_columns(packed_df: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and include the ``added`` columns."""
    temp_name = "_" * (
        1 + max(map(len, [*packed_df.schema["row"].dataType.names, *added]))
    )
    added_struct = struct(*(value.alias(name) for name, value in added.items()))
    unpacked_df = packed_df.select("row", added_struct.alias(temp_name)).select(
        "row.*", temp_name
    )
    return unpacked_df.withColumns({name: col(temp_name)[name] for name in added}).drop(
        temp_name
    )


def checkpoint_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up the upstream shuffle files immediately.

    Otherwise they remain until the next garbage collection, and peak disk usage is the sum of all steps rather than
    that of the largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. Text takes several times more memory in Python."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_SMALL_BATCH_BYTES))


def map_values(
    column: Column, func_factory: Callable[[], Callable], result_ddl: str
) -> Column:
    """Apply a Python function to each value via an Arrow UDF. ``func_factory`` creates the function once per task."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                [func(_to_python_value(value)) for value in batch], arrow_type
            )

    return arrow_udf(map_batches, result_type)(column)


def _to_python_value(value: pa.Scalar) -> object:
    """Convert an Arrow scalar to a Python value. Integer arrays without nulls use NumPy, which is much faster."""
    if isinstance(value, pa.ListScalar) and value.is_valid:
        items = value.values
        if pa.types.is_integer(items.type) and not items.null_count:
            return items.to_numpy().tolist()
    return value.as_py()


def evaluate_once(column: Column) -> Column:
    """Evaluate ``column`` once per row. Spark would otherwise inline the expression into every filter on its result."""
    return explode(array(column))


def long_array(values: list[int]) -> Column:
    """Build an ``array<bigint>`` literal. ``lit`` would make one JVM call per element."""
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) as array<bigint>)"
    )


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], result_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator as dicts, emitting its output in size-bounded batches."""
    limit_arrow_batch_size(rows.sparkSession)
    result_type = DataType.fromDDL(result_ddl)
    schema = to_arrow_schema(result_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, str | bytes) else 100
                for value in row.values()
            )
            if buffer_size >= _SMALL_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_batches, result_type)
