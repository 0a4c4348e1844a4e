"""Key constraint checks and column profiling for staged and landed data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from inkledger.operators.keys import NULL_ID, REPEATED_ID, UNKNOWN_OWNER


def constraint_violations(
    staged: DataFrame, snapshots: DataFrame, batches: DataFrame, users: DataFrame
) -> DataFrame:
    """Return null ids, duplicate ids and unknown owners per table and load date, with the affected row counts."""

    def select_keys(df: DataFrame, table_name: str, key_column: str) -> DataFrame:
        return df.select(
            lit(table_name).alias("table_name"),
            "dataloader",
            col(key_column).alias("key_value"),
        )

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).agg(count("*").alias("row_count"))

    ids = (
        select_keys(
            staged.withColumn("dataloader", lit(None).cast("string")),
            "staged_users",
            "id",
        )
        .union(select_keys(snapshots, "user_snapshots", "id"))
        .union(select_keys(batches, "document_batches", "id"))
    )
    key = col("key_value")
    id_violations = (
        count_occurrences(ids)
        .filter(key.isNull() | (col("row_count") > 1))
        .withColumn("rule", when(key.isNull(), NULL_ID).otherwise(REPEATED_ID))
    )
    owner_violations = (
        count_occurrences(
            select_keys(batches, "document_batches", "owner_id").filter(key.isNotNull())
        )
        .join(users.select(col("id").alias("key_value")), "key_value", "left_anti")
        .withColumn("rule", lit(UNKNOWN_OWNER))
    )
    return id_violations.unionByName(owner_violations).select(
        "table_name", "dataloader", "rule", "key_value", "row_count"
    )


def profile_columns(
    df: DataFrame, table_name: str, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Compute exact statistics per load date and column of an all-string table in a single scan.

    ``unreadable_values`` counts values that the column's parser would silently convert to null. Values are grouped
    first, so each distinct value is parsed only once per date.
    """
    value = col("value")
    value_count = col("count")
    is_unparseable = lit(False)
    for name, parse in parsers.items():
        is_unparseable = when(
            col("column_name") == name, parse(value).isNull()
        ).otherwise(is_unparseable)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, value_count).otherwise(0))

    return (
        df.unpivot("dataloader", None, "column_name", "value")
        .groupBy("dataloader", "column_name", "value")
        .count()
        .groupBy("dataloader", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(value == "").alias("empty_values"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            count_rows_where((value != "") & is_unparseable).alias("unreadable_values"),
        )
        .select(lit(table_name).alias("table_name"), "*")
    )
