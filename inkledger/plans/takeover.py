"""Create the target tables and run their initial load from an existing database."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from inkledger.operators.joins import lookup_join
from inkledger.operators.keys import (
    get_valid_rows,
    check_owner_foreign_key,
    check_primary_key,
    get_rejected_rows,
)
from inkledger.session import materialize
from inkledger.sources.table import Table
from inkledger.warehouse import Warehouse

LOAD_LABEL = "takeover"


def _tables_by_name(warehouse: Warehouse) -> dict[str, Table]:
    return {
        "temp_user": warehouse.staging,
        "user": warehouse.users,
        "document": warehouse.documents,
    }


def create_tables(
    warehouse: Warehouse,
    staged_users: DataFrame,
    users: DataFrame,
    documents: DataFrame,
) -> None:
    """Create each missing table from its source, leaving existing tables untouched.

    Rows that violate the primary key, and documents whose owner isn't in the user table, are rejected. Each table is
    created and loaded in one commit, so a failure can't leave an empty table that the next run would treat as loaded.
    """
    for (name, table), source in zip(
        _tables_by_name(warehouse).items(),
        (staged_users, users, documents),
        strict=True,
    ):
        if table.exists():
            continue
        rows = source.select(table.schema.names)
        checked = check_primary_key(rows)
        if table is warehouse.documents:
            checked = check_owner_foreign_key(checked, warehouse.users.read())
        # Few ids violate a constraint. Materializing them gives Spark their size, so it joins without shuffling the rows.
        invalid_ids = materialize(
            get_rejected_rows(checked).select("id", "reason").distinct()
        )
        checked = lookup_join(rows, invalid_ids, "id", match_nulls=True)
        warehouse.reject(f"{LOAD_LABEL}_{name}", LOAD_LABEL, get_rejected_rows(checked))
        table.replace(get_valid_rows(checked), LOAD_LABEL)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's column count, row count and number of rows rejected by ``create_tables``."""
    summaries = []
    for name, table in _tables_by_name(warehouse).items():
        stored = table.read()
        metadata_columns = (
            lit(name).alias("table_name"),
            lit(len(stored.columns)).alias("column_count"),
        )
        row_flags = stored.select(lit(True).alias("kept"))
        if table.has(LOAD_LABEL):
            row_flags = row_flags.union(
                warehouse.rejected(f"{LOAD_LABEL}_{name}").select(lit(False))
            )
        counts = row_flags.agg(
            count_if("kept").alias("row_count"),
            count_if(~col("kept")).alias("rejected_rows"),
        )
        summaries.append(counts.select(*metadata_columns, "*"))
    return reduce(DataFrame.unionByName, summaries)
