"""Load batches and snapshots as each load date is marked complete, processing any backlog in bounded micro-batches."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from inkledger.functions.times import parse_load_date, seconds_interval
from inkledger.operators.keys import latest_per_key
from inkledger.plans.documents import append_batches
from inkledger.plans.users import newest_valid_users
from inkledger.runs import LOAD_TIME_OF_DAY
from inkledger.session import checkpoint
from inkledger.streaming.runtime import start_foreach_batch
from inkledger.warehouse import Warehouse


def _read_arrived_rows(
    markers: DataFrame, read_partition: Callable[[str], DataFrame]
) -> DataFrame:
    """Read the rows for a micro-batch's dates. A load scans them several times, so checkpoint them to parse only once."""
    dates = sorted({row.dataloader for row in markers.collect()})
    return checkpoint(reduce(DataFrame.union, map(read_partition, dates)))


def load_documents(
    warehouse: Warehouse, every: str | None = None, dates_per_step: int = 10
) -> StreamingQuery:
    """Append each new document from incoming batches once, timestamped with its batch's scheduled load time.

    Ids are deduplicated against the document table itself, so duplicates are detected however late they arrive.
    """

    def load_batch(markers: DataFrame, label: str) -> None:
        added_at = parse_load_date(col("dataloader")).cast(
            "timestamp_ntz"
        ) + seconds_interval(LOAD_TIME_OF_DAY)
        append_batches(
            warehouse,
            _read_arrived_rows(markers, warehouse.batches.read),
            added_at,
            label,
            label,
        )

    return start_foreach_batch(
        warehouse,
        "document_load",
        warehouse.batches.arrivals.stream(dates_per_step),
        load_batch,
        every,
    )


def upsert_users(
    warehouse: Warehouse, every: str | None = None, dates_per_step: int = 10
) -> StreamingQuery:
    """Upsert dated snapshots into the user table in any arrival order; older snapshots never overwrite newer ones.

    A snapshot contains all users, so rewriting the table costs no more than reading the snapshot.
    """

    def upsert_batch(markers: DataFrame, label: str) -> None:
        existing_df = warehouse.users.read(before=label).withColumn(
            "arrived", lit(False)
        )
        snapshots = _read_arrived_rows(markers, warehouse.snapshots.read_dated)
        incoming_df = newest_valid_users(warehouse, snapshots, label).withColumn(
            "arrived", lit(True)
        )
        warehouse.users.replace(
            latest_per_key(
                existing_df.unionByName(incoming_df), ["id"], ["dataloader", "arrived"]
            ),
            label,
        )

    return start_foreach_batch(
        warehouse,
        "user_upsert",
        warehouse.snapshots.arrivals.stream(dates_per_step),
        upsert_batch,
        every,
    )
