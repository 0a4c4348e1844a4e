"""Match search results with their downloads as both arrive.

Spark's stream-stream outer join requires watermarks, so it drops late data and delays the newest unmatched records.
Instead, both inputs are written to a log partitioned by hour, and each micro-batch is joined with the partitions
within an hour of it. A record without a download is emitted as unmatched immediately; a later match supersedes that row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from inkledger.functions.times import epoch_seconds, floor_div, seconds_interval
from inkledger.functions.values import all_not_null, is_signed
from inkledger.runs import HOUR, Run
from inkledger.schemas import BIGINT, INT, STRING, TIMESTAMP_NTZ, struct
from inkledger.sources.folders import list_partition_values
from inkledger.sources.pages import parse_search_responses
from inkledger.streaming.runtime import MergeOnReadTable, start_foreach_batch
from inkledger.warehouse import Warehouse

MATCH_SCHEMA = struct(
    response_id=BIGINT, position=INT, download_id=BIGINT, id=STRING, size_bytes=BIGINT
)
# Search records set response_id and position; downloads set download_id and size_bytes. ``hour`` is ``at`` in epoch hours.
ARRIVAL_SCHEMA = struct(
    **{field.name: field.dataType for field in MATCH_SCHEMA},
    at=TIMESTAMP_NTZ,
    hour=BIGINT,
)

_RECORD_KEY = ["response_id", "position"]


@dataclass(frozen=True)
class ArrivalLog:
    """A log of all arrivals, partitioned by hour and micro-batch. Each hour has few batches, so it is never compacted."""

    spark: SparkSession
    path: str

    def add(self, arrivals: DataFrame, label: str) -> list[int]:
        """Write a micro-batch, overwriting any previous attempt, and return the affected hours."""
        observation = Observation()
        output_df = (
            arrivals.filter(all_not_null("hour"))
            .hint("rebalance", "hour")
            .withColumn("batch", lit(label))
        )
        writer = output_df.observe(
            observation, collect_set("hour").alias("hours")
        ).write.partitionBy("hour", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        return sorted(observation.get["hours"])

    def around(self, hours: list[int]) -> DataFrame:
        """Read the arrivals for ``hours`` and adjacent hours, with their ``batch``. No other partitions are opened."""
        candidate_hours = {
            str(hour + offset) for hour in hours for offset in (-1, 0, 1)
        }
        existing_hours = sorted(
            candidate_hours.intersection(
                list_partition_values(self.spark, self.path, "hour")
            )
        )
        reader = self.spark.read.schema(
            f"{ARRIVAL_SCHEMA.toDDL()}, batch string"
        ).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/hour={hour}" for hour in existing_hours))


def _join_downloads(records: DataFrame, downloads: DataFrame, how: str) -> DataFrame:
    """Join search records from one set of arrivals to downloads from another with the same id, up to an hour later.

    A download can only match a record from the same or the previous clock hour, so the hour is part of the join
    key, which avoids comparing against the id's other downloads.
    """
    records = records.filter(all_not_null("response_id")).select(
        *_RECORD_KEY, "id", "hour", "at"
    )
    candidate_hours = explode(array("hour", col("hour") - 1)).alias("hour")
    downloads = downloads.filter(all_not_null("download_id")).select(
        "download_id", "size_bytes", "id", "at", candidate_hours
    )
    within_window = col("download.at").between(
        col("record.at"), col("record.at") + seconds_interval(HOUR)
    )
    key_conditions = [
        col(f"record.{key}") == col(f"download.{key}") for key in ("id", "hour")
    ]
    joined_df = records.alias("record").join(
        downloads.alias("download"), [*key_conditions, within_window], how
    )
    return joined_df.select(*_RECORD_KEY, "download_id", "record.id", "size_bytes")


def _drop_superseded(rows: DataFrame) -> DataFrame:
    matched = rows.filter(all_not_null("download_id"))
    unmatched = rows.filter(col("download_id").isNull()).join(
        matched.select(_RECORD_KEY).distinct(), _RECORD_KEY, "left_anti"
    )
    return matched.unionByName(unmatched)


def _match_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("download_matches", MATCH_SCHEMA), _drop_superseded
    )


def match_downloads(
    warehouse: Warehouse,
    search_pages: DataFrame,
    downloads: DataFrame,
    run: Run,
    every: str | None = None,
) -> StreamingQuery:
    """Match each signed record in the run's window with all its downloads in the hour after its page was fetched."""
    records = parse_search_responses(
        search_pages.withColumnRenamed("fetched_at", "at"), "at"
    )
    records = records.filter(
        is_signed() & all_not_null("id") & run.covers(col("updated"))
    ).select(*_RECORD_KEY, "id", "at")
    valid_downloads = downloads.filter(all_not_null("id", "content")).select(
        "download_id",
        "id",
        octet_length("content").alias("size_bytes"),
        col("downloaded_at").alias("at"),
    )
    arrivals = records.unionByName(valid_downloads, allowMissingColumns=True)
    arrivals = arrivals.withColumn("hour", floor_div(epoch_seconds(col("at")), HOUR))
    arrival_log = ArrivalLog(
        warehouse.spark, f"{warehouse.root}/streams/download_match/arrivals"
    )

    def match_batch(batch_df: DataFrame, label: str) -> None:
        if not (hours := arrival_log.add(batch_df, label)):
            return
        candidates = arrival_log.around(hours)
        new_df = candidates.filter(col("batch") == label)
        prior_df = candidates.filter(col("batch") != label)
        matches = _join_downloads(new_df, candidates, "left").union(
            _join_downloads(prior_df, new_df, "inner")
        )
        _match_table(warehouse).add(matches, label)

    return start_foreach_batch(
        warehouse, "download_match", arrivals, match_batch, every
    )


def download_matches(warehouse: Warehouse) -> DataFrame:
    """Read the current output of ``match_downloads``: all matches, plus unmatched records with null download columns."""
    return _match_table(warehouse).read()
