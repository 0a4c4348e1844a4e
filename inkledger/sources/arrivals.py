"""Marker files that record which load dates have fully landed.

A date's files appear one by one, so streaming them directly could read a partial batch. Streams read the markers instead.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from inkledger.runs import parse_load_date
from inkledger.sources.folders import ALL_FILES_OPTIONS, write_marker_file


def observe_load_dates(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation whose ``dates`` metric holds its load dates after the write."""
    observation = Observation()
    return (
        df.observe(observation, collect_set("dataloader").alias("dates")),
        observation,
    )


@dataclass(frozen=True)
class ArrivalMarkers:
    """A directory that gets one marker file each time a load date lands."""

    spark: SparkSession
    path: str

    def announce(self, dates: Iterable[str]) -> None:
        """Write a marker for each date to signal that all of its files are in place."""
        for date in sorted(dates):
            # File streams read the oldest files first, so this modification time makes a backlog load in date order.
            midnight = parse_load_date(date).replace(tzinfo=UTC)
            write_marker_file(
                self.spark, f"{self.path}/{date}-{uuid.uuid4().hex}", date, midnight
            )

    def stream(self, max_dates_per_trigger: int) -> DataFrame:
        """Stream the marked dates as ``dataloader``, at most ``max_dates_per_trigger`` per micro-batch."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_dates_per_trigger, **ALL_FILES_OPTIONS
        )
        return reader.text(f"{self.path}/[0-9]*").toDF("dataloader")
