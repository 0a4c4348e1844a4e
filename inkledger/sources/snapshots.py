"""User snapshots, stored as CSV with a header. Quotes are escaped by doubling and fields may span lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from inkledger.functions.values import flag_text
from inkledger.schemas import BOOLEAN, SNAPSHOT, string_schema
from inkledger.sources.arrivals import ArrivalMarkers, observe_load_dates
from inkledger.sources.folders import list_names, list_partition_values

EXPORT_FLAG_HEADER = "toExport"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The header is validated against the schema, ignoring case, so a file with a different column order fails the job.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
# Multiline CSV isn't splittable, so a single task has to read each file in full.
_ROWS_PER_FILE = 500_000


def _writer(users: DataFrame, *extra_cols: str) -> DataFrameWriter:
    if users.schema["toexport"].dataType == BOOLEAN:
        users = users.withColumn("toexport", flag_text(col("toexport")))
    output_df = users.select(*SNAPSHOT.names, *extra_cols).withColumnRenamed(
        "toexport", EXPORT_FLAG_HEADER
    )
    return output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )


class SnapshotFolder:
    """Reads and writes the current and date-partitioned snapshots in the ``users`` directory of a landing area."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        columns: Sequence[str] = tuple(SNAPSHOT.names),
    ):
        """``columns`` is the header of files written by another tool, which may have reordered or extra columns."""
        self.spark = spark
        self.current = f"{landing_dir}/users/current"
        self.dated = f"{landing_dir}/users/dated"
        self.arrivals = ArrivalMarkers(spark, f"{landing_dir}/arrivals/users")
        self._schema = string_schema(*(name.lower() for name in columns))

    def replace(self, users: DataFrame) -> None:
        """Overwrite the current snapshot with ``users``."""
        _writer(users).csv(self.current)

    def read(self) -> DataFrame:
        """Read the current snapshot with all columns as strings."""
        return self._scan(self.current)

    def read_all(self) -> DataFrame:
        """Read all dated snapshots, plus the current snapshot unless its load date is already included."""
        dates = list_partition_values(self.spark, self.dated, "snapshot")
        if not dates:
            return self.read()
        if not list_names(self.spark, self.current):
            return self._scan(self.dated)
        return self._scan(self.dated).union(
            self.read().filter(~col("dataloader").isin(dates))
        )

    def land_dated(self, snapshots: DataFrame) -> None:
        """Overwrite the partition for each load date in ``snapshots``. Other partitions are unchanged."""
        output_df, observation = observe_load_dates(
            snapshots.withColumn("snapshot", col("dataloader"))
        )
        _writer(output_df, "snapshot").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("snapshot").csv(self.dated)
        self.arrivals.announce(observation.get["dates"])

    def read_dated(self, date: str) -> DataFrame:
        """Read the snapshot for one load date."""
        return self._scan(f"{self.dated}/snapshot={date}")

    def _scan(self, directory: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .options(**_READ_OPTIONS)
            .csv(directory)
            .select(SNAPSHOT.names)
        )
