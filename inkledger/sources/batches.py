"""Document batches, stored as JSON files with one ``dataloader=yyyyMMdd`` partition per load date."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    ceil,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from inkledger.runs import parse_load_date
from inkledger.schemas import BATCH, BATCH_RECORD
from inkledger.sources.arrivals import ArrivalMarkers, observe_load_dates
from inkledger.sources.folders import (
    create_marker,
    list_names,
    list_partition_values,
    register_external_table,
)


class BatchLayout(StrEnum):
    """The JSON file layout of a landing area. All of its load dates use the same layout."""

    LINES = "lines"
    """One record per line. These files are splittable, so prefer this layout for new landing areas."""
    ARRAYS = "arrays"
    """One indented array per file, as produced by single-machine extracts."""


class BatchFolder:
    """Reads and writes the ``documents`` directory of a landing area."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        layout: BatchLayout = BatchLayout.LINES,
        records_per_array: int = 10_000,
    ):
        self.spark = spark
        self.path = f"{landing_dir}/documents"
        self.layout = layout
        self.records_per_array = records_per_array
        self.arrivals = ArrivalMarkers(spark, f"{landing_dir}/arrivals/documents")
        self._layout_note = f"{landing_dir}/_batch_layout"

    def dates(self) -> list[str]:
        """Return the load dates that have a partition directory."""
        return list_partition_values(self.spark, self.path, "dataloader")

    def read(self, date: str | None = None) -> DataFrame:
        """Read all batches, or one load date's batch without listing or opening other partitions.

        A date that never landed raises an error; an empty batch does not.
        """
        reader = self.spark.read.options(**self._read_options())
        if date is None:
            return reader.schema(BATCH).json(self.path)
        return (
            reader.schema(BATCH_RECORD)
            .json(self._folder(date))
            .withColumn("dataloader", lit(date))
        )

    def replace(self, records: DataFrame, date: str) -> None:
        """Overwrite one load date's partition with ``records``, even if empty. Other partitions are unchanged."""
        self._writer(self._lines(records)).save(self._folder(date))
        self.arrivals.announce([date])

    def land(self, records: DataFrame) -> list[str]:
        """Overwrite only the ``dataloader`` partitions present in ``records`` and return their load dates."""
        output_df, observation = observe_load_dates(self._lines(records, "dataloader"))
        self._writer(output_df).partitionBy("dataloader").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        dates = sorted(observation.get["dates"])
        self.arrivals.announce(dates)
        return dates

    def replace_dates(self, records: DataFrame, dates: Sequence[str]) -> None:
        """Like ``land``, but also empty any existing partition in ``dates`` that gets no new records."""
        existing_dates = set(dates) & set(self.dates())
        for date in sorted(existing_dates - set(self.land(records))):
            self.replace(records.filter(lit(False)), date)

    def register(self, table: str) -> None:
        """Register the directory as an external table if needed, and discover new partitions."""
        options = ", ".join(
            f"{name} '{value}'" for name, value in self._read_options().items()
        )
        definition = f"({BATCH.toDDL()}) USING json OPTIONS ({options}) PARTITIONED BY (dataloader)"
        register_external_table(self.spark, table, definition, self.path)
        if self.dates():
            self.spark.catalog.recoverPartitions(table)

    def _folder(self, date: str) -> str:
        parse_load_date(date)
        return f"{self.path}/dataloader={date}"

    def _check_layout(self) -> bool:
        """Return whether a layout marker exists. Raise on a mismatch, as JSON Lines read as an array yields one record."""
        stored_layouts = list_names(self.spark, self._layout_note)
        if stored_layouts and stored_layouts != [self.layout]:
            raise ValueError(
                f"the batches in {self.path} are written as {stored_layouts[0]}, not as {self.layout}"
            )
        return bool(stored_layouts)

    def _read_options(self) -> dict:
        self._check_layout()
        # Fail on a corrupt file. Skipping it would silently drop a whole array of documents.
        return {"multiLine": self.layout == BatchLayout.ARRAYS, "mode": "FAILFAST"}

    def _lines(self, records: DataFrame, *partition_cols: str) -> DataFrame:
        records = records.select(*BATCH_RECORD.names, *partition_cols)
        if self.layout == BatchLayout.ARRAYS:
            return _to_indented_json_arrays(
                records, partition_cols, self.records_per_array
            )
        # Rebalancing writes a small partition as one file and spreads a large one across many tasks.
        return records.hint("rebalance", *partition_cols) if partition_cols else records

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._check_layout():
            create_marker(self.spark, f"{self._layout_note}/{self.layout}")
        if self.layout == BatchLayout.LINES:
            return (
                df.write.mode("overwrite")
                .format("json")
                .option("ignoreNullFields", False)
            )
        return df.write.mode("overwrite").format("text").option("maxRecordsPerFile", 1)


def _to_indented_json_arrays(
    records: DataFrame, partition_cols: Sequence[str], records_per_array: int
) -> DataFrame:
    """Serialize to JSON arrays of at most ``records_per_array`` records, which Spark's JSON writer can't produce.

    Records are hashed into buckets of about ten arrays, so no task sorts a whole load date and retries are deterministic.
    """

    def format_field(name: str) -> Column:
        json_array = to_json(array(name))
        return concat(lit(f'        "{name}": '), btrim(json_array, lit("[]")))

    record_json = concat(
        lit("    {\n"),
        concat_ws(",\n", *map(format_field, BATCH_RECORD.names)),
        lit("\n    }"),
    )
    bucket = pmod(
        xxhash64(*BATCH_RECORD.names),
        lit(records.count() // (10 * records_per_array) + 1),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "lane").orderBy(*BATCH_RECORD.names)
    )
    return (
        records.withColumn("lane", bucket)
        .withColumn("array", ceil(row_number / records_per_array))
        .groupBy(*partition_cols, "lane", "array")
        .agg(
            concat(
                lit("[\n"), concat_ws(",\n", collect_list(record_json)), lit("\n]")
            ).alias("value")
        )
        .select("value", *partition_cols)
    )
