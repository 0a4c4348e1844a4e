"""The jobs' input tables, stored as Parquet in one directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from inkledger.schemas import INPUT_SCHEMAS
from inkledger.sources.folders import ALL_FILES_OPTIONS


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each input table as ``NAME.parquet``, either a single file or a directory of files.

    ``schemas.INPUT_SCHEMAS`` defines the table names and schemas. A job only opens the tables that it needs.
    ``elsewhere`` maps table names to readers that override the default Parquet source.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        return source if isinstance(source, cls) else cls(spark, source)

    def replacing(self, readers: Mapping[str, Callable[[], DataFrame]]) -> "Inputs":
        """Return a copy of these inputs with additional reader overrides."""
        return Inputs(self.spark, self.folder, {**self.elsewhere, **readers})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.elsewhere:
            return self.elsewhere[name]().select(INPUT_SCHEMAS[name].names)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = 256 << 30) -> DataFrame:
        """Stream the table's existing and future files. A backlog is read in micro-batches of bounded size."""
        if name in self.elsewhere:
            raise ValueError(f"{name} can be streamed only from Parquet files")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).options(
            maxBytesPerTrigger=batch_bytes, **ALL_FILES_OPTIONS
        )
        # A file stream rejects the path of a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")


# The source of a named query: the path to a directory of input tables, or a custom Inputs instance.
Source = str | Inputs
