"""Batch and streaming readers for a job's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from counterweight.sources.files import Folder, escape_glob
from counterweight.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<input_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, optionally limiting the number of new files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{escape_glob(input_dir)}/{{{name}}}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The input tables in a directory, any of which can be overridden by a DataFrame with the same schema."""

    spark: SparkSession
    folder: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Inputs":
        """Resolve a job's ``data`` argument to an ``Inputs`` instance."""
        return data if isinstance(data, Inputs) else cls(spark, str(data))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise ValueError(f"No input was given for {name}")
        return read_table(self.spark, self.folder, name)

    def __contains__(self, name: str) -> bool:
        return name in self.tables or bool(
            self.folder and Folder(self.spark, self.folder).glob(f"{name}.parquet")
        )

    def require(self, *names: str) -> None:
        """Fail fast if any of the named tables are missing, listing all missing tables in the error."""
        missing = [name for name in names if name not in self]
        if missing:
            raise FileNotFoundError(
                f"No {', '.join(missing)} in {self.folder or 'the inputs'}"
            )

    def for_parsing(self, name: str) -> DataFrame:
        """Return a raw line table, repartitioned across all cores if it is read from fewer files than cores."""
        lines_df = self[name]
        n_cores = self.spark.sparkContext.defaultParallelism
        if name in self.tables or len(lines_df.inputFiles()) >= n_cores:
            return lines_df
        return (
            lines_df.selectExpr("*", "_metadata.row_index")
            .repartition(n_cores, "row_index")
            .drop("row_index")
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. An override must already be a streaming DataFrame."""
        if name in self.tables or self.folder is None:
            return self[name]
        return stream_table(self.spark, self.folder, name)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return replace(self, tables={**self.tables, **tables})


Data = str | Inputs
