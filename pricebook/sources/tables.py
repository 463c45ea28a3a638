"""Reading the source and state tables.

``Tables`` is an immutable name-to-DataFrame mapping: a job reads the tables
it needs from it and returns a new ``Tables`` holding the tables it changed.
Frames are opened lazily, so a job only plans scans of what it uses, and
Catalyst prunes their columns and pushes their filters to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricebook import schemas


class Tables(Mapping):
    """A snapshot of named tables. Optional state tables that don't exist read as empty.
    A frame can be given as a function, which is called when the table is first asked for."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame | Callable[[], DataFrame]] | None = None,
                 folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._open(name)
        elif callable(self._frames[name]):
            self._frames[name] = self._frames[name]()
        return self._frames[name]

    def _open(self, name: str) -> DataFrame:
        spec = schemas.STATE_TABLES.get(name)
        if self.folder is not None:
            try:
                return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            except AnalysisException as e:
                if name not in schemas.OPTIONAL_TABLES or e.getCondition() != "PATH_NOT_FOUND":
                    raise
        if spec is None:
            raise KeyError(name)
        return empty(self.spark, spec)

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame | Callable[[], DataFrame]) -> Tables:
        """A new snapshot with some tables replaced."""
        out = Tables(self.spark, self._frames, self.folder)
        out._frames.update(frames)
        return out


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables stored as ``<folder>/<name>.parquet``."""
    return Tables(spark, folder=folder.rstrip("/"))


def empty(spark: SparkSession, spec: schemas.TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def conform(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Select a table's declared columns in order, cast to their declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read an ERP table over JDBC, split into parallel range reads when a
    numeric ``partition_column`` and its bounds are given. Filters and column
    selections applied later are pushed into the generated SQL."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
