"""Numbered records in a folder, of which the newest one counts.

A record is written aside and then moved to the place of its number, which must be
free. Of two writers who take the same number, one fails, where the file system
renames atomically, as HDFS does; nothing is ever overwritten or removed. Numbers
have no gaps, so the newest record is found with a few existence checks however
many there are.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Row, SparkSession


class NumberTakenError(RuntimeError):
    """Another writer has added a record of this number."""


class Records:
    """``path`` holds one folder per record: a JSON file with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._seen = -1

    def _place(self, number: int) -> str:
        return f"{self.path}/{number:010d}"

    def newest(self) -> tuple[int, Row] | None:
        """The last record and its number; None if there is none."""
        low, step = self._seen, 1
        while exists(self.spark, self._place(low + step)):
            low, step = low + step, 2 * step
        high = low + step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if exists(self.spark, self._place(middle)) else (low, middle)
        self._seen = low
        if low < 0:
            return None
        return low, self.spark.read.schema(self.schema).json(self._place(low)).first()

    def add(self, number: int, values: tuple) -> None:
        """Write the record of a number that is still free."""
        new = f"{self.path}/.new-{uuid.uuid4().hex}"
        self.spark.createDataFrame([values], self.schema).coalesce(1).write.json(new)
        files, conf = _hadoop(self.spark)
        options = self.spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 0)
        target = files.Path(self._place(number))
        try:
            files.FileContext.getFileContext(target.toUri(), conf).rename(files.Path(new), target, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            raise NumberTakenError(f"record {number} of {self.path} is taken") from error


def _hadoop(spark: SparkSession):
    sc = spark.sparkContext
    return sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    files, conf = _hadoop(spark)
    place = files.Path(path)
    return place.getFileSystem(conf).exists(place)


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder."""
    files, conf = _hadoop(spark)
    place = files.Path(path)
    return [s.getPath().getName() for s in place.getFileSystem(conf).listStatus(place)]
