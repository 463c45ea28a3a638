"""Line quotes in short form: ranked and layered once for all SKUs that share them.

SKUs that sit in the same product lines have the same line quotes. So these SKUs form
a group, under the name of its first SKU, and a line quote has one row per group
until it is written out. Ranking, ties and layering then cost as much as the quote
lines do, not as much as the many rows that popular lines fan out to.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SKUs of a group that are written out in one task.
CHUNK_SKUS = 1000
# Rows that one task writes out: at least, where there are few, and at most on average.
FEW_ROWS, MANY_ROWS = 50_000, 2_000_000


@dataclasses.dataclass(frozen=True)
class QuoteRows:
    """``skus`` has SKU-level rows. A row of ``lines`` holds for every SKU of the group that its ``sku`` names.

    ``groups`` lists the SKUs of each group in chunks: ``(group, chunk, skus)``. Once
    layered, the rows have a ``key``, and SKU-level ones override line quotes with it.
    """

    skus: DataFrame
    lines: DataFrame
    groups: DataFrame
    key: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, path: str, key: tuple[str, ...] = ()) -> QuoteRows:
        return cls(*(spark.read.parquet(f"{path}/{kind}") for kind in ("skus", "lines", "groups")), key)

    def written(self, path: str) -> QuoteRows:
        """The same rows, written in short form to a new folder and read from there."""
        for kind in ("skus", "lines", "groups"):
            getattr(self, kind).write.mode("errorifexists").parquet(f"{path}/{kind}")
        return self.read(self.skus.sparkSession, path, self.key)

    def map(self, step: Callable[[DataFrame], DataFrame]) -> QuoteRows:
        """The same step on both kinds of rows; it must treat all SKUs alike."""
        return dataclasses.replace(self, skus=step(self.skus), lines=step(self.lines))

    def union(self, other: QuoteRows) -> QuoteRows:
        """The rows of both. Each keeps its own groups, as the same lines may have other SKUs there."""
        def named(mark: str, rows: DataFrame, column: str) -> DataFrame:
            return rows.withColumn(column, F.concat(F.lit(mark), column))

        return dataclasses.replace(
            self, skus=self.skus.unionByName(other.skus),
            lines=named("1 ", self.lines, "sku").unionByName(named("2 ", other.lines, "sku")),
            groups=named("1 ", self.groups, "group").unionByName(named("2 ", other.groups, "group")))

    def rows(self, but: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
        """One row per SKU, without the keys of ``but``. Line quotes are written out in that many tasks."""
        if not self.key:
            return self.skus.unionByName(self._written_out(tasks=tasks))
        key = list(self.key)
        if but is None:
            return self.skus.unionByName(self._written_out(self.skus.select(*key), tasks))
        but = but.select(*key)
        return self.skus.join(but, key, "left_anti").unionByName(self._written_out(self.skus.select(*key).unionByName(but)))

    def among(self, keys: DataFrame) -> DataFrame:
        """The rows with one of these keys, found without writing out the line quotes."""
        key = list(self.key)
        keys = keys.select(*key).distinct()
        others = keys.join(self.skus, key, "left_anti").join(self._places().drop("chunk"), "sku")
        lines = self.lines.withColumnRenamed("sku", "group").join(others, [*self._quote, "group"])
        return self.skus.join(keys, key, "left_semi").unionByName(lines.select(*self.lines.columns))

    def columns_of_all(self, *columns: str) -> DataFrame:
        """Columns other than ``sku``, of all rows in short form."""
        return self.skus.select(*columns).unionByName(self.lines.select(*columns))

    def fit_tasks(self) -> int:
        """In how many tasks to write out the line quotes, by the number of rows that they become."""
        sizes = self.groups.groupBy("group").agg(F.sum(F.size("skus")).alias("n"))
        rows = self.lines.groupBy(F.col("sku").alias("group")).agg(F.count(F.lit(1)).alias("lines")).join(sizes, "group").agg(
            F.sum(F.col("n") * F.col("lines"))).first()[0] or 0
        return max(min(rows // FEW_ROWS, _shuffle_partitions(self.lines)), rows // MANY_ROWS) + 1

    @property
    def _quote(self) -> list[str]:
        return [k for k in self.key if k != "sku"]

    def _places(self) -> DataFrame:
        return self.groups.select("group", "chunk", F.explode("skus").alias("sku"))

    def _written_out(self, but: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
        rows = self.lines.withColumnRenamed("sku", "group").join(self.groups.select("group", "chunk"), "group")
        skus = F.col("skus")
        if but is not None:
            # A chunk bounds the SKUs that one row can lack.
            place = [*self._quote, "group", "chunk"]
            taken = (but.join(self.lines, self._quote, "left_semi").join(self._places(), "sku")
                     .groupBy(*place).agg(F.collect_set("sku").alias("taken")))
            rows = rows.join(taken, place, "left")
            skus = F.when(F.col("taken").isNull(), skus).otherwise(F.array_except("skus", "taken"))
        # The rows are small and become many, so they are dealt to all tasks, however few bytes they have.
        return (rows.repartition(tasks or _shuffle_partitions(rows), "group", "chunk").join(self.groups, ["group", "chunk"])
                .withColumn("sku", F.explode(skus)).select(*self.lines.columns))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_skus(membership: DataFrame) -> tuple[DataFrame, DataFrame]:
    """SKUs by the lines they sit in: ``(group, pass, code)`` for each line of a group, and ``(group, chunk, skus)``."""
    skus = (membership.where(F.col("ppl").isNotNull() & F.col("sku").isNotNull()).groupBy("sku")
            .agg(F.sort_array(F.collect_set(F.struct(F.col("lookup").alias("pass"), F.col("ppl").alias("code")))).alias("lines")))
    groups = skus.groupBy("lines").agg(F.min("sku").alias("group"), F.ceil(F.count(F.lit(1)) / CHUNK_SKUS).alias("chunks"))
    members = (skus.join(groups, "lines")
               .groupBy("group", F.pmod(F.xxhash64("sku"), "chunks").cast("int").alias("chunk"))
               .agg(F.collect_list("sku").alias("skus")))
    return groups.select("group", F.explode("lines").alias("line")).select("group", "line.*"), members
