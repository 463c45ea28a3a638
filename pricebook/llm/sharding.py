"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start on any shard; in each round every link
group names the shard that holds most of it, and its other members move there as
far as the shard has room. Documents without links then fill the shards up, so
that their row counts differ by one at most.

Links are given as a group key per document, as for equal texts, and never as
pairs, so a group of any size costs a row per member.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook import config

ROUNDS = 3


def _unit(*columns) -> F.Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _pick(values: list, index) -> F.Column:
    """The element of a short list at a column's index."""
    return F.element_at(F.array(*(F.lit(v) for v in values)), (index + 1).cast("int"))


def _round(rows: DataFrame, quota: list[int], number: int) -> DataFrame:
    """Move members of each group to the shard that holds most of the group, where it has room."""
    held = rows.where("linked").groupBy("group", "shard").agg(F.count("*").alias("n"))
    # Of shards that hold as many, the group's key picks one, which spreads small groups.
    aims = held.groupBy("group").agg(F.max_by("shard", F.struct("n", F.xxhash64("group", "shard"))).alias("aim"),
                                     F.sum("n").alias("members"))
    rows = rows.join(aims, "group", "left")
    moving = F.col("aim").isNotNull() & (F.col("aim") != F.col("shard"))
    flows = (rows.where("linked").groupBy(F.when(moving, F.col("aim")).otherwise(F.col("shard")).alias("to"))
             .agg(F.count_if(moving).alias("wish"), F.count_if(~moving).alias("stay")).collect())
    room = {r["to"]: max(0, quota[r["to"]] - r["stay"]) for r in flows}
    share = [min(1.0, room.get(s, 0) / r) if (r := next((f["wish"] for f in flows if f["to"] == s), 0)) else 1.0
             for s in range(len(quota))]
    # A group moves as a whole; one that no shard can take as a whole moves in part.
    whole = F.col("members") <= _pick([room.get(s, 0) for s in range(len(quota))], F.col("aim"))
    lot = F.when(whole, _unit("group", F.lit(number))).otherwise(_unit("id", F.lit(number)))
    return rows.select("id", "group", "linked", "kept", F.when(moving & (lot < _pick(share, F.col("aim"))), F.col("aim"))
                       .otherwise(F.col("shard")).alias("shard"))


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """Number all rows from 0 in the given order, which must leave no ties: ``place``."""
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("row", 33)
    counts = sorted((r["part"], r["n"]) for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before, strict=False)],
                                               "part long, before long")
    # One row per partition.
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("place", F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("part", "before", "row"))


def assign_shards(docs: DataFrame, n_shards: int = 16, id_column: str = "doc_id",
                  group_column: str = "group", keep: Sequence[str] = ()) -> DataFrame:
    """Deal documents to ``n_shards`` shards whose row counts differ by one at most.

    Rows with equal, non-null values in ``group_column`` are linked. Returns the
    id, the columns in ``keep``, which should be small, ``shard`` (from 0) and
    ``slot``, the row's place in its shard, without gaps. Every row is placed once,
    also where ids are missing or repeated.
    """
    config.scratch_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(group_column).alias("group"),
                       F.col(group_column).isNotNull().alias("linked"), F.struct(F.lit(0), *keep).alias("kept"))
    sizes = rows.where("linked").groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    rows = (rows.join(sizes.select("group", F.lit(True).alias("several")), "group", "left")
            .select("id", "group", "kept", (F.col("linked") & F.col("several").isNotNull()).alias("linked"),
                    F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int").alias("shard"))
            .checkpoint())
    total = rows.count()
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    for number in range(ROUNDS):
        rows = _round(rows, quota, number).checkpoint()

    # Linked rows come first in a shard, so what exceeds its quota is free to go where rows are missing.
    found = dict(rows.groupBy("shard").count().collect())
    size = [found.get(s, 0) for s in range(n_shards)]
    begin = list(accumulate(size, initial=0))
    beyond = list(accumulate((max(0, n - q) for n, q in zip(size, quota, strict=True)), initial=0))
    gaps = list(accumulate((max(0, q - n) for n, q in zip(size, quota, strict=True)), initial=0))
    placed = _number(rows.withColumn("free", ~F.col("linked")), "shard", "free", "group", "id")
    slot = F.col("place") - _pick(begin, F.col("shard"))
    excess = slot - _pick(quota, F.col("shard"))
    spare = F.when(excess >= 0, excess + _pick(beyond, F.col("shard")))
    to = sum(((F.col("spare") >= g).cast("int") for g in gaps[1:]), start=F.lit(0))
    return (placed.withColumn("slot", slot).withColumn("spare", spare).withColumn("to", to)
            .select(F.col("id").alias(id_column), *(F.col(f"kept.`{c}`") for c in keep),
                    F.when(F.col("spare").isNull(), F.col("shard")).otherwise(F.col("to")).cast("int").alias("shard"),
                    F.when(F.col("spare").isNull(), F.col("slot"))
                    .otherwise(_pick([*size, 0], F.col("to")) + F.col("spare") - _pick(gaps, F.col("to")))
                    .alias("slot")))
