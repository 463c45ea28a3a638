"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame

from pricebook import config


def stored(df: DataFrame) -> DataFrame:
    """Write a table and read it back.

    This cuts its lineage, as a checkpoint does. Spark also learns its size, so
    joins with it send it to all tasks while it is small and shuffle it otherwise.
    """
    path = f"{config.scratch_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_by_one(parts: Iterable[tuple[DataFrame, Broadcast]]) -> DataFrame:
    """The rows of all parts, each of which needs its own broadcast.

    ``parts`` makes a part when asked for it. All but the last are then computed and
    stored, and their broadcasts released, so the driver holds two at most.
    """
    done: list[DataFrame] = []
    last = None
    for part in parts:
        if last is not None:
            done.append(stored(last[0]))
            last[1].unpersist()
        last = part
    return reduce(DataFrame.union, [*done, last[0]])
