"""Generic table operators: duplicate cancelling, group extremes, change
windows, keyed upserts and deletes, expiry and constraint counts.

Each takes DataFrames and returns the next DataFrame; none collects rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook import config, schemas


def drop_all_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep only rows that occur exactly once over ``columns``; every copy of a
    repeated row goes. Nulls compare equal.

    A grouped count, not ``dropDuplicates``: the partial aggregation collapses
    copies inside each map task before the shuffle, so a row repeated millions
    of times costs one shuffled record per task.
    """
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") == 1).select(*cols))


def keep_group_extreme(df: DataFrame, key: Sequence[str], column: str, largest: bool = True) -> DataFrame:
    """Rows whose ``column`` equals the greatest (or least) non-null value of
    their group. Ties stay; null values never stay."""
    w = Window.partitionBy(*key)
    best = (F.max if largest else F.min)(column).over(w)
    return df.withColumn("_best", best).where(F.col(column) == F.col("_best")).drop("_best")


def changed_since(watermark: config.SyncWatermark, today_jd: int,
                  date_col: str = "updated_jd", time_col: str = "updated_time") -> Column:
    """Predicate for rows stamped at or after a date-and-time watermark.

    On the day of the watermark the time must be reached; any later day counts,
    unless the watermark is dated today, when only today's later stamps count.
    The test is on the raw integer columns, so it reaches the Parquet scan.
    """
    d, t = F.col(date_col), F.col(time_col)
    same_day = (d == F.lit(watermark.date_jd)) & (t >= F.lit(watermark.time_hms))
    if watermark.date_jd == today_jd:
        return same_day
    return same_day | (d >= F.lit(config.next_date_code(watermark.date_jd)))


def _fail_on_repeated_keys(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Raise at run time when two rows share a complete key.

    The check rides on a window over the key, so it adds no separate job.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    copies = F.count(F.lit(1)).over(Window.partitionBy(*key))
    message = F.concat(F.lit(f"two input rows share one key of {table}: "),
                       F.to_json(F.struct(*key)))
    return (df.withColumn("_copies", copies)
            .where(F.when(complete & (F.col("_copies") > 1), F.raise_error(message))
                   .otherwise(F.lit(True)))
            .drop("_copies"))


def stamp(df: DataFrame, user: str, as_of: dt.datetime) -> DataFrame:
    """Set the audit columns of written rows."""
    return df.withColumn("updated_by", F.lit(user)).withColumn(
        "updated_date", F.lit(as_of).cast("timestamp_ntz"))


def upsert(target: DataFrame, source: DataFrame, spec: schemas.TableSpec, as_of: dt.datetime,
           user: str = config.SYSTEM_USER, key: Sequence[str] | None = None,
           one_row_per_key: bool = False, replaced: DataFrame | None = None) -> DataFrame:
    """Insert or overwrite rows by natural key.

    Supplied columns overwrite the stored row, nulls included; columns the
    source lacks take their defaults, and the audit columns are reset even when
    nothing changed. A key with a null part never matches. Two source rows with
    one complete key fail the job, as a keyed merge would.

    The source is read twice, for its keys and for its rows, so pass a
    written table when it is costly to compute. The repeated-key check rides
    on the written rows, which always run: on the key side alone it could be
    skipped when the stored table turns out empty at run time. A source that
    has ``one_row_per_key`` by the way it was made needs no check, which saves
    a shuffle of it. So does ``replaced``: the source's rows whose keys the target
    has, where the caller finds them without reading all of the source.
    """
    key = list(key or spec.key)
    src = _conform_written(source, spec, as_of, user)
    kept = target.join((src if replaced is None else replaced).select(*key), on=key, how="left_anti")
    written = src if one_row_per_key else _fail_on_repeated_keys(src, key, spec.name)
    return kept.select(*spec.columns).unionByName(written)


def _conform_written(source: DataFrame, spec: schemas.TableSpec, as_of: dt.datetime, user: str) -> DataFrame:
    """The table's columns in order, absent ones defaulted, audit columns reset."""
    src = source
    for f in spec.schema.fields:
        if f.name not in src.columns:
            src = src.withColumn(f.name, F.lit(None).cast(f.dataType))
    if spec.audited:
        src = stamp(src, user, as_of)
    return src.select(*spec.columns)


def prepare_upsert(source: DataFrame, spec: schemas.TableSpec, as_of: dt.datetime,
                   user: str = config.SYSTEM_USER, key: Sequence[str] | None = None) -> DataFrame:
    """The rows an upsert writes: the table's columns in order, absent ones
    defaulted, audit columns reset, and a failure on two rows with one key."""
    return _fail_on_repeated_keys(_conform_written(source, spec, as_of, user), list(key or spec.key), spec.name)


def one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, chosen deterministically over all columns."""
    order = [F.col(c).asc_nulls_last() for c in df.columns if c not in key]
    if not order:
        return df.distinct()
    rn = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows win. A key
    repeated in the source is added once."""
    new = one_per_key(source, key).join(target.select(*key), on=list(key), how="left_anti")
    return target.unionByName(new.select(*target.columns))


def delete_by_keys(df: DataFrame, keys: DataFrame, column: str, key_column: str | None = None) -> DataFrame:
    """Remove rows whose ``column`` equals a value of ``keys``; exact match."""
    key_column = key_column or column
    k = keys.select(F.col(key_column).alias("_key"))
    return df.join(k, df[column] == k["_key"], "left_anti")


def retention_cutoff(as_of: dt.datetime, months: int) -> Column:
    """``as_of`` minus whole calendar months, keeping the time of day."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_interval(F.lit(0), F.lit(months))


def expire_rows(df: DataFrame, column: str, cutoff: Column) -> DataFrame:
    """Remove rows stamped strictly before ``cutoff``; null stamps stay."""
    return df.where(F.col(column).isNull() | (F.col(column) >= cutoff))


def check_constraints(tables: Mapping[str, DataFrame],
                      specs: Sequence[schemas.TableSpec]) -> DataFrame:
    """Count violations of declared not-null, length and unique-key rules.

    One aggregation per table, all rules at once; returns
    ``(table_name, rule, violations)`` with zero counts included. A key with a
    null part is left out of the unique rule, as in a SQL unique index.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]
        rules: list[tuple[str, Column]] = []
        for c in spec.not_null:
            rules.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
        for c, n in spec.lengths:
            if c in df.columns:
                rules.append((f"length:{c}", F.count_if(F.length(c) > n)))
        if spec.key:
            complete = F.lit(True)
            for k in spec.key:
                complete = complete & F.col(k).isNotNull()
            rules.append(("unique", F.count_if(complete) - F.count_distinct(*[F.col(k) for k in spec.key])))
        aggs = [expr.cast("bigint").alias(f"r{i}") for i, (_, expr) in enumerate(rules)]
        stacked = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
        parts.append(df.agg(*aggs).selectExpr(
            f"'{spec.name}' AS table_name", f"stack({len(rules)}, {stacked}) AS (rule, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
