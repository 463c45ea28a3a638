"""ERP dates: ``CYYDDD`` day codes and ``HHMMSS`` time integers.

A day code ``d`` is January 1 of year ``1900 + d div 1000`` plus ``d mod 1000 - 1``
days, so a day past the year's end rolls over (121366 is 2022-01-01) and the
five-digit 99365 is 1999-12-31. Decoding is arithmetic on columns: an invalid
part gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_day(d: Column) -> Column:
    return d.isNotNull() & (d > 0) & (d % 1000 > 0)


def _valid_time(t: Column) -> Column:
    return (
        t.isNotNull()
        & (t >= 0)
        & (F.floor(t / 10000) <= 23)
        & (F.floor(t / 100) % 100 <= 59)
        & (t % 100 <= 59)
    )


def _at(d: Column, hour: Column, minute: Column, second: Column) -> Column:
    start_of_year = F.try_make_timestamp_ntz(
        (F.lit(1900) + F.floor(d / 1000)).cast("int"), F.lit(1), F.lit(1), hour, minute, second
    )
    return start_of_year + F.make_dt_interval((d % 1000 - 1).cast("int"))


def decode_date(day_code: str | Column, end_of_day: bool = False) -> Column:
    """Timestamp of a day code at 00:00:00, or at 23:59:59 for expiry dates."""
    d = _col(day_code)
    h, m, s = (23, 59, 59) if end_of_day else (0, 0, 0)
    return F.when(_valid_day(d), _at(d, F.lit(h), F.lit(m), F.lit(s)))


def decode_time(time_code_col: str | Column) -> Column:
    """``HHMMSS`` as an interval since midnight; invalid times give null."""
    t = _col(time_code_col)
    return F.when(
        _valid_time(t),
        F.make_dt_interval(
            F.lit(0),
            F.floor(t / 10000).cast("int"),
            (F.floor(t / 100) % 100).cast("int"),
            (t % 100).cast("decimal(18,6)"),
        ),
    )


def decode_date_time(day_code: str | Column, time_code_col: str | Column) -> Column:
    """Timestamp of a day code at an ``HHMMSS`` time; null when either part is invalid."""
    d, t = _col(day_code), _col(time_code_col)
    return F.when(
        _valid_day(d) & _valid_time(t),
        _at(
            d,
            F.floor(t / 10000).cast("int"),
            (F.floor(t / 100) % 100).cast("int"),
            (t % 100).cast("decimal(16,6)"),
        ),
    )


def date_code(ts: str | Column) -> Column:
    """``(year - 1900) * 1000 + day of year`` of a timestamp."""
    c = _col(ts)
    return ((F.year(c) - 1900) * 1000 + F.dayofyear(c)).cast("int")


def time_code(ts: str | Column) -> Column:
    """``hour * 10000 + minute * 100 + second``; fractions of a second are dropped."""
    c = _col(ts)
    return (F.hour(c) * 10000 + F.minute(c) * 100 + F.floor(F.second(c))).cast("int")
