"""Text codes as the ERP exports them: blank-padded, with blanks meaning "none"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Trim leading and trailing spaces; an empty result is null.

    The ERP pads codes with blanks and sends a blank code for "no value". Spark
    compares padding literally and would match one blank code to every other,
    so codes are normalised before any comparison or join.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, LF too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
