"""Integer-coded ERP amounts: prices ×10,000, discounts ×100,000, quantities ×100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point layouts of the ERP amounts: (scale digits) and the Spark type used
# for the decoded value.
PRICE_SCALE = 4
DISCOUNT_SCALE = 5
QUANTITY_SCALE = 2
PRICE_TYPE = "decimal(19,4)"
DISCOUNT_TYPE = "decimal(19,5)"
QUANTITY_TYPE = "decimal(19,2)"


def scaled_decimal(raw: str | Column, scale: int, precision: int = 19) -> Column:
    """Exact ``raw / 10**scale`` as ``decimal(precision, scale)``.

    Dividing a bigint by an integer would give a double; going through a
    decimal keeps every digit.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return (c.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")).cast(
        f"decimal({precision},{scale})"
    )


def zero_as_null(c: Column) -> Column:
    """Zero means "not set" in the ERP; such amounts become null."""
    return F.when(c != 0, c)
