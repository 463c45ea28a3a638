"""Column expressions for ERP codes, dates and amounts.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from pricebook.functions.amounts import scaled_decimal, zero_as_null
from pricebook.functions.codes import code, strip_ws
from pricebook.functions.erp_dates import (
    date_code,
    decode_date,
    decode_date_time,
    decode_time,
    time_code,
)

__all__ = [
    "code",
    "strip_ws",
    "scaled_decimal",
    "zero_as_null",
    "decode_date",
    "decode_time",
    "decode_date_time",
    "date_code",
    "time_code",
]
