"""Seed lists: one code per line, as the tracked scope is first loaded.

Seed files are plain text with CR LF line ends. Codes stay text, so ``001``
and ``1E3`` are kept as written; nothing goes through type inference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.functions import strip_ws
from pricebook.operators import relational


def read_seed_codes(spark: SparkSession, path: str) -> DataFrame:
    """Distinct codes (column ``code``) of a seed file; blank lines skipped."""
    lines = spark.read.text(path).select(strip_ws("value").alias("code"))
    return lines.where(F.col("code") != "").distinct()


def seed_products(product: DataFrame, codes: DataFrame, as_of: dt.datetime, product_type: str = "S",
                  business_unit: str = config.BUSINESS_UNIT, user: str = config.SYSTEM_USER) -> DataFrame:
    """Add each seeded code as an active product; tracked codes stay as they are."""
    rows = codes.select(
        F.col("code").alias("product"), F.lit(product_type).alias("product_type"),
        F.lit(business_unit).alias("business_unit"), F.lit(False).alias("discontinued"),
        F.lit(user).alias("updated_by"), F.lit(as_of).cast("timestamp_ntz").alias("updated_date"))
    return relational.insert_if_absent(product, rows, schemas.PRODUCT.key)


def seed_ship_tos(ship_to: DataFrame, codes: DataFrame, as_of: dt.datetime,
                  user: str = config.SYSTEM_USER) -> DataFrame:
    """Add each seeded id as an active ship-to; tracked ids stay as they are.
    A line that is not an integer fails the job."""
    ids = codes.select(
        F.when(F.col("code").rlike(r"^[+-]?[0-9]+$"), F.col("code").cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("ship-to seed line is not an integer: "), F.col("code"))))
        .cast("bigint").alias("st"))
    rows = ids.select("st", F.lit("S").alias("status"), F.lit(user).alias("updated_by"),
                      F.lit(as_of).cast("timestamp_ntz").alias("updated_date"))
    return relational.insert_if_absent(ship_to, rows, schemas.SHIP_TO.key)
