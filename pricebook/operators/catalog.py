"""The tracked scope and what the ERP says about it: active products and
ship-tos, live SKUs, SKU-to-line membership, list prices and ship-to status.

Key sets are DataFrames joined with ``left_semi``; they are never collected
to the driver, so a scope of any size plans as a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook import config
from pricebook.functions import code, decode_date, scaled_decimal
from pricebook.functions.amounts import PRICE_SCALE


def active_codes(product: DataFrame, product_type: str) -> DataFrame:
    """Codes (column ``code``) of tracked products of one type that are not
    flagged discontinued. May repeat a code; use it with ``left_semi``."""
    return (product.where((F.col("product_type") == product_type) & (~F.col("discontinued")))
            .select(F.col("product").alias("code")))


def select_products(table: DataFrame, fields: Sequence[str] | None = None,
                    products: DataFrame | None = None, product_type: str | None = None,
                    is_discontinued: bool | None = None) -> DataFrame:
    """Chosen fields of the product table or its archive, ordered by code.

    Each filter is optional and left out of the plan when not given. The
    archive has no ``discontinued`` column: it reads as null there, so a
    discontinued filter on the archive matches nothing.
    """
    df = table
    if "discontinued" not in df.columns:
        df = df.withColumn("discontinued", F.lit(None).cast("boolean"))
    if product_type is not None:
        df = df.where(F.col("product_type") == product_type)
    if is_discontinued is not None:
        df = df.where(F.col("discontinued") == F.lit(is_discontinued))
    if products is not None:
        df = df.join(products.select(F.col(products.columns[0]).alias("product")), "product", "left_semi")
    fields = list(fields or ["product"])
    return df.select(*fields).orderBy("product")


def select_ship_tos(ship_to: DataFrame, status: str | None = None) -> DataFrame:
    """Tracked ship-to ids, optionally of one status, in ascending order."""
    df = ship_to if status is None else ship_to.where(F.col("status") == status)
    return df.select("st").orderBy("st")


def active_ship_tos(ship_to: DataFrame) -> DataFrame:
    return ship_to.where(F.col("status") == "S").select("st")


def live_branches(item_branch: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """Branch records that keep a SKU live: an in-country branch whose stocking
    type is set and not discontinued. A null stocking type does not qualify."""
    return item_branch.where(
        F.trim("branch").startswith(cfg.branch_prefix)
        & F.col("stocking_type").isNotNull()
        & (F.trim("stocking_type") != "D")
    )


def live_codes(codes: DataFrame, item_branch: DataFrame, cfg: config.RunConfig,
               column: str = "code") -> DataFrame:
    """The rows of ``codes`` whose ``column`` one qualifying branch stocks.
    One such branch is enough, whatever the others say."""
    stocked = live_branches(item_branch, cfg).select(F.trim("sku").alias("_sku"))
    return codes.join(stocked, codes[column] == stocked["_sku"], "left_semi")


def live_skus(product: DataFrame, item_branch: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """Active tracked SKUs that the ERP still stocks live, each once."""
    requested = active_codes(product, "S").distinct()
    return live_codes(requested, item_branch, cfg).select(F.col("code").alias("sku"))


def sku_line_map(product: DataFrame, item_branch: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """Distinct live ``(lookup, sku, ppl)`` membership rows.

    Lookup ``S`` holds the lines of active SKUs; lookup ``P`` holds every live
    SKU of active lines, tracked or not. A SKU can sit in several lines; a
    blank line is null and appears only under ``S``.
    """
    stocked = live_branches(item_branch, cfg).select(
        F.trim("sku").alias("sku"), code("ppl").alias("ppl"))
    by_sku = (stocked.join(active_codes(product, "S"), stocked["sku"] == F.col("code"), "left_semi")
              .select(F.lit("S").alias("lookup"), "sku", "ppl"))
    by_line = (stocked.join(active_codes(product, "P"), stocked["ppl"] == F.col("code"), "left_semi")
               .select(F.lit("P").alias("lookup"), "sku", "ppl"))
    return by_sku.unionByName(by_line).distinct()


def skus_by_line(membership: DataFrame) -> DataFrame:
    """The member SKUs of each line as a sorted, distinct list, per lookup."""
    return (membership.where(F.col("ppl").isNotNull())
            .groupBy("lookup", "ppl")
            .agg(F.sort_array(F.collect_set("sku")).alias("skus")))


def classify_discontinued(product: DataFrame, item_branch: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """``(sku, discontinued)`` for every active tracked SKU: true when no
    qualifying branch stocks it, which includes codes the ERP does not know."""
    requested = active_codes(product, "S").distinct()
    live = live_codes(requested, item_branch, cfg).select(F.col("code").alias("_live"))
    return (requested.join(live, requested["code"] == live["_live"], "left")
            .select(F.col("code").alias("sku"), F.col("_live").isNull().alias("discontinued")))


def detect_status_changes(verdicts: DataFrame, product: DataFrame) -> DataFrame:
    """Verdicts that no product row already holds, of any type, so only real
    flag changes are written."""
    held = product.select(F.col("product").alias("sku"), "discontinued")
    return verdicts.join(held, ["sku", "discontinued"], "left_anti")


def extract_list_prices(base_price: DataFrame, product: DataFrame, cfg: config.RunConfig) -> DataFrame:
    """Current ERP list prices of the price group for active SKUs.

    A version counts when it was updated by today and has not expired; its
    effective date is not tested, so prices that start later load too. Raw
    codes are filtered before decoding, so the filter reaches the scan.
    """
    today = cfg.today_jd
    rows = base_price.where(
        (F.col("price_group") == cfg.price_group)
        & (F.col("updated_jd") <= today)
        & (F.col("expiration_jd") >= today)
    ).withColumn("sku", F.trim("sku"))
    rows = rows.join(active_codes(product, "S"), rows["sku"] == F.col("code"), "left_semi")
    return rows.select(
        "sku",
        scaled_decimal("price_raw", PRICE_SCALE).alias("list_price"),
        decode_date("effective_jd").alias("effective_date"),
        decode_date("expiration_jd", end_of_day=True).alias("expiration_date"),
        decode_date("updated_jd").alias("e1_updated_date"),
    )


def lookup_ship_to_status(ship_to: DataFrame, address_book: DataFrame) -> DataFrame:
    """``(st, status)`` from the address book for tracked ship-tos it knows."""
    book = address_book.select(F.col("address").alias("st"), F.trim("address_type").alias("status"))
    return ship_to.select("st").join(book, "st", "inner")


def sync_scope_counts(product: DataFrame, ship_to: DataFrame) -> DataFrame:
    """``(metric, value)``: active SKUs, active lines, active and all ship-tos."""
    p = product.agg(
        F.count_if((F.col("product_type") == "S") & ~F.col("discontinued")).alias("a"),
        F.count_if((F.col("product_type") == "P") & ~F.col("discontinued")).alias("b"),
    ).selectExpr("stack(2, 'active_skus', a, 'active_lines', b) AS (metric, value)")
    s = ship_to.agg(
        F.count_if(F.col("status") == "S").alias("a"),
        F.count(F.lit(1)).alias("b"),
    ).selectExpr("stack(2, 'active_ship_tos', a, 'all_ship_tos', b) AS (metric, value)")
    return p.unionByName(s).select("metric", F.col("value").cast("bigint"))
