"""Jobs over the tracked scope and the ERP catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.config import RunConfig
from pricebook.functions import code, date_code, decode_date, decode_date_time, scaled_decimal, time_code
from pricebook.functions.amounts import DISCOUNT_SCALE, PRICE_SCALE, QUANTITY_SCALE, zero_as_null
from pricebook.operators import catalog, relational
from pricebook.sources.tables import read_tables


def select_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active tracked SKUs with their fields, ordered by code: the scope every
    sync step reads."""
    t = read_tables(spark, tables_dir)
    return catalog.select_products(t["product"], ["product", "product_type", "business_unit", "discontinued"],
                                   product_type="S", is_discontinued=False)


def select_ship_tos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active tracked ship-to ids in ascending order: the customer quote scope."""
    return catalog.select_ship_tos(read_tables(spark, tables_dir)["ship_to"], status="S")


def live_skus(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Active tracked SKUs that an in-country branch still stocks."""
    t = read_tables(spark, tables_dir)
    return catalog.live_skus(t["product"], t["item_branch"], cfg)


def sku_line_map(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Live (SKU, line) pairs by active SKU (lookup S) and by active line (lookup P)."""
    t = read_tables(spark, tables_dir)
    return catalog.sku_line_map(t["product"], t["item_branch"], cfg)


def skus_by_line(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """The sorted member SKUs of each line, per lookup."""
    t = read_tables(spark, tables_dir)
    return catalog.skus_by_line(catalog.sku_line_map(t["product"], t["item_branch"], cfg))


def classify_discontinued(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """A discontinued verdict for every active tracked SKU."""
    t = read_tables(spark, tables_dir)
    return catalog.classify_discontinued(t["product"], t["item_branch"], cfg)


def detect_status_changes(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Verdicts the product table does not already hold."""
    t = read_tables(spark, tables_dir)
    return catalog.detect_status_changes(catalog.classify_discontinued(t["product"], t["item_branch"], cfg),
                                         t["product"])


def extract_list_prices(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Current ERP list prices of active SKUs, rescaled and decoded."""
    t = read_tables(spark, tables_dir)
    return catalog.extract_list_prices(t["base_price"], t["product"], cfg)


def lookup_ship_to_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ERP status of each tracked ship-to the address book knows."""
    t = read_tables(spark, tables_dir)
    return catalog.lookup_ship_to_status(t["ship_to"], t["address_book"])


def sync_scope_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of active SKUs, active lines, active and all ship-tos."""
    t = read_tables(spark, tables_dir)
    return catalog.sync_scope_counts(t["product"], t["ship_to"])


def changed_since(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN,
                  watermark: config.SyncWatermark = config.SAMPLE_SYNC_WATERMARK) -> DataFrame:
    """Quote lines stamped at or after the sync watermark, unchanged."""
    lines = read_tables(spark, tables_dir)["quote_line"]
    return lines.where(relational.changed_since(watermark, cfg.today_jd))


def scan_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines of the tracked scope with text codes trimmed: the first
    stage of every quote sync. A line in scope by SKU and by line appears once."""
    t = read_tables(spark, tables_dir)
    lines = t["quote_line"].select(
        code("quote_type").alias("quote_type"), "quote_number", code("sku").alias("sku"),
        code("ppl").alias("ppl"), "qty_raw", "discount_raw", "fixed_price_raw", "effective_jd",
        "expiration_jd", "updated_jd", "updated_time", code("country").alias("country"))
    skus = catalog.active_codes(t["product"], "S").distinct().select(F.col("code").alias("_s"))
    lns = catalog.active_codes(t["product"], "P").distinct().select(F.col("code").alias("_l"))
    # Distinct codes keep each source row once, repeats included, and the lines are scanned once.
    hits = lines.join(skus, lines["sku"] == skus["_s"], "left").join(lns, lines["ppl"] == lns["_l"], "left")
    return hits.where("_s IS NOT NULL OR _l IS NOT NULL").select(*lines.columns)


def decode_erp_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote line date codes and times as timestamps."""
    lines = read_tables(spark, tables_dir)["quote_line"]
    return lines.select(
        "quote_type", "quote_number", "effective_jd", "expiration_jd", "updated_jd", "updated_time",
        decode_date("effective_jd").alias("effective_date"),
        decode_date("expiration_jd", end_of_day=True).alias("expiration_date"),
        decode_date_time("updated_jd", "updated_time").alias("updated_at"))


def encode_erp_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product action stamps as ERP date codes and times, as the sync
    watermark stores them."""
    actions = read_tables(spark, tables_dir)["product_action"]
    return actions.select("sku", "action", "updated_date",
                          date_code("updated_date").alias("updated_jd"),
                          time_code("updated_date").alias("updated_time"))


def normalize_erp_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines with trimmed codes and rescaled amounts, zero as null."""
    lines = read_tables(spark, tables_dir)["quote_line"]
    return lines.select(
        code("quote_type").alias("quote_type"), "quote_number", code("sku").alias("sku"),
        code("ppl").alias("ppl"), code("country").alias("country"),
        zero_as_null(scaled_decimal("qty_raw", QUANTITY_SCALE)).alias("quantity"),
        zero_as_null(scaled_decimal("discount_raw", DISCOUNT_SCALE)).alias("discount"),
        zero_as_null(scaled_decimal("fixed_price_raw", PRICE_SCALE)).alias("fixed_price"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared rules of the state tables, per table and rule."""
    t = read_tables(spark, tables_dir)
    specs = [schemas.PRODUCT, schemas.PRODUCT_DISCONTINUED, schemas.SHIP_TO, schemas.LIST_PRICE,
             schemas.QUOTE_PRICE, schemas.PRODUCT_ACTION]
    return relational.check_constraints(t, specs)
