"""Feed jobs: the incremental exports, each on its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricebook import config
from pricebook.config import RunConfig
from pricebook.operators import feeds
from pricebook.plans import sync
from pricebook.plans.warehouse import new_warehouse_root
from pricebook.sources import csv_feed
from pricebook.sources.tables import read_tables

DAYTIME_RUN = config.SAMPLE_RUN.at(dt.datetime(2022, 6, 15, 12, 0, 0))


def product_feed(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN,
                 since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """Changed products and prices, plus prices starting tomorrow when run at night."""
    t = read_tables(spark, tables_dir)
    return feeds.product_feed(t["product"], t["list_price"], since, cfg.is_night, cfg.tomorrow)


def product_feed_daytime(spark: SparkSession, tables_dir: str, cfg: RunConfig = DAYTIME_RUN,
                         since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """The product feed of a run during the day: no prices starting tomorrow."""
    return product_feed(spark, tables_dir, cfg, since)


def product_action_feed(spark: SparkSession, tables_dir: str,
                        since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """Product actions stamped since the last export."""
    return feeds.product_action_feed(read_tables(spark, tables_dir)["product_action"], since)


def quote_feed(spark: SparkSession, tables_dir: str, since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """Stored customer quote prices written since the last export."""
    return feeds.quote_feed(read_tables(spark, tables_dir)["quote_price"], since)


def dummy_quote_feed(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN,
                     since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """Dummy quote prices written since the last export. The dummy table is
    first synced from the ERP tables, starting empty."""
    dummy = sync.dummy_quotes(read_tables(spark, tables_dir), cfg)
    return feeds.dummy_quote_feed(dummy, since)


def research_group_feed(spark: SparkSession, tables_dir: str,
                        since: dt.datetime = config.SAMPLE_EXPORT_SINCE) -> DataFrame:
    """Research groups and their ship-tos where either changed since the last
    export. Absent research group tables read as empty."""
    t = read_tables(spark, tables_dir)
    return feeds.research_group_feed(t["research_group"], t["ship_to_research_group"], t["ship_to"], since)


def write_csv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table written as a headed CSV feed, read back line by line."""
    product = read_tables(spark, tables_dir)["product"]
    place = f"{new_warehouse_root(spark, 'feed')}/product"
    csv_feed.write_csv_feed(product, place)
    return csv_feed.read_feed_lines(spark, csv_feed.current_feed(spark, place))
