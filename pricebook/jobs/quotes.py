"""Jobs that follow customer quotes from ERP lines to price rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricebook import config, schemas
from pricebook.config import RunConfig
from pricebook.operators import catalog, lifecycle, quotes, relational
from pricebook.operators.line_quotes import QuoteRows
from pricebook.plans.warehouse import new_warehouse_root
from pricebook.sources import erp, jdbc
from pricebook.sources.tables import Tables, conform, read_tables

# Connections that read a database table back at most.
READ_RANGES = 8


def _scope(t: Tables, cfg: RunConfig) -> quotes.Scope:
    return quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg)


def _full(t: Tables, cfg: RunConfig, scope: quotes.Scope | None = None, dealt: bool = False) -> DataFrame:
    return quotes.extract_quotes(t["quote_line"], t["quote_header"], t["quote_customer"], t["address_book"],
                                 scope or _scope(t, cfg), cfg, dealt=dealt)


def _winners(t: Tables, cfg: RunConfig) -> QuoteRows:
    scope = _scope(t, cfg)
    return quotes.winning_quotes(_full(t, cfg, scope, dealt=True), scope.membership)


def resolve_quote_ship_tos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active ship-tos each quote customer row applies to."""
    t = read_tables(spark, tables_dir)
    return quotes.resolve_quote_ship_tos(t["quote_customer"], t["address_book"],
                                         catalog.active_ship_tos(t["ship_to"]))


def extract_quotes_full(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Raw SKU- and line-level quote candidates of the tracked scope."""
    return _full(read_tables(spark, tables_dir), cfg)


def extract_quotes_changed(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN,
                           watermark: config.SyncWatermark = config.SAMPLE_SYNC_WATERMARK) -> DataFrame:
    """Quote candidates of lines changed since the sync watermark, with no
    status or expiry filter."""
    t = read_tables(spark, tables_dir)
    return quotes.extract_quotes(t["quote_line"], t["quote_header"], t["quote_customer"], t["address_book"],
                                 _scope(t, cfg), cfg, relational.changed_since(watermark, cfg.today_jd))


def union_quote_types(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Candidates of all quote types as one bag, extracted together so that the lines are read once."""
    return _full(read_tables(spark, tables_dir), cfg)


def expand_line_quotes(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Line-level candidates fanned out to member SKUs, in both passes."""
    t = read_tables(spark, tables_dir)
    scope = _scope(t, cfg)
    return quotes.expand_line_quotes(_full(t, cfg, scope), scope.membership)


def _once_only(t: Tables, cfg: RunConfig) -> DataFrame:
    """Once-only SKU-level candidates, still as they are dealt."""
    rows = quotes.sku_candidates(_full(t, cfg, dealt=True)).drop("set")
    return relational.drop_all_duplicates(rows, (*quotes.RANKED_COLUMNS, *quotes.dealt_by(rows)))


def drop_all_duplicates(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """SKU-level candidates that occur exactly once; repeated rows lose every copy."""
    return _once_only(read_tables(spark, tables_dir), cfg).select(*quotes.RANKED_COLUMNS)


def keep_group_extreme(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Of the once-only SKU candidates, those with their quote key's latest
    effective date; ties stay."""
    rows = _once_only(read_tables(spark, tables_dir), cfg)
    best = relational.keep_group_extreme(rows, (*quotes.RAW_KEY, *quotes.dealt_by(rows)), "effective_jd", largest=True)
    return best.select(*quotes.RANKED_COLUMNS)


def pick_winning_quotes(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Winning versions per candidate set and quote key, ties kept."""
    return _winners(read_tables(spark, tables_dir), cfg).rows()


def quarantine_tied_winners(spark: SparkSession, tables_dir: str,
                            cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Quote keys left with several winners, written as a side table."""
    tied = _winners(read_tables(spark, tables_dir), cfg).map(quotes.tied_winners).rows()
    path = f"{new_warehouse_root(spark, 'tied-winners')}/quote_tied_winners"
    tied.write.parquet(path)
    return spark.read.parquet(path)


def format_quotes(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Winners as price rows: rescaled amounts, decoded dates."""
    return _winners(read_tables(spark, tables_dir), cfg).map(quotes.format_quotes).rows()


def sku_quote_winners(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Which SKU-level quote applies to each active ship-to, per quote and
    quantity break: duplicates cancelled, ranked and decoded, ties kept."""
    t = read_tables(spark, tables_dir)
    sets = quotes.sku_candidates(_full(t, cfg, dealt=True))
    return quotes.format_quotes(quotes.pick_winning_quotes(sets)).select(*quotes.PRICE_COLUMNS)


def layer_quote_levels(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """One price row per quote key: SKU quote, else SKU-pass line quote, else
    line-pass line quote, else the stored row."""
    t = read_tables(spark, tables_dir)
    # Written once, as the layered rows are read several times.
    layered = quotes.layer_winners(_winners(t, cfg)).written(new_warehouse_root(spark, "layered"))
    return quotes.layer_over_stored(layered, t["quote_price"])


def upsert(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """SKU-level winners, one per key, upserted into the stored quotes."""
    t = read_tables(spark, tables_dir)
    sets = quotes.sku_candidates(_full(t, cfg, dealt=True))
    layered = quotes.layer_quote_levels(quotes.format_quotes(quotes.pick_winning_quotes(sets))).drop("source")
    return relational.upsert(t["quote_price"], layered, schemas.QUOTE_PRICE, cfg.as_of, cfg.user)


def jdbc_url(spark: SparkSession) -> str:
    """The database of the JDBC jobs: the session setting
    ``pricebook.jdbc.url``, else, in a local session only, a fresh in-process
    embedded Derby database that needs no server."""
    url = spark.conf.get("pricebook.jdbc.url", None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("pricebook.jdbc.url must name the database of the price tables")
    return f"{jdbc.IN_PROCESS}pricebook_{uuid.uuid4().hex[:12]};create=true"


def write_jdbc_upsert(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN,
                      url: str | None = None, table: str = "QUOTE_PRICE") -> DataFrame:
    """The quotes that a database table holds, with the SKU-level winners
    bulk-loaded through a staging table and merged in by quote key; returns
    the merged table as read back from the database."""
    url = url or jdbc_url(spark)
    t = read_tables(spark, tables_dir)
    if url.startswith(jdbc.IN_PROCESS):
        # A new database that only this process sees; the rows of any other one stay as they are.
        jdbc.write_jdbc_table(t["quote_price"], url, table, schemas.QUOTE_PRICE)
    sets = quotes.sku_candidates(_full(t, cfg, dealt=True))
    layered = quotes.layer_quote_levels(quotes.format_quotes(quotes.pick_winning_quotes(sets))).drop("source")
    written = relational.prepare_upsert(layered, schemas.QUOTE_PRICE, cfg.as_of, cfg.user)
    jdbc.write_jdbc_upsert(written, url, table, schemas.QUOTE_PRICE)
    parts = erp.ranges(spark, url, table, '"quote_number"', READ_RANGES)
    return conform(spark.read.jdbc(url, table, predicates=parts), schemas.QUOTE_PRICE)


def validate_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines that cannot become price rows, with the rule they break,
    written as a quarantine table."""
    bad = quotes.validate_quote_lines(read_tables(spark, tables_dir)["quote_line"])
    path = f"{new_warehouse_root(spark, 'quarantine')}/quote_line_quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path)


def delete_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quote prices of SKUs not flagged discontinued."""
    t = read_tables(spark, tables_dir)
    return relational.delete_by_keys(t["quote_price"], lifecycle.flagged_skus(t["product"]), "sku", "product")


def expire_rows(spark: SparkSession, tables_dir: str, cfg: RunConfig = config.SAMPLE_RUN) -> DataFrame:
    """Stored quote prices not yet expired at the run time."""
    qp = read_tables(spark, tables_dir)["quote_price"]
    return relational.expire_rows(qp, "expiration_date",
                                  relational.retention_cutoff(cfg.as_of, cfg.price_retention_months))
