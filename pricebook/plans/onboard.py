"""Onboarding: track new SKUs and ship-tos, and load their prices and quotes at once.

An incremental sync reads only the quote lines changed since its watermark. A code
that joins the tracked scope later would therefore lack its quotes until the ERP
next changes them. This run loads them in full, for the new codes alone: quotes
of new ship-tos for all SKUs, and quotes of new SKUs for all other ship-tos. Its cost
grows with the new codes' quotes, not with the stored ones.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook import schemas
from pricebook.config import RunConfig
from pricebook.operators import catalog, quotes
from pricebook.operators.line_quotes import QuoteRows
from pricebook.plans import sync
from pricebook.plans.warehouse import Warehouse
from pricebook.sources import seeds


def onboard_codes(warehouse: Warehouse, cfg: RunConfig, sku_seed: str | None = None,
                  ship_to_seed: str | None = None) -> DataFrame:
    """Add the codes of the seed files, refresh every code's status, and load what newly active codes lack.

    A code is new when it is active now and was not before: seeded, restored from
    the archive or switched back on. Rows of ``quote_price`` without a new code
    stay as they are, and so does the sync watermark. All tables are committed
    together. Returns ``quote_price``.
    """
    run = warehouse.begin("onboard")
    before = run.tables
    if sku_seed:
        codes = seeds.read_seed_codes(warehouse.spark, sku_seed)
        run.stage("product", seeds.seed_products(before["product"], codes, cfg.as_of, business_unit=cfg.business_unit,
                                                 user=cfg.user))
    if ship_to_seed:
        codes = seeds.read_seed_codes(warehouse.spark, ship_to_seed)
        run.stage("ship_to", seeds.seed_ship_tos(before["ship_to"], codes, cfg.as_of, cfg.user))
    sync.sync_run(run, cfg, ("product", "ship_to"))

    t = run.tables
    skus = run.stage("onboarded_skus", _newly(catalog.active_codes(t["product"], "S"), catalog.active_codes(before["product"], "S")))
    ship_tos = run.stage("onboarded_ship_tos", _newly(catalog.active_ship_tos(t["ship_to"]), catalog.active_ship_tos(before["ship_to"])))

    new_products = t["product"].join(skus.withColumnRenamed("code", "product"), "product", "left_semi")
    run.stage("list_price", sync.list_prices(t.replace(product=new_products), cfg))

    membership = run.stage("sku_line_map", catalog.sku_line_map(t["product"], t["item_branch"], cfg))
    everyone = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg, membership)
    own = membership.join(skus.withColumnRenamed("code", "sku"), "sku", "left_semi")
    lines = own.where(F.col("ppl").isNotNull()).select(F.col("ppl").alias("code"))
    of_new_skus = {"skus": skus, "lines": lines, "membership": own}

    def winners(name: str, scope: quotes.Scope) -> QuoteRows:
        candidates = run.stage(f"{name}_candidates", sync.quote_candidates(t, scope, cfg, None))
        return sync.winning_quotes(t, scope, cfg, None, candidates)

    # No ship-to lies in both scopes, so no quote competes twice.
    others = everyone.ship_tos.join(ship_tos, "st", "left_anti")
    customer = winners("new_ship_to", dataclasses.replace(everyone, ship_tos=ship_tos)).union(
        winners("new_sku", dataclasses.replace(everyone, ship_tos=others, **of_new_skus)))
    placeholder = quotes.dummy_scope(t["product"], t["item_branch"], cfg, membership)
    dummy = winners("new_sku_dummy", dataclasses.replace(placeholder, **of_new_skus))
    for spec, found in ((schemas.QUOTE_PRICE, customer), (schemas.DUMMY_QUOTE_PRICE, dummy)):
        sync.write_winners(run, found, spec, cfg)
    run.commit()
    return warehouse.tables()["quote_price"]


def _newly(now: DataFrame, before: DataFrame) -> DataFrame:
    """Codes that are active now and were not before, each once."""
    return now.distinct().join(before, now.columns, "left_anti")
