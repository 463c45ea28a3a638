"""Loading seed lists of tracked codes into the price book."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricebook.config import RunConfig
from pricebook.plans.warehouse import Warehouse
from pricebook.sources import seeds


def seed_products(warehouse: Warehouse, path: str, cfg: RunConfig, product_type: str = "S") -> DataFrame:
    """Read a seed file of product codes and add the new ones to ``product``."""
    run = warehouse.begin("seed-products")
    codes = seeds.read_seed_codes(warehouse.spark, path)
    run.stage("product", seeds.seed_products(run.tables["product"], codes, cfg.as_of, product_type,
                                             cfg.business_unit, cfg.user))
    run.commit()
    return warehouse.tables()["product"]


def seed_ship_tos(warehouse: Warehouse, path: str, cfg: RunConfig) -> DataFrame:
    """Read a seed file of ship-to ids and add the new ones to ``ship_to``."""
    run = warehouse.begin("seed-ship-tos")
    codes = seeds.read_seed_codes(warehouse.spark, path)
    run.stage("ship_to", seeds.seed_ship_tos(run.tables["ship_to"], codes, cfg.as_of, cfg.user))
    run.commit()
    return warehouse.tables()["ship_to"]
