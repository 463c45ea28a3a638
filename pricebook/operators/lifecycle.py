"""Product and ship-to lifecycle: flag changes, status refresh, audit stamps,
archiving and restoring products, and archiving old product actions.

Each operator takes the current tables and returns the next ones. Moves
between two tables return both, computed from one snapshot, so a caller
writes them together and no row is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.operators import catalog, relational


def update_discontinued_flags(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``discontinued`` on every product row whose code has a change, of
    any type. The audit columns stay, so the change leaves no stamp.
    ``changes`` holds one ``(sku, discontinued)`` row per code."""
    c = changes.select(F.col("sku").alias("_sku"), F.col("discontinued").alias("_flag"))
    return (product.join(c, product["product"] == c["_sku"], "left")
            .withColumn("discontinued", F.coalesce("_flag", "discontinued"))
            .select(*schemas.PRODUCT.columns))


def touch_products(product: DataFrame, codes: DataFrame, as_of: dt.datetime,
                   user: str = config.SYSTEM_USER, column: str = "sku") -> DataFrame:
    """Stamp the audit columns of every product row whose code is listed, so
    the product feed exports it. Other columns stay."""
    listed = codes.select(F.col(column).alias("_code")).distinct().withColumn("_hit", F.lit(True))
    joined = product.join(listed, product["product"] == listed["_code"], "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "product", "product_type", "business_unit", "discontinued",
        F.when(hit, F.lit(user)).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("updated_date")).alias("updated_date"),
    )


def update_ship_to_status(ship_to: DataFrame, statuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Take each known ship-to's status from ``statuses`` and stamp
    ``updated_date``, even when the status did not change; ``updated_by``
    stays. Ship-tos without a status keep all their values."""
    s = statuses.select(F.col("st").alias("_st"), F.col("status").alias("_status"))
    joined = ship_to.join(s, ship_to["st"] == s["_st"], "left")
    hit = F.col("_st").isNotNull()
    return joined.select(
        "st",
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
        "updated_by",
        F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("updated_date")).alias("updated_date"),
    )


def flagged_skus(product: DataFrame) -> DataFrame:
    """Product rows of type ``S`` flagged discontinued."""
    return product.where((F.col("product_type") == "S") & F.col("discontinued"))


def archive_discontinued(product: DataFrame, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move flagged SKUs to the archive of discontinued products.

    Each flagged row joins the archive unless its key is already there; then
    every product row with a flagged code goes, whatever its type. Returns
    ``(product, archive)``.
    """
    flagged = flagged_skus(product)
    new_archive = relational.insert_if_absent(
        archive, flagged.select(*schemas.PRODUCT_DISCONTINUED.columns), schemas.PRODUCT_DISCONTINUED.key)
    new_product = relational.delete_by_keys(product, flagged.select("product"), "product")
    return new_product, new_archive


def reactivate_products(product: DataFrame, archive: DataFrame, item_branch: DataFrame,
                        cfg: config.RunConfig) -> tuple[DataFrame, DataFrame]:
    """Move archived products that the ERP stocks live again back to the
    product table, unflagged and stamped. An existing product row wins, and
    the archive row is removed either way. Returns ``(product, archive)``."""
    codes = archive.select(F.col("product").alias("code")).distinct()
    restored = catalog.live_codes(codes, item_branch, cfg)
    rows = archive.join(restored, archive["product"] == restored["code"], "left_semi").select(
        "product", "product_type", "business_unit",
        F.lit(False).alias("discontinued"), F.lit(cfg.user).alias("updated_by"),
        F.lit(cfg.as_of).cast("timestamp_ntz").alias("updated_date"))
    new_product = relational.insert_if_absent(product, rows, schemas.PRODUCT.key)
    new_archive = relational.delete_by_keys(archive, restored, "product", "code")
    return new_product, new_archive


def archive_old_actions(actions: DataFrame, backup: DataFrame, as_of: dt.datetime,
                        months: int = config.ACTION_RETENTION_MONTHS) -> tuple[DataFrame, DataFrame]:
    """Move actions stamped strictly before ``as_of`` minus ``months``
    calendar months (time of day kept) to the backup, repeats kept. Null
    stamps stay. Returns ``(actions, backup)``."""
    cutoff = relational.retention_cutoff(as_of, months)
    old = F.col("updated_date") < cutoff
    moved = actions.where(old)
    kept = actions.where(F.col("updated_date").isNull() | ~old)
    return kept, backup.unionByName(moved.select(*backup.columns))
