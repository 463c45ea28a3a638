"""What a product costs: the list price of each day, and the price each ship-to pays.

A row of the stored price tables is in force at a moment from its effective date to
its expiry, both included; without an expiry it stays in force, without an
effective date it never is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.config import RunConfig
from pricebook.functions import code, decode_date, scaled_decimal
from pricebook.functions.amounts import PRICE_SCALE, PRICE_TYPE


def list_price_timeline(base_price: DataFrame, cfg: RunConfig) -> DataFrame:
    """``(sku, list_price, first_day, last_day)``: the one list price that holds on each day, as periods.

    Of the versions that cover a day the one that started last holds, then the one
    updated last, then the cheapest. So an older version holds again once a newer
    one has ended. Days of one price form one period, also where several versions
    supply it; days without a version lie in none. Versions updated after today
    don't count, nor do those whose dates are invalid or in the wrong order.

    Of versions with the same days only the best is kept before a SKU's versions
    come together, so their number is bounded by the calendar, not by the rows.
    """
    rows = base_price.where((F.col("price_group") == cfg.price_group) & (F.col("updated_jd") <= cfg.today_jd)).select(
        code("sku").alias("sku"), decode_date("effective_jd").cast("date").alias("first"),
        decode_date("expiration_jd").cast("date").alias("last"), "updated_jd", (-F.col("price_raw")).alias("cheap"))
    versions = (rows.where(F.col("sku").isNotNull() & (F.col("first") <= F.col("last")))
                .groupBy("sku", "first", "last").agg(F.max(F.struct("updated_jd", "cheap")).alias("best"))
                .groupBy("sku").agg(F.collect_list(F.struct("first", "last", "best")).alias("versions")))
    own = F.col("versions")

    def holder(day: Column) -> Column:
        covering = F.filter(own, lambda v: (v["first"] <= day) & (v["last"] >= day))
        return F.array_max(F.transform(covering, lambda v: F.struct(v["first"], v["best"])))

    # The price can only change on a day on which a version starts, or after one on which one ends.
    days = F.array_distinct(F.concat(F.transform(own, lambda v: v["first"]), F.transform(own, lambda v: F.date_add(v["last"], 1))))
    held = versions.select("sku", F.explode(F.transform(days, lambda day: F.struct(
        day.alias("first_day"), (-holder(day)["best"]["cheap"]).alias("price_raw")))).alias("x")).select("sku", "x.*")
    in_order = Window.partitionBy("sku").orderBy("first_day")
    changes = (held.withColumn("before", F.lag("price_raw").over(in_order))
               .where(~F.col("price_raw").eqNullSafe(F.col("before"))))
    return (changes.withColumn("last_day", F.date_sub(F.lead("first_day").over(in_order), 1))
            .where(F.col("price_raw").isNotNull())
            .select("sku", scaled_decimal("price_raw", PRICE_SCALE).alias("list_price"), "first_day", "last_day"))


def in_force(at: Column) -> Column:
    """Whether a stored price row is in force at a moment."""
    return (F.col("effective_date") <= at) & (F.col("expiration_date").isNull() | (F.col("expiration_date") >= at))


def _best_list_price() -> Column:
    """Of several rows in force the price that started last, then was updated last, then is lowest."""
    best = F.max(F.struct("effective_date", "e1_updated_date", (-F.col("list_price")).alias("cheap")))
    return (-best["cheap"]).cast(PRICE_TYPE).alias("list_price")


def _unit_price(list_price: Column) -> Column:
    """A quote's price per unit: the fixed one, else the discounted list price; null when it has neither."""
    # These digits leave room for an exact product.
    factor = (F.lit(1) - F.col("discount")).cast("decimal(18,5)")
    return F.coalesce(F.col("fixed_price"), F.round(list_price * factor, 4).cast(PRICE_TYPE))


def _cheapest(list_price: Column) -> Column:
    """Of a group's quotes the one of lowest unit price, then type, then number."""
    unit = _unit_price(list_price)
    return F.min(F.when(unit.isNotNull(), F.struct(unit.alias("unit_price"), "quote_type", "quote_number"))).alias("best")


def customer_price_list(quote_price: DataFrame, list_price: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each ship-to pays at ``as_of`` for each SKU and quantity break, by its cheapest active quote.

    A quote without an amount, or without the list price that its discount needs, counts for nothing.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    listed = list_price.where(in_force(at)).groupBy("sku").agg(_best_list_price())
    quotes = quote_price.where(in_force(at) & (F.col("quote_status") == "A"))
    return (quotes.join(listed, "sku", "left").groupBy("st", "sku", "min_order_quantity", "list_price")
            .agg(_cheapest(F.col("list_price"))).where(F.col("best").isNotNull())
            .select("st", "sku", "min_order_quantity", "best.unit_price", "list_price", "best.quote_type", "best.quote_number"))


def price_order_lines(order_lines: DataFrame, quote_price: DataFrame, list_price: DataFrame) -> DataFrame:
    """The unit price of each distinct order line ``(st, sku, ordered_at, quantity)`` at the moment of its order.

    The cheapest active quote whose quantity break the order reaches applies, else
    the list price. A line that nothing prices has none.
    """
    lines = order_lines.select("st", "sku", "ordered_at", "quantity").distinct()
    at = F.col("ordered_at")
    listed = (lines.select("sku", "ordered_at").distinct().join(list_price, "sku").where(in_force(at))
              .groupBy("sku", "ordered_at").agg(_best_list_price()))
    quotes = quote_price.where(F.col("quote_status") == "A").select(
        F.col("st").alias("_st"), F.col("sku").alias("_sku"), "quote_type", "quote_number", "min_order_quantity",
        "discount", "fixed_price", "effective_date", "expiration_date")
    applies = ((F.col("st") == F.col("_st")) & (F.col("sku") == F.col("_sku")) & in_force(at)
               & (F.col("min_order_quantity") <= F.col("quantity")))
    return (lines.join(listed, ["sku", "ordered_at"], "left").join(quotes, applies, "left")
            .groupBy("st", "sku", "ordered_at", "quantity", "list_price").agg(_cheapest(F.col("list_price")))
            .select("st", "sku", "ordered_at", "quantity", F.coalesce("best.unit_price", "list_price").alias("unit_price"),
                    "list_price", "best.quote_type", "best.quote_number"))
