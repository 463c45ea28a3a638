"""Price rules and checks of the book, on small hand-built rows. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

import pricebook.jobs
from pricebook import config, schemas
from pricebook.config import from_date_code
from pricebook.operators import prices
from pathlib import Path
from test_rules import AS_OF, CFG, STAMP

VERSIONS = [
    # (price_raw, effective, expiration, updated): an old version holds again after newer ones.
    (100, 122001, 122060, 122001), (200, 122010, 122020, 122001), (200, 122015, 122025, 122001), (300, 122030, 122031, 122002),
    # One start: the later update wins, then the lower price. A gap follows, and then a price that two versions supply.
    (500, 122040, 122045, 122003), (450, 122040, 122042, 122004), (440, 122040, 122042, 122004), (700, 122070, 122075, 122001),
    (700, 122076, 122080, 122001), (700, 122076, 122080, 122001),
    # Updated after today, without a valid date, or ended before it began.
    (1, 122001, 122100, 122167), (2, 0, 122100, 122001), (3, 122050, 122049, 122001), (800, 121366, 122001, 122001)]


def test_list_price_timeline_day_by_day(spark):
    rows = [(sku, 20316, *v) for sku in ("A1 ", " ") for v in VERSIONS] + [("A1", 1, 9, 122001, 122100, 122001)]
    base = spark.createDataFrame(rows, "sku string, price_group int, price_raw bigint, effective_jd int, expiration_jd int, updated_jd int")
    found = sorted(map(tuple, prices.list_price_timeline(base, CFG).collect()), key=lambda r: r[2])
    held = {}
    for sku, price, first, last in found:
        assert sku == "A1" and first <= last
        for n in range((last - first).days + 1):
            assert held.setdefault(first + dt.timedelta(days=n), price) is price
    for n in range(-5, 120):
        day = dt.date(2022, 1, 1) + dt.timedelta(days=n)
        covering = [(from_date_code(a), u, -p) for p, a, b, u in VERSIONS
                    if a and u <= 122166 and from_date_code(a) <= day <= from_date_code(b)]
        assert held.get(day) == (Decimal(-max(covering)[2]) / 10000 if covering else None), day
    assert all(a[3] + dt.timedelta(days=1) < b[2] or a[1] != b[1] for a, b in zip(found, found[1:]))


def quote(number, moq=1, discount=None, fixed=None, qt="E", status="A", eff=dt.datetime(2022, 1, 1), exp=None, sku="A1", st=100):
    amounts = [None if x is None else Decimal(x) for x in (discount, fixed)]
    return (qt, number, status, sku, None, st, moq, *amounts, eff, exp, dt.datetime(2022, 3, 1), "System", STAMP)


def price(value, eff=dt.datetime(2022, 1, 1), exp=None, e1=None, sku="A1"):
    return (sku, Decimal(value), eff, exp, e1, "System", STAMP)


def test_customer_price_list_ties_rounding_and_gaps(spark):
    quotes = [quote(2, discount="0.5"), quote(1, discount="0.5"), quote(3, fixed="9"), quote(4, fixed="0.1", status="I"),
              quote(5, fixed="0.1", eff=None), quote(6, fixed="0.1", exp=dt.datetime(2022, 6, 15, 19, 59, 59)), quote(7, moq=5),
              quote(8, moq=9, discount="0.1", sku="B2"), quote(9, moq=7, fixed="3", exp=AS_OF, eff=AS_OF), quote(1, moq=7, fixed="3", qt="F")]
    listed = [price("0.0001"), price("0.0003", e1=dt.datetime(2022, 1, 2)), price("0.0005", e1=dt.datetime(2022, 1, 2)),
              price("7", eff=dt.datetime(2022, 7, 1)), price("8", eff=None)]
    found = prices.customer_price_list(spark.createDataFrame(quotes, schemas.QUOTE_PRICE.schema),
                                       spark.createDataFrame(listed, schemas.LIST_PRICE.schema), AS_OF).collect()
    # Half of 0.0003 is rounded away from zero.
    assert sorted(map(tuple, found)) == [(100, "A1", 1, Decimal("0.0002"), Decimal("0.0003"), "E", 1),
                                         (100, "A1", 7, Decimal("3.0000"), Decimal("0.0003"), "E", 9)]


def test_order_lines_take_the_break_that_their_quantity_reaches(spark):
    quotes = [quote(1, moq=1, fixed="9"), quote(2, moq=10, fixed="7"), quote(3, moq=20, fixed="8"), quote(4, moq=30, fixed="1", exp=STAMP)]
    march, july = dt.datetime(2022, 3, 1), dt.datetime(2022, 7, 1)
    orders = [(100, "A1", july, 9), (100, "A1", july, 25), (100, "A1", july, 99), (100, "A1", march, 99), (101, "A1", july, 1),
              (101, "B2", july, 1), (101, "B2", july, 1)]
    found = prices.price_order_lines(spark.createDataFrame(orders, "st long, sku string, ordered_at timestamp_ntz, quantity long"),
                                     spark.createDataFrame(quotes, schemas.QUOTE_PRICE.schema),
                                     spark.createDataFrame([price("5")], schemas.LIST_PRICE.schema)).collect()
    assert {tuple(r)[:4]: (r.unit_price, r.quote_number) for r in found} == {
        orders[0]: (9, 1), orders[1]: (7, 2), orders[2]: (7, 2), orders[3]: (1, 4), orders[4]: (5, None), orders[5]: (None, None)}
    assert len(found) == 6
