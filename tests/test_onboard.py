"""Onboarding new SKUs and ship-tos into a kept price book. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from pricebook import schemas
from pricebook.plans import onboard, sync
from pricebook.plans.warehouse import Warehouse
from test_book import write_tables
from test_rules import CFG, STAMP, line, world

LATER = CFG.at(CFG.as_of + dt.timedelta(days=1))


@pytest.fixture
def book(spark, scratch):
    """A book that tracks SKU A1 and ship-to 100, whose quote is stored; the source also knows A2, DEAD and ship-to 200."""
    both = [(t, n, st) for t, n in (("E", 1), ("P", 2)) for st in (100, 200, CFG.dummy_ship_to)]
    t = world(spark, [line(sku="A1"), line(sku="A2", upd=121001), line(qt="P", qn=2, ppl="L02", upd=121001), line(sku="DEAD")],
              branches=[("A1", "CN01", "S", "L01"), ("A2", "CN01", "S", "L02"), ("DEAD", "CN01", "D", "L02")],
              addresses=[(100, 0, "S"), (200, 0, "S"), (300, 0, "X"), (CFG.dummy_ship_to, 0, "S")], headers=[("E", 1, "A", "CN"), ("P", 2, "A", "CN")], customers=both)
    # The stored discount differs from the source's, so an overwritten row would show.
    stored = [("E", 1, "A", "A1", None, 100, 1, Decimal("0.5"), None, STAMP, None, STAMP, "System", STAMP)]
    t = t.replace(quote_price=spark.createDataFrame(stored, schemas.QUOTE_PRICE.schema))
    prices = spark.createDataFrame([(s, CFG.price_group, 12300, 122001, 123365, 122001) for s in ("A1", "A2")],
                                   "sku string, price_group int, price_raw bigint, effective_jd int, expiration_jd int, updated_jd int")
    return Warehouse.create(spark, f"{scratch}/book", base=write_tables(t, f"{scratch}/base", base_price=prices),
                            sync_watermark=CFG.start_watermark())


def seed(folder, name, *codes):
    path = f"{folder}/{name}.txt"
    with open(path, "w", newline="") as f:
        f.write("".join(f"{c}\r\n" for c in codes))
    return path


def keys(rows):
    return {(r.quote_number, r.sku, r.st) for r in rows}


def test_codes_switched_back_on_are_new_and_a_stopped_run_changes_nothing(spark, book, monkeypatch):
    run = book.begin("switch")
    run.stage("ship_to", spark.createDataFrame([(100, "S", "System", STAMP), (200, "X", "System", STAMP)], schemas.SHIP_TO.schema))
    head = run.commit()
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(sync, "write_winners", lambda *a: 1 / 0)
        onboard.onboard_codes(book, LATER)
    assert book.head() == head
    # The address book lists 200 as a ship-to, so the refresh makes it active.
    assert keys(onboard.onboard_codes(book, LATER).collect()) == {(1, "A1", 100), (1, "A1", 200)}
