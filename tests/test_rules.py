"""Small hand-built cases for the sync's rules. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.config import RunConfig
from pricebook.functions import date_code, decode_date, decode_date_time, time_code
from pricebook.operators import catalog, lifecycle, quotes, relational
from pricebook.plans import sync
from pricebook.sources import  seeds
from pricebook.sources.tables import Tables

AS_OF = dt.datetime(2022, 6, 15, 20, 0, 0)
CFG = RunConfig(as_of=AS_OF)
QL = ("quote_type string, quote_number bigint, sku string, ppl string, qty_raw bigint, discount_raw bigint, "
      "fixed_price_raw bigint, effective_jd int, expiration_jd int, updated_jd int, updated_time int, country string")
PRODUCT = schemas.PRODUCT.schema
STAMP = dt.datetime(2022, 6, 1, 8, 0, 0)


def line(qt="E", qn=1, sku="", ppl="", qty=100, disc=5000, price=0, eff=121001, exp=123365, upd=122160,
         time=100000, country="CN"):
    return (qt, qn, sku.ljust(25), ppl.ljust(3), qty, disc, price, eff, exp, upd, time, country)


def world(spark, lines, products=(("A1", "S"),), branches=(("A1", "CN01", "S", "L01"),),
          addresses=((100, 0, "S"),), ship_tos=((100, "S"),), headers=(("E", 1, "A", "CN"),),
          customers=(("E", 1, 100),)):
    return Tables(spark, {
        "quote_line": spark.createDataFrame(list(lines), QL),
        "product": spark.createDataFrame([(p, t, "BID", False, "System", STAMP) for p, t in products], PRODUCT),
        "item_branch": spark.createDataFrame([(s.ljust(25), b.rjust(12), st, (ppl or "").ljust(3))
                                              for s, b, st, ppl in branches],
                                             "sku string, branch string, stocking_type string, ppl string"),
        "address_book": spark.createDataFrame([(a, p, t.ljust(3)) for a, p, t in addresses],
                                              "address bigint, parent_address bigint, address_type string"),
        "ship_to": spark.createDataFrame([(s, st, "System", STAMP) for s, st in ship_tos], schemas.SHIP_TO.schema),
        "quote_header": spark.createDataFrame(list(headers),
                                              "quote_type string, quote_number bigint, quote_status string, "
                                              "country string"),
        "quote_customer": spark.createDataFrame(list(customers),
                                                "quote_type string, quote_number bigint, address bigint"),
        "quote_price": spark.createDataFrame([], schemas.QUOTE_PRICE.schema),
    })


def winner_frame(t, cfg=CFG, watermark=None):
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg)
    return quotes.format_quotes(sync.quote_winners(t, scope, cfg, watermark))


def winners(t, cfg=CFG, watermark=None):
    return winner_frame(t, cfg, watermark).collect()


def test_liveness_one_branch_is_enough_and_null_type_does_not_count(spark):
    t = world(spark, [], products=[("LIVE", "S"), ("NULLTYPE", "S"), ("UNKNOWN", "S")],
              branches=[("LIVE", "CN01", "D", None), ("LIVE", "CN02", "S", None),
                        ("NULLTYPE", "CN01", None, None), ("LIVE", "US01", "S", None)])
    got = {r.sku: r.discontinued for r in catalog.classify_discontinued(t["product"], t["item_branch"], CFG).collect()}
    assert got == {"LIVE": False, "NULLTYPE": True, "UNKNOWN": True}


def test_blank_line_codes_never_match(spark):
    t = world(spark, [line(sku="", ppl="")], products=[("A1", "S")], branches=[("A1", "CN01", "S", None)])
    assert winners(t) == []
    membership = catalog.sku_line_map(t["product"], t["item_branch"], CFG).collect()
    assert [(r.lookup, r.sku, r.ppl) for r in membership] == [("S", "A1", None)]


def test_list_price_window_tests_update_date(spark):
    bp = spark.createDataFrame([("A1".ljust(25), 20316, 1234500, 122173, 123365, 122160),
                                ("A1".ljust(25), 20316, 999900, 122001, 123365, 122167)],
                               "sku string, price_group int, price_raw bigint, effective_jd int, "
                               "expiration_jd int, updated_jd int")
    t = world(spark, [])
    rows = catalog.extract_list_prices(bp, t["product"], CFG).collect()
    assert [(r.sku, r.list_price, r.effective_date) for r in rows] == [
        ("A1", Decimal("123.4500"), dt.datetime(2022, 6, 22))]


def test_bill_to_quote_fans_out_to_active_children(spark):
    t = world(spark, [line(qt="F", sku="A1")],
              addresses=[(100, 900, "S"), (101, 900, "S"), (102, 900, "X"), (900, 0, "C")],
              ship_tos=[(100, "S"), (101, "S"), (102, "S")],
              headers=[("F", 1, "A", "CN")], customers=[("F", 1, 900)])
    assert sorted(r.st for r in winners(t)) == [100, 101]


def test_tracked_line_reaches_untracked_live_sku(spark):
    t = world(spark, [line(ppl="L01")], products=[("L01", "P")],
              branches=[("B2", "CN01", "S", "L01")])
    got = [(r.set, r.sku, r.ppl) for r in winners(t)]
    assert got == [("P", "B2", "L01")]


def test_repeated_newest_version_cancels_and_older_wins(spark):
    t = world(spark, [line(sku="A1", eff=122001, disc=1000), line(sku="A1", eff=122001, disc=1000),
                      line(sku="A1", eff=121001, disc=2000)])
    got = winners(t)
    assert [(r.effective_date, r.discount) for r in got] == [(dt.datetime(2021, 1, 1), Decimal("0.02000"))]


def test_zero_discount_is_a_value_when_ranking(spark):
    t = world(spark, [line(sku="A1", disc=0, price=900000), line(sku="A1", disc=5000, price=0)])
    got = winners(t)
    assert [(r.discount, r.fixed_price) for r in got] == [(None, Decimal("90.0000"))]


def test_null_in_a_ranking_column_removes_the_key(spark):
    t = world(spark, [line(sku="A1", eff=122001, disc=None), line(sku="A1", eff=121001, disc=100)])
    assert winners(t) == []


def test_change_window(spark):
    wm = config.SyncWatermark(122165, 120000)
    rows = spark.createDataFrame([(122165, 115959), (122165, 120000), (122166, 0), (None, 130000)],
                                 "updated_jd int, updated_time int")
    kept = rows.where(relational.changed_since(wm, 122166)).collect()
    assert [(r.updated_jd, r.updated_time) for r in kept] == [(122165, 120000), (122166, 0)]
    today = rows.where(relational.changed_since(config.SyncWatermark(122166, 0), 122166)).collect()
    assert [(r.updated_jd, r.updated_time) for r in today] == [(122166, 0)]
    tomorrow = spark.createDataFrame([(122167, 0)], "updated_jd int, updated_time int")
    assert tomorrow.where(relational.changed_since(config.SyncWatermark(122166, 0), 122166)).count() == 0


def test_sku_quote_beats_newer_line_quote(spark):
    t = world(spark, [line(sku="A1", eff=121001, disc=1000), line(ppl="L01", eff=122001, disc=3000)],
              products=[("A1", "S"), ("L01", "P")], branches=[("A1", "CN01", "S", "L01")])
    layered = quotes.layer_quote_levels(winner_frame(t), t["quote_price"]).collect()
    assert [(r.source, r.ppl, r.discount) for r in layered] == [("K", None, Decimal("0.01000"))]


def test_date_codes(spark):
    df = spark.createDataFrame([(121001,), (120366,), (121366,), (99365,), (0,), (None,), (122000,)], "d int")
    got = [r.x for r in df.select(decode_date("d").alias("x")).collect()]
    assert got == [dt.datetime(2021, 1, 1), dt.datetime(2020, 12, 31), dt.datetime(2022, 1, 1),
                   dt.datetime(1999, 12, 31), None, None, None]


def test_times_decode_by_arithmetic(spark):
    df = spark.createDataFrame([(0,), (500,), (12345,), (240000,), (6000,), (-1,), (None,)], "t int")
    got = [r.x for r in df.select(decode_date_time(F.lit(122166), "t").alias("x")).collect()]
    assert got == [dt.datetime(2022, 6, 15, 0, 0, 0), dt.datetime(2022, 6, 15, 0, 5, 0),
                   dt.datetime(2022, 6, 15, 1, 23, 45), None, None, None, None]


def test_encode_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 15, 20, 0, 0, 123456),), (dt.datetime(1999, 12, 31, 1, 23, 45),),
                                (None,)], "ts timestamp_ntz")
    out = df.select("ts", date_code("ts").alias("d"), time_code("ts").alias("t"))
    back = out.select("ts", "d", "t", decode_date_time("d", "t").alias("back")).collect()
    assert [(r.d, r.t) for r in back] == [(122166, 200000), (99365, 12345), (None, None)]
    for r in back:
        assert r.back == (r.ts.replace(microsecond=0) if r.ts else None)


def _stored(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTE_PRICE.schema)


def test_upsert_resets_audit_even_when_unchanged_and_rejects_repeated_keys(spark):
    row = ("E", 1, "A", "A1", None, 100, 1, Decimal("0.05000"), None, dt.datetime(2021, 1, 1),
           dt.datetime(2023, 1, 1), dt.datetime(2021, 1, 1), "Analyst", STAMP)
    stored = _stored(spark, [row])
    out = relational.upsert(stored, stored.drop("updated_by", "updated_date"), schemas.QUOTE_PRICE, AS_OF).collect()
    assert [(r.updated_by, r.updated_date) for r in out] == [("System", AS_OF)]
    twice = stored.unionByName(stored).drop("updated_by", "updated_date")
    with pytest.raises(Exception, match="share one key"):
        relational.upsert(stored, twice, schemas.QUOTE_PRICE, AS_OF).collect()


def test_upsert_is_idempotent(spark):
    row = ("E", 1, "A", "A1", None, 100, 1, Decimal("0.05000"), None, None, None, None, "Analyst", STAMP)
    other = ("E", 2, "A", "A1", None, 100, 1, None, Decimal("1.0000"), None, None, None, "Analyst", STAMP)
    stored = _stored(spark, [row, other])
    src = _stored(spark, [row]).drop("updated_by", "updated_date")
    once = relational.upsert(stored, src, schemas.QUOTE_PRICE, AS_OF)
    twice = relational.upsert(once, src, schemas.QUOTE_PRICE, AS_OF)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_action_retention_is_strict_and_keeps_nulls(spark):
    schema = schemas.PRODUCT_ACTION.schema
    actions = spark.createDataFrame([("A1", "U", "System", dt.datetime(2022, 2, 28, 19, 59, 59)),
                                     ("A1", "U", "System", dt.datetime(2022, 2, 28, 20, 0, 0)),
                                     ("A1", "U", "System", None)], schema)
    kept, moved = lifecycle.archive_old_actions(actions, spark.createDataFrame([], schema),
                                                dt.datetime(2022, 5, 31, 20, 0, 0), 3)
    assert [r.updated_date for r in moved.collect()] == [dt.datetime(2022, 2, 28, 19, 59, 59)]
    assert kept.count() == 2


def test_restore_keeps_existing_product_and_clears_archive(spark):
    product = spark.createDataFrame([("A1", "S", "LAB", True, "Analyst", STAMP)], PRODUCT)
    archive = spark.createDataFrame([("A1", "S", "BID"), ("A2", "S", "BID")],
                                    schemas.PRODUCT_DISCONTINUED.schema)
    branches = spark.createDataFrame([("A1", "CN01", "S", "   ")],
                                     "sku string, branch string, stocking_type string, ppl string")
    new_product, new_archive = lifecycle.reactivate_products(product, archive, branches, CFG)
    assert [tuple(r) for r in new_product.collect()] == [("A1", "S", "LAB", True, "Analyst", STAMP)]
    assert [r.product for r in new_archive.collect()] == ["A2"]


@pytest.mark.parametrize("clock,night", [((6, 0, 0), True), ((6, 0, 1), False), ((17, 59, 59), False),
                                         ((18, 0, 0), True)])
def test_night_window(clock, night):
    assert RunConfig(as_of=dt.datetime(2022, 6, 15, *clock)).is_night is night


def test_seed_codes_stay_text(spark, scratch):
    path = f"{scratch}/seed.txt"
    with open(path, "w", newline="") as f:
        f.write("001\r\n1E3\r\n 001 \r\n\r\n1E3")
    codes = sorted(r.code for r in seeds.read_seed_codes(spark, path).collect())
    assert codes == ["001", "1E3"]
    product = spark.createDataFrame([("001", "S", "LAB", False, "Analyst", STAMP)], PRODUCT)
    out = {r.product: r.business_unit for r in seeds.seed_products(product, seeds.read_seed_codes(spark, path),
                                                                  AS_OF).collect()}
    assert out == {"001": "LAB", "1E3": "BID"}


def test_a_second_load_of_a_seed_list_changes_nothing(spark, scratch):
    path = f"{scratch}/seed.txt"
    with open(path, "w", newline="") as f:
        f.write("001\r\nB2\r\n")
    codes = seeds.read_seed_codes(spark, path)
    once = seeds.seed_products(spark.createDataFrame([], PRODUCT), codes, AS_OF)
    again = seeds.seed_products(once, codes, AS_OF + dt.timedelta(days=1))
    assert sorted(again.collect()) == sorted(once.collect()) and once.count() == 2


def test_ship_to_seed_rejects_non_integers(spark, scratch):
    path = f"{scratch}/st.txt"
    with open(path, "w", newline="") as f:
        f.write("100\r\nabc\r\n")
    ship_to = spark.createDataFrame([], schemas.SHIP_TO.schema)
    with pytest.raises(Exception, match="not an integer"):
        seeds.seed_ship_tos(ship_to, seeds.read_seed_codes(spark, path), AS_OF).collect()


def test_tied_winners_stay_and_layering_keeps_later_expiry(spark):
    t = world(spark, [line(sku="A1", exp=123001), line(sku="A1", exp=123300)])
    assert len(winners(t)) == 2
    layered = quotes.layer_quote_levels(winner_frame(t)).collect()
    assert [r.expiration_date for r in layered] == [dt.datetime(2023, 10, 27, 23, 59, 59)]
    assert quotes.tied_winners(sync.quote_winners(
        t, quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], CFG), CFG, None)).count() == 1


def test_fractional_quantities_are_quarantined_not_synced(spark):
    t = world(spark, [line(sku="A1", qty=150), line(sku="", ppl="")])
    assert winners(t) == []
    reasons = sorted(r.reason for r in quotes.validate_quote_lines(t["quote_line"]).collect())
    assert reasons == ["fractional_quantity", "no_item"]


def test_constraint_counts(spark):
    product = spark.createDataFrame([(None, "S", "BID", False, "System", STAMP),
                                     ("X" * 26, "S", "BID", False, "System", STAMP),
                                     ("A1", "S", "BID", False, "System", STAMP),
                                     ("A1", "S", "BID", False, "System", STAMP)], PRODUCT)
    out = {(r.rule): r.violations for r in relational.check_constraints({"product": product},
                                                                         [schemas.PRODUCT]).collect()}
    assert out["not_null:product"] == 1 and out["length:product"] == 1 and out["unique"] == 1
    assert out["not_null:discontinued"] == 0


def test_upsert_into_an_empty_table_still_rejects_repeated_keys(spark):
    row = ("E", 1, "A", "A1", None, 100, 1, Decimal("0.05000"), None, None, None, None, "Analyst", STAMP)
    twice = _stored(spark, [row, row]).drop("updated_by", "updated_date")
    with pytest.raises(Exception, match="share one key"):
        relational.upsert(_stored(spark, []), twice, schemas.QUOTE_PRICE, AS_OF).collect()
