"""The kept price book: atomic commits, rewritten parts, nightly cycles, replaced feeds and the ERP's database as source."""

import collections
import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.operators import quotes
from pricebook.plans import  sync
from pricebook.plans.warehouse import HeadMovedError, Run, Warehouse
from pricebook.sources import  records
from pricebook.streaming.quote_stream import run_quote_stream
from test_rules import CFG, line, world

NEXT = CFG.at(CFG.as_of + dt.timedelta(days=1))


def write_tables(t, folder, **more):
    """A folder of source and state tables for a book to begin from."""
    for name in ("product_discontinued", "list_price", "product_action"):
        more.setdefault(name, t.spark.createDataFrame([], schemas.STATE_TABLES[name].schema))
    more.setdefault("base_price", t.spark.createDataFrame([], "sku string, price_group int, price_raw bigint, effective_jd int, "
                                                              "expiration_jd int, updated_jd int"))
    for name, df in {**t, **more}.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def many_quotes(spark, upd=122160, numbers=range(1, 13), **more):
    numbers = list(numbers)
    return world(spark, [line(qn=n, sku="A1", upd=upd, **more) for n in numbers],
                 headers=[("E", n, "A", "CN") for n in range(1, 13)], customers=[("E", n, 100) for n in range(1, 13)])


def test_only_touched_parts_are_rewritten(spark, scratch):
    base = write_tables(many_quotes(spark), f"{scratch}/base")
    book = Warehouse.create(spark, f"{scratch}/book", base=base, n_parts=5)
    sync.run_steps(book, CFG, ("quote_price",), sync_watermark=CFG.start_watermark())
    first = book.head().parts["quote_price"]
    files = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/book/tables/quote_price").rglob("*.parquet")}

    # Next day one quote has a new version.
    changed = many_quotes(spark, upd=122167, numbers=[7], eff=122100)["quote_line"]
    later = Warehouse(spark, book.root, source={"quote_line": changed})
    after = sync.run_steps(later, NEXT, ("quote_price",))["quote_price"].collect()
    second = later.head().parts["quote_price"]
    assert sum(a != b for a, b in zip(first, second, strict=True)) == 1
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert {r.quote_number: r.updated_date for r in after} == {n: (NEXT if n == 7 else CFG).as_of for n in range(1, 13)}

    # A run without changes writes no part.
    quiet = Warehouse(spark, book.root, source={"quote_line": changed.limit(0)})
    sync.run_steps(quiet, NEXT, ("quote_price",))
    assert quiet.head().parts["quote_price"] == second


def test_two_runs_that_end_together_do_not_lose_one(spark, scratch):
    book = Warehouse.create(spark, f"{scratch}/book")
    one, two = Warehouse(spark, book.root).begin("one"), Warehouse(spark, book.root).begin("two")
    one.commit()
    with pytest.raises(HeadMovedError):
        two.commit()
    assert Warehouse(spark, book.root).head().kind == "one"


def test_newest_record_is_found_among_many(spark, scratch):
    log = records.Records(spark, f"{scratch}/log", "n int")
    assert log.newest() is None
    for n in range(6):
        log.add(n, (n,))
        assert records.Records(spark, log.path, log.schema).newest() == (n, (n,))
    with pytest.raises(records.NumberTakenError):
        log.add(3, (9,))


def test_stream_repeats_a_batch_when_another_run_came_first(spark, scratch, monkeypatch):
    base = write_tables(many_quotes(spark), f"{scratch}/base")
    book = Warehouse.create(spark, f"{scratch}/book", base=base)
    commit, others = Run.commit, []

    def late(run, **kw):
        if run.kind.startswith("stream") and not others:
            others.append(commit(Warehouse(spark, book.root).begin("nightly")))
        return commit(run, **kw)

    monkeypatch.setattr(Run, "commit", late)
    found = run_quote_stream(spark, f"{base}/quote_line.parquet", book, f"{scratch}/checkpoint", CFG, config.SyncWatermark(122001, 0))
    assert found.count() == 12
    assert [c.kind for c in others] == ["nightly"] and book.head().seq == 2


def test_a_popular_line_fans_out_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(quotes, "CHUNK_SKUS", 10)
    membership = spark.range(200).select(F.lit("P").alias("lookup"), F.concat(F.lit("SKU"), "id").alias("sku"), F.lit("L01").alias("ppl"))
    rows = spark.range(3).select(F.lit("L01").alias("code"), F.col("id").alias("quote_number"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = quotes.fan_out(rows, membership).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({(r.quote_number, r.sku) for r in found}) == len(found) == 600
    assert len({r.task for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_line_quotes_are_kept_once_for_all_skus(spark, scratch):
    skus = [f"A{n}" for n in range(40)]
    t = world(spark, [line(ppl="L01"), line(sku="A7", disc=100)], products=[(s, "S") for s in skus],
              branches=[(s, "CN01", "S", "L01") for s in skus])
    book = Warehouse.create(spark, f"{scratch}/book", base=write_tables(t, f"{scratch}/base"))
    sync.run_steps(book, CFG, ("quote_price",))
    tables, paths = book.tables(), book.head().tables
    assert {r.sku: r.ppl for r in tables["quote_price"].collect()} == {s: None if s == "A7" else "L01" for s in skus}
    for name, rows in (("quote_price_winners", 41), ("quote_price_layered", 40)):
        assert tables[name].count() == rows
        assert spark.read.parquet(f"{paths[name]}/lines").count() == 1
