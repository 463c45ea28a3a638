"""Whole runs over the sample tables: failure and repeat, a changed source,
stream restarts, properties of the ranking, and the shape of the plans."""

import collections
import contextlib
import datetime as dt
import io
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import pricebook.jobs
from pricebook import config, schemas
from pricebook.jobs import quotes as quote_jobs
from pricebook.operators import quotes, relational
from pricebook.plans import sync
from pricebook.plans.warehouse import Warehouse, new_warehouse_root
from pricebook.sources.tables import read_tables
from pricebook.streaming.quote_stream import apply_batch, run_quote_stream

from helpers import bag

CFG = config.SAMPLE_RUN
TABLES = ("item_branch", "base_price", "address_book", "quote_header", "quote_customer", "quote_line",
          "product", "product_discontinued", "ship_to", "list_price", "quote_price", "dummy_quote_price",
          "product_action", "product_action_backup")


def _copy_tables(spark, src, dst):
    for name in TABLES:
        if os.path.exists(f"{src}/{name}.parquet"):
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")


def test_failed_run_changes_nothing_and_its_repeat_matches_a_clean_run(spark, small_tables):
    wh = Warehouse.create(spark, new_warehouse_root(spark, "failed-run"), base=small_tables)
    before = wh.head()
    abandoned = sync.sync_run(wh.begin("sync"), CFG)  # stages every table, then stops before its commit
    assert abandoned.paths and wh.head() == before
    assert bag(wh.tables()["quote_price"].collect()) == bag(read_tables(spark, small_tables)["quote_price"].collect())

    repeated = sync.run_sync(wh, CFG)["quote_price"].collect()
    clean = Warehouse.create(spark, new_warehouse_root(spark, "clean-run"), base=small_tables)
    assert bag(repeated) == bag(sync.run_sync(clean, CFG)["quote_price"].collect())
    assert wh.head().sync_watermark == CFG.start_watermark()


def test_incremental_sync_takes_a_new_version_from_a_changed_source(spark, small_tables, scratch):
    base = f"{scratch}/erp"
    _copy_tables(spark, small_tables, base)
    wh = Warehouse.create(spark, new_warehouse_root(spark, "changed-source"), base=base)
    first = sync.run_sync(wh, CFG)["quote_price"]
    written_now = F.col("updated_date") == F.lit(CFG.as_of).cast("timestamp_ntz")
    target = first.where(F.col("ppl").isNull() & written_now).orderBy(*schemas.QUOTE_KEY).first()
    assert target is not None

    # A made-up new version of one winning line, stamped after the first run.
    lines = spark.read.parquet(f"{small_tables}/quote_line.parquet")
    original = lines.where((F.trim("quote_type") == target.quote_type)
                           & (F.col("quote_number") == target.quote_number)
                           & (F.trim("sku") == target.sku)
                           & (F.col("qty_raw") == target.min_order_quantity * 100)).limit(1)
    newer = (original.withColumn("discount_raw", F.lit(12345).cast(lines.schema["discount_raw"].dataType))
             .withColumn("fixed_price_raw", F.lit(0).cast(lines.schema["fixed_price_raw"].dataType))
             .withColumn("effective_jd", F.lit(200001).cast(lines.schema["effective_jd"].dataType))
             .withColumn("expiration_jd", F.lit(200365).cast(lines.schema["expiration_jd"].dataType))
             .withColumn("updated_jd", F.lit(122166).cast(lines.schema["updated_jd"].dataType))
             .withColumn("updated_time", F.lit(210000).cast(lines.schema["updated_time"].dataType)))
    assert newer.count() == 1
    lines.unionByName(newer).write.mode("overwrite").parquet(f"{base}/quote_line.parquet")

    next_day = CFG.at(dt.datetime(2022, 6, 16, 20, 0, 0))
    after = sync.run_sync(wh, next_day)["quote_price"]
    row = after.where(" AND ".join(f"{k} = '{getattr(target, k)}'" if isinstance(getattr(target, k), str)
                                   else f"{k} = {getattr(target, k)}" for k in schemas.QUOTE_KEY)).collect()
    assert [(r.discount, r.effective_date, r.updated_date) for r in row] == [
        (Decimal("0.12345"), dt.datetime(2100, 1, 1), next_day.as_of)]
    assert wh.head().sync_watermark == next_day.start_watermark()


def _lines_by_feed(df):
    out = collections.defaultdict(collections.Counter)
    for r in df.collect():
        out[r.feed][r.line] += 1
    return out


def test_stream_resumes_after_its_last_batch_and_ignores_a_replay(spark, small_tables, scratch):
    source = f"{scratch}/lines"
    spark.read.parquet(f"{small_tables}/quote_line.parquet").repartition(2).write.parquet(source)
    wm = config.SAMPLE_SYNC_WATERMARK
    wh = Warehouse.create(spark, new_warehouse_root(spark, "stream"), base=small_tables, sync_watermark=wm)
    checkpoint = f"{wh.root}/stream-checkpoint"
    first = bag(run_quote_stream(spark, source, wh, checkpoint, CFG, wm, max_files_per_trigger=1).collect())
    head = wh.head()
    assert head.stream_batch == 1

    again = bag(run_quote_stream(spark, source, wh, checkpoint, CFG, wm, max_files_per_trigger=1).collect())
    assert wh.head() == head and again == first

    replay = spark.read.parquet(source)
    assert apply_batch(wh, replay, 1, CFG, wm, head.stream_id) is False
    assert wh.head() == head
    # Another stream on the same book counts its batches anew, and they are applied.
    assert apply_batch(wh, replay, 0, CFG, wm, "another stream") is True


def test_ranking_equals_cancelling_then_five_group_extremes(spark, small_tables):
    t = read_tables(spark, small_tables)
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], CFG)
    sets = quotes.candidate_sets(sync.quote_candidates(t, scope, CFG, None), scope.membership)
    cols = ("set", *quotes.RANKED_COLUMNS)
    steps = relational.drop_all_duplicates(sets.where(quotes.whole_quantity(F.col("qty_raw"))).select(*cols))
    for k in quotes.RAW_KEY:
        steps = steps.where(F.col(k).isNotNull())
    key = ("set", *quotes.RAW_KEY)
    for column, largest in (("effective_jd", True), ("updated_jd", True), ("updated_time", True),
                            ("discount_raw", False), ("fixed_price_raw", False)):
        steps = relational.keep_group_extreme(steps, key, column, largest)
    assert bag(quotes.pick_winning_quotes(sets).collect()) == bag(steps.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_before_the_fan_out_changes_no_winner(spark, data_dir, folder):
    t = read_tables(spark, os.path.join(data_dir, folder))
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], CFG)
    candidates = sync.quote_candidates(t, scope, CFG, None)
    after = quotes.pick_winning_quotes(quotes.candidate_sets(candidates, scope.membership))
    before = quotes.winners_of_candidates(candidates, scope.membership)
    assert before.columns == after.columns
    assert bag(before.collect()) == bag(after.collect())


def test_a_quantity_beyond_an_integer_names_its_quote(spark, small_tables):
    t = read_tables(spark, small_tables)
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], CFG)
    winners = quotes.winners_of_candidates(sync.quote_candidates(t, scope, CFG, None), scope.membership).limit(1)
    huge = winners.withColumn("qty_raw", F.lit(100 * 2**31))
    with pytest.raises(Exception, match="quantity too large for a price row"):
        quotes.format_quotes(huge).collect()


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    default = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(quote_jobs.sku_quote_winners(spark, small_tables).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(quote_jobs.sku_quote_winners(spark, small_tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert one == many


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_quote_line_scan_gets_filters_and_only_needed_columns(spark, small_tables):
    plan = _plan(quote_jobs.extract_quotes_full(spark, small_tables))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "quote_line" in block]
    assert scans
    for block in scans:
        assert "PushedFilters: [IsNotNull(expiration_jd), GreaterThanOrEqual(expiration_jd," in block
        read_schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "country" in read_schema
