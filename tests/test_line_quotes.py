import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebook.operators import line_quotes, quotes
from pricebook.schemas import QUOTE_KEY

MEMBERS = [("P", "A", "L1"), ("P", "B", "L1"), ("P", "C", "L1"), ("P", "C", "L2")]


@pytest.fixture(autouse=True, params=[1, 1000])
def chunk_skus(request, monkeypatch):
    monkeypatch.setattr(line_quotes, "CHUNK_SKUS", request.param)


def winners(spark, candidates, members=MEMBERS):
    """Winners of candidates ``(level, code, effective date, discount)`` of one quote."""
    rows = [(level, "D", 7, "A", code, 1, 100, discount, 0, day, 140366, 122001, 0) for level, code, day, discount in candidates]
    frame = spark.createDataFrame(rows, "level string, quote_type string, quote_number bigint, quote_status string, code string, "
                                        "st bigint, qty_raw bigint, discount_raw bigint, fixed_price_raw bigint, effective_jd int, "
                                        "expiration_jd int, updated_jd int, updated_time int")
    return quotes.winning_quotes(frame, spark.createDataFrame(members, "lookup string, sku string, ppl string"))


def test_skus_of_the_same_lines_are_ranked_together(spark):
    found = winners(spark, [("P", "L1", 122001, 100), ("P", "L2", 122002, 200)])
    assert found.lines.count() == 2
    assert sorted((r.sku, r.ppl) for r in found.rows().collect()) == [("A", "L1"), ("B", "L1"), ("C", "L2")]


def test_ties_of_a_line_are_ties_of_each_sku(spark):
    found = winners(spark, [("P", "L1", 122001, 100), ("P", "L2", 122001, 100)]).map(quotes.tied_winners)
    assert [(r.set, r.sku, r.winners) for r in found.rows().collect()] == [("P", "C", 2)]


def test_sku_quotes_override_line_quotes_that_are_not_written_out(spark):
    layered = quotes.layer_winners(winners(spark, [("S", "A", 121001, 300), ("S", "X", 121001, 300), ("P", "L1", 122001, 100)]))
    every = {r.sku: r.source for r in layered.rows().collect()}
    assert every == {"A": "K", "X": "K", "B": "P", "C": "P"}
    key = layered.rows().select(*QUOTE_KEY)
    some = key.where(F.col("sku").isin("A", "B")).unionByName(key.limit(1).withColumn("sku", F.lit("unknown")))
    assert {r.sku: r.source for r in layered.among(some).collect()} == {"A": "K", "B": "P"}
    assert sorted(r.sku for r in layered.rows(but=some).collect()) == ["C", "X"]


def test_stored_quotes_stay_where_no_layered_one_has_their_key(spark):
    layered = quotes.layer_winners(winners(spark, [("P", "L1", 122001, 100)]))
    row = layered.rows().where("sku = 'B'").drop("source").withColumn("effective_date", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz"))
    stored = row.unionByName(row.withColumn("sku", F.lit("Z")))
    found = quotes.layer_over_stored(layered, stored).collect()
    assert sorted((r.sku, r.source) for r in found) == [("A", "P"), ("B", "P"), ("C", "P"), ("Z", "stored")]


def test_joined_winners_keep_their_own_skus(spark):
    one = winners(spark, [("P", "L1", 122001, 100)], [("P", "A", "L1"), ("P", "B", "L1")])
    other = winners(spark, [("P", "L1", 122001, 200)], [("P", "A", "L1"), ("P", "C", "L1")])
    found = one.union(other).rows().collect()
    assert sorted((r.sku, r.discount_raw) for r in found) == [("A", 100), ("A", 200), ("B", 100), ("C", 200)]


def test_a_large_quote_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(quotes, "CHUNK_LINES", 10)
    quote = F.lit("D").alias("quote_type"), F.when(F.col("id") < 200, 7).otherwise(F.col("id")).cast("bigint").alias("quote_number")
    raw = [F.lit(100).cast("bigint").alias(c) for c in quotes.RAW_COLUMNS]
    lines = spark.range(210).select(*quote, F.lit("S").alias("level"), F.col("id").cast("string").alias("code"), *raw)
    targets = spark.range(190, 210).select(*quote, F.lit("A").alias("quote_status"), F.col("id").alias("st")).distinct()
    sizes = lines.groupBy("quote_type", "quote_number").agg(F.count("*").alias("lines"))
    found = quotes.join_targets(lines, targets, sizes, deal=True).withColumn("task", F.spark_partition_id())
    rows = found.where("quote_number = 7").groupBy("task").count().collect()
    assert sum(r["count"] for r in rows) == 200 * 10 and len(rows) > 1
    assert found.where("quote_number > 7").count() == 10
    assert found.groupBy("code", "quote_number").agg(F.count_distinct("chunk").alias("n")).where("n > 1").isEmpty()


def test_tasks_that_rank_candidates_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(quotes, "TASK_CANDIDATES", 100)
    raw = [F.lit(100).cast("bigint").alias(c) for c in quotes.RAW_COLUMNS]
    lines = spark.range(1000).select(F.lit("D").alias("quote_type"), (F.col("id") % 500).alias("quote_number"),
                                     F.lit("S").alias("level"), F.col("id").cast("string").alias("code"), *raw)
    targets = spark.range(1000).select(F.lit("D").alias("quote_type"), (F.col("id") % 500).alias("quote_number"),
                                       F.lit("A").alias("quote_status"), F.col("id").alias("st"))
    sizes = lines.groupBy("quote_type", "quote_number").agg(F.count("*").alias("lines"))
    found = quotes.join_targets(lines, targets, sizes, deal=True)
    sizes_of_tasks = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes_of_tasks) == 2000 and max(sizes_of_tasks) < 300
