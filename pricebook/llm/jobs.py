"""Runnable corpus jobs: each takes a folder of tables and returns a DataFrame.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import (
    decontaminate,
    filter_audit,
    jaccard,
    languages,
    neighbours,
    packing,
    pages,
    ranked_search,
    secrets,
    sharding,
    substrings,
    token_counts,
    toxicity,
)

# Documents whose id has this remainder are kept from training, to measure accuracy on.
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 90 % equal word triples, with the smallest id of each group."""
    return jaccard.similar_groups(read(spark, tables_dir, "documents"), n=3, percent=90)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = pages.extract_text(read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth id."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, from a network trained without the held-out ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    network = toxicity.fit(docs, read(spark, tables_dir, "labels"), usable=~F.expr(HELD_OUT))
    return (toxicity.score_texts(docs, network)
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document's tokens lies in training sequences of 1024."""
    packed = packing.pack(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of known formats, a digest of their places, and all places."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("formats", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.FORMATS)]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("formats")), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of 20 words that occur earlier go."""
    found = substrings.remove_repeats(read(spark, tables_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts in which equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents")
    docs = docs.select("doc_id", F.xxhash64(text).alias("group"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, n_shards=16, keep=["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in runs of ten words copied from a benchmark item."""
    found = decontaminate.find_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), window=10)
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"),
                                     tokenizer_file("piece_bpe_32k.model", tokenizer_dir), limit=4096)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.interactions(filter_audit.patterns(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a network trained without the held-out ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = languages.fit(docs, usable=~F.expr(HELD_OUT))
    return (languages.identify(docs.drop("lang"), network, name="lang_pred", score_name="score")
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score"))
