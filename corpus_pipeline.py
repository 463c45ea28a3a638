"""From raw documents to packed training sequences, one stage after another.

Every stage gets what its predecessor kept and returns documents again; the last
one returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import config
from pricebook.llm import decontaminate, jaccard, packing, secrets, toxicity
from pricebook.llm.jobs import read, tokenizer_file
from pricebook.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the network, trained on the labelled ones, doesn't find toxic; all, if the labels aren't of both kinds."""
    network = toxicity.fit(docs, read(spark, tables_dir, "labels"), usable=F.lit(True))
    return (toxicity.score_texts(docs, network, name="toxic_score").where("toxic_score < 0.5")
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group whose five-word shingles agree by 80 %: the one with the smallest id.

    Rows get keys of their own, as ids may be missing or repeated. They are stored, so that each row keeps its key.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()))
    groups = (jaccard.similar_groups(rows, n=5, percent=80, id_column="row_key").select("row_key", "component_id")
              .join(rows.select("row_key", "doc_id"), "row_key"))
    first = (groups.groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"),
                  F.count("*").alias("members"))
             .where("members > 1").select("component_id", F.col("first.row_key").alias("kept")))
    copies = stored(groups.join(first, "component_id").where("row_key != kept").select("row_key"))
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a run of ten words from a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    return secrets.mask_secrets(docs, secrets.train(secrets.labelled_strings(docs)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token sequences of 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken", None))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read by the next stage."""
    root = f"{config.scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
