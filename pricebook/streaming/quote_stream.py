"""Streaming quote sync: changed quote lines arrive as Parquet files and are
applied to ``quote_price`` batch by batch.

Each micro-batch runs the incremental quote sync on the lines that arrived in
it: extraction against the current header, customer and scope tables,
expansion, ranking, decoding and layering, then the upsert into the price
book as the batches before left it. The batch's commit records its batch id and
the streaming query's id, so a batch that Spark replays after a failure finds itself committed and is
skipped; a restart resumes after the last batch in the stream checkpoint.
No event-time watermark is needed: the state is the price table itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricebook import config, schemas
from pricebook.config import RunConfig
from pricebook.operators import quotes
from pricebook.plans import sync
from pricebook.plans.warehouse import HeadMovedError, Warehouse


def apply_batch(warehouse: Warehouse, lines: DataFrame, batch_id: int, cfg: RunConfig,
                watermark: config.SyncWatermark, stream_id: str | None = None) -> bool:
    """Apply one batch of quote lines; returns False when the same stream committed it before."""
    head = warehouse.head()
    if head.stream_batch is not None and head.stream_id == stream_id and batch_id <= head.stream_batch:
        return False
    run = warehouse.begin(f"stream-{batch_id}")
    run.tables = run.tables.replace(quote_line=lines)
    t = run.tables
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg)
    sync.quarantine_lines(run, cfg, watermark)
    sync.write_winners(run, sync.winning_quotes(run.tables, scope, cfg, watermark), schemas.QUOTE_PRICE, cfg)
    run.commit(stream_batch=batch_id, stream_id=stream_id)
    return True


def start_quote_stream(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                       cfg: RunConfig, watermark: config.SyncWatermark,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       clock: Callable[[], dt.datetime] | None = None) -> StreamingQuery:
    """Start the stream over Parquet files at ``source`` (a folder or glob),
    read with the quote line schema so no inference runs on arrival.

    ``clock`` gives each batch its run time. A stream that goes on takes the
    current time by default; one that ends with the files at hand keeps ``cfg``'s.
    """
    if clock is None and not available_now:
        clock = dt.datetime.now
    reader = spark.readStream.schema(schemas.QUOTE_LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Spark writes the query's id before its first batch; a restart keeps it, a new checkpoint gets another.
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        while True:
            try:
                apply_batch(warehouse, df, batch_id, cfg.at(clock()) if clock else cfg, watermark, stream_id)
                return
            except HeadMovedError:
                continue  # A nightly run committed meanwhile: apply the batch to what it left.

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_quote_stream(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                     cfg: RunConfig, watermark: config.SyncWatermark,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, then return ``quote_price``."""
    q = start_quote_stream(spark, source, warehouse, checkpoint, cfg, watermark,
                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return warehouse.tables()["quote_price"]
