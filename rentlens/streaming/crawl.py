"""Streaming crawl jobs: items from newly stored detail pages, new links from index pages.

Both read the stored page tables as streams of appended files and write
their output as one folder per micro-batch (``batch_id=<n>``), overwritten
if a batch is replayed after a restart. Together with the stream checkpoint
that makes every page's output appear exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import urls as U
from rentlens.plans import crawl as C
from rentlens.session import path_exists, state_path
from rentlens.sources.tables import (
    DETAIL_PAGE_SCHEMA,
    INDEX_PAGE_SCHEMA,
    CrawlTables,
    stream_table,
    table_path,
)


def _earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).filter(F.col("batch_id") < batch_id)


def _run(spark: SparkSession, stream: DataFrame, body, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(body)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_detail_extract(spark: SparkSession, pages_path: str, out: str, files_per_batch: int | None = None) -> str:
    """Stream detail pages into feed items under ``<out>/items``; returns that folder."""
    items_dir = os.path.join(out, "items")

    def body(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_batches(spark, items_dir, batch_id)
        top = 0
        if earlier is not None:
            top = earlier.agg(F.max("crawl_seq").alias("m")).first()["m"] or 0
        items = C.pages_to_items(batch, seq_offset=int(top))
        items.write.mode("overwrite").parquet(os.path.join(items_dir, f"batch_id={batch_id}"))

    stream = stream_table(spark, pages_path, DETAIL_PAGE_SCHEMA, files_per_batch)
    _run(spark, stream, body, os.path.join(out, "checkpoint"))
    return items_dir


def stream_detail_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Items extracted from detail pages read as a stream, appended per batch; resumes in ``out``."""
    out = out or state_path(spark, "stream-detail", root)
    items_dir = run_detail_extract(spark, table_path(root, "detail_pages"), out)
    if not path_exists(spark, items_dir):
        return C.pages_to_items(CrawlTables(spark, root).detail_pages.limit(0))
    return spark.read.parquet(items_dir).drop("batch_id")


def run_new_links(
    spark: SparkSession, pages_path: str, seen: DataFrame, out: str, files_per_batch: int | None = None
) -> str:
    """Stream index pages into never-seen canonical links under ``<out>/queue``."""
    queue_dir = os.path.join(out, "queue")
    seen_canon = U.with_canonical_url(seen.select("url"), "url", "link").select("link")
    seen_canon = seen_canon.filter(F.col("link").isNotNull())

    def body(batch: DataFrame, batch_id: int) -> None:
        emitted = _earlier_batches(spark, queue_dir, batch_id)
        known = seen_canon if emitted is None else seen_canon.unionByName(emitted.select("link"))
        fresh = C.frontier(C.select_pages(batch, 1, None), known.select(F.col("link").alias("url")))
        fresh.write.mode("overwrite").parquet(os.path.join(queue_dir, f"batch_id={batch_id}"))

    stream = stream_table(spark, pages_path, INDEX_PAGE_SCHEMA, files_per_batch)
    _run(spark, stream, body, os.path.join(out, "checkpoint"))
    return queue_dir


def stream_new_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The crawl queue kept from index pages read as a stream: each new link once; resumes in ``out``."""
    t = CrawlTables(spark, root)
    out = out or state_path(spark, "stream-links", root, table_path(root, "seen_links"))
    queue_dir = run_new_links(spark, table_path(root, "index_pages"), t.seen_links, out)
    if not path_exists(spark, queue_dir):
        return spark.createDataFrame([], "link string")
    return spark.read.parquet(queue_dir).select("link")
