"""Hourly crawl volume from the streamed feed, with a lateness rule per item.

An item is dropped when its crawl time is more than six hours before the
greatest crawl time among items that arrived before it (smaller
``crawl_seq``). Spark's watermark advances once per micro-batch, which
would decide lateness per batch rather than per item, so the rule is
applied exactly inside ``foreachBatch``: the greatest crawl time of all
earlier batches is carried in the job's state table, and within a batch the
running maximum is computed by the bucketed order operator.

After each batch the job emits the hour windows that the watermark (the
greatest crawl time seen, minus the allowed lateness) has passed. Their item
counts are final then, but items dropped later still belong to them: such a
window is emitted again with its new count. Only windows that the batch could
have changed are counted anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.ordered import running_max_before
from rentlens.session import path_exists, state_path
from rentlens.sources.tables import ITEM_SCHEMA, stream_table, table_path

_MICROS_PER_HOUR = 3_600_000_000


def _read(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.parquet(folder) if path_exists(spark, folder) else None


def hourly_counts(state: DataFrame) -> DataFrame:
    """Per hour window: kept items, distinct kept postings, dropped items."""
    w = F.window("crawled_at", "1 hour")
    return state.groupBy(w.start.alias("window_start")).agg(
        F.count_if(F.col("kept")).alias("n_items"),
        F.count_distinct(F.when(F.col("kept"), F.col("Posting_id"))).alias("n_postings"),
        F.count_if(~F.col("kept")).alias("n_dropped"),
    )


def run_volume(
    spark: SparkSession, items_path: str, out: str, late_hours: int = 6, files_per_batch: int | None = None
) -> str:
    """Stream the feed into ``<out>/state``; emit closed windows to ``<out>/windows``."""
    state_dir = os.path.join(out, "state")
    windows_dir = os.path.join(out, "windows")
    late = late_hours * _MICROS_PER_HOUR

    def body(batch: DataFrame, batch_id: int) -> None:
        state = _read(spark, state_dir)
        earlier = None if state is None else state.filter(F.col("batch_id") < batch_id)
        fresh = batch.select("crawl_seq", "crawled_at", "Posting_id").dropDuplicates(["crawl_seq"])
        prev_max = None
        if earlier is not None:
            fresh = fresh.join(earlier.select("crawl_seq"), "crawl_seq", "left_anti")
            prev_max = earlier.agg(F.max(F.unix_micros("crawled_at")).alias("m")).first()["m"]
        m = running_max_before(fresh, "crawled_at", ["crawl_seq"], "_m")
        before = F.unix_micros("_m")
        if prev_max is not None:
            before = F.greatest(before, F.lit(int(prev_max)))
        flagged = m.select(
            "crawl_seq",
            "crawled_at",
            "Posting_id",
            (before.isNull() | (F.unix_micros("crawled_at") >= before - F.lit(late))).alias("kept"),
        )
        flagged.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch_id={batch_id}"))

        upto = spark.read.parquet(state_dir).filter(F.col("batch_id") <= batch_id)
        micros = F.unix_micros("crawled_at")
        span = upto.filter(F.col("batch_id") == batch_id).agg(F.min(micros), F.max(micros)).first()
        if span[0] is None:
            return
        mark = max(span[1], prev_max or span[1]) - late
        # What may have changed: windows of this batch, and those open before it.
        oldest = span[0] if prev_max is None else min(span[0], prev_max - late - _MICROS_PER_HOUR)
        oldest -= oldest % _MICROS_PER_HOUR
        recent = upto.filter(F.col("crawled_at") >= F.timestamp_micros(F.lit(oldest)))
        closed = hourly_counts(recent).filter(F.unix_micros("window_start") + F.lit(_MICROS_PER_HOUR) <= F.lit(mark))
        emitted = _read(spark, windows_dir)
        if emitted is not None:
            # Counts only grow, so a row equal to an earlier one holds nothing new.
            done = emitted.filter(F.col("batch_id") < batch_id).select(closed.columns)
            closed = closed.join(done, closed.columns, "left_anti")
        closed.write.mode("overwrite").parquet(os.path.join(windows_dir, f"batch_id={batch_id}"))

    query = (
        stream_table(spark, items_path, ITEM_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(body)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state_dir


def emitted_windows(spark: SparkSession, out: str) -> DataFrame:
    """The newest counts emitted for each closed window."""
    rows = spark.read.parquet(os.path.join(out, "windows"))
    counts = F.struct("n_items", "n_postings", "n_dropped")
    return rows.groupBy("window_start").agg(F.max_by(counts, "batch_id").alias("_c")).select("window_start", "_c.*")


def crawl_volume_by_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly crawl volume of the streamed feed, items over six hours late dropped; resumes in ``out``."""
    out = out or state_path(spark, "stream-volume", root)
    state_dir = run_volume(spark, table_path(root, "listing_items"), out)
    state = _read(spark, state_dir)
    if state is None:
        empty = spark.createDataFrame([], "crawl_seq long, crawled_at timestamp, Posting_id string, kept boolean")
        return hourly_counts(empty)
    return hourly_counts(state)
