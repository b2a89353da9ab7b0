"""Keep the document store (and the amenity counts) current from a streamed feed.

The feed is read with Structured Streaming as a stream of appended files.
The store is split into parts by a hash of the posting id. Each micro-batch is
merged in ``foreachBatch`` into the parts that hold its postings, and the next
version consists of these and the untouched parts of earlier ones (see
:mod:`rentlens.sources.sinks`), so a small batch costs little however large the
store is. The merge is idempotent and the greatest
``crawl_seq`` wins, so a replayed batch after a restart, duplicate
deliveries, late items or any split of the feed into batches all give the
same final snapshot as the batch upsert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.operators.latest import upsert_latest
from rentlens.plans import listing as L
from rentlens.session import state_path
from rentlens.sources.sinks import commit_parts, commit_version, latest_version, read_parts, version_before
from rentlens.sources.tables import ITEM_SCHEMA, CrawlTables, stream_table, table_path

RAW = list(vocab.RAW_FIELDS)


def item_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The item feed at ``path`` (a folder or file pattern) read as a stream of appends."""
    return stream_table(spark, path, ITEM_SCHEMA, files_per_batch)


def _with_part(df: DataFrame, parts: int) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64("Posting_id"), F.lit(parts)).cast("int"))


def _before(spark: SparkSession, base: str, batch_id: int, initial: DataFrame) -> DataFrame:
    found = read_parts(spark, base, before=batch_id)
    return initial if found is None else found


def merge_batch(
    spark: SparkSession, base: str, initial: DataFrame, batch: DataFrame, batch_id: int, parts: int = 64
) -> None:
    """Merge one micro-batch into the parts of the store that hold its postings.

    The first batch writes all parts, from ``initial``. ``parts`` must stay the same over
    the life of a store.
    """
    changes = _with_part(batch, parts)
    # At most ``parts`` numbers reach the driver.
    touched = [r["part"] for r in changes.select("part").distinct().collect()]
    current = read_parts(spark, base, before=batch_id, parts=touched)
    if current is None:
        current = initial if read_parts(spark, base, before=batch_id) is None else initial.limit(0)
    merged = upsert_latest(current, batch, "Posting_id", "crawl_seq", RAW)
    commit_parts(spark, _with_part(merged, parts), "part", base, batch_id)


def run_store_stream(
    spark: SparkSession,
    items_path: str,
    initial: DataFrame,
    out: str,
    files_per_batch: int | None = None,
    on_batch=None,
    parts: int = 64,
) -> None:
    """Process all available feed files into versions of the store under ``<out>/snapshot``.

    Progress is checkpointed in ``<out>/checkpoint``; running again with
    the same ``out`` resumes where the last run stopped.
    """
    base = os.path.join(out, "snapshot")

    def body(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, base, initial, batch, batch_id, parts)
        if on_batch is not None:
            on_batch(batch, batch_id)

    query = (
        item_stream(spark, items_path, files_per_batch)
        .writeStream.foreachBatch(body)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_snapshot(spark: SparkSession, out: str, initial: DataFrame) -> DataFrame:
    found = read_parts(spark, os.path.join(out, "snapshot"))
    return initial if found is None else found


def stream_listing_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The store kept current from the item feed read as a stream; a later run resumes in the folder ``out``."""
    t = CrawlTables(spark, root)
    out = out or state_path(spark, "stream-store", root, table_path(root, "listing_store"))
    run_store_stream(spark, table_path(root, "listing_items"), t.listing_store, out)
    return current_snapshot(spark, out, t.listing_store)


# ---------------------------------------------------------------- amenity counts


def row_tags(rows: DataFrame, lexicon=vocab.AMENITY_LEXICON) -> DataFrame:
    """(Posting_id, amenity_name) for each snapshot row the post tables would tag.

    A row's tags depend on that row alone: it must pass the cleaning filter
    (district, ward and poster present), have a post id, and its joined
    description must mention the keyword. So counts can be maintained by
    adding the tags of new rows and removing those of the rows they replace.
    """
    kept = rows.filter(
        F.col("District").isNotNull()
        & F.col("Ward").isNotNull()
        & F.col("poster").isNotNull()
        & F.col("Posting_id").isNotNull()
    )
    text = kept.select("Posting_id", tx.join_text("Describe").alias("content"))
    tags = L.amenity_tags(text, lexicon, id_col="Posting_id")
    pairs = tags.select("Posting_id", F.explode_outer("amenities").alias("amenity_name"))
    return pairs.filter(F.col("amenity_name").isNotNull())


def counts_from_tags(spark: SparkSession, tags: DataFrame, lexicon=vocab.AMENITY_LEXICON) -> DataFrame:
    per = tags.groupBy("amenity_name").agg(F.count("*").alias("n"))
    return L.amenity_dimension(spark, lexicon).join(per, "amenity_name", "left").select(
        "amenity_id", "amenity_name", "amenity_category", F.coalesce("n", F.lit(0)).cast("long").alias("n_posts")
    )


def run_counts_stream(
    spark: SparkSession,
    items_path: str,
    initial: DataFrame,
    out: str,
    files_per_batch: int | None = None,
    lexicon=vocab.AMENITY_LEXICON,
) -> DataFrame:
    """Stream the feed into the store and republish amenity counts after each batch.

    Each batch changes only the tags of the postings it touches, so the new
    counts are the previous counts plus the tags of the touched postings'
    new rows minus those of their old rows; untouched postings are never
    re-tokenised. Counts are versioned under ``<out>/counts``; returns the
    latest version.
    """
    snap_base = os.path.join(out, "snapshot")
    counts_base = os.path.join(out, "counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prev_counts = version_before(spark, counts_base, batch_id)
        if prev_counts is None:
            base_counts = counts_from_tags(spark, row_tags(initial, lexicon), lexicon)
        else:
            base_counts = spark.read.parquet(prev_counts[1])
        prev_snap = _before(spark, snap_base, batch_id, initial)
        new_snap = read_parts(spark, snap_base, before=batch_id + 1)
        keys = batch.select("Posting_id").filter(F.col("Posting_id").isNotNull()).distinct()
        old = row_tags(prev_snap.join(keys, "Posting_id", "left_semi"), lexicon).withColumn("d", F.lit(-1))
        new = row_tags(new_snap.join(keys, "Posting_id", "left_semi"), lexicon).withColumn("d", F.lit(1))
        delta = old.unionByName(new).groupBy("amenity_name").agg(F.sum("d").alias("_d"))
        # At most one row per keyword, so the broadcast is bounded by the lexicon.
        updated = base_counts.join(F.broadcast(delta), "amenity_name", "left").select(
            "amenity_id",
            "amenity_name",
            "amenity_category",
            (F.col("n_posts") + F.coalesce("_d", F.lit(0))).cast("long").alias("n_posts"),
        )
        commit_version(spark, updated, counts_base, batch_id)

    run_store_stream(spark, items_path, initial, out, files_per_batch, on_batch=on_batch)
    latest = latest_version(spark, counts_base)
    if latest is None:
        return counts_from_tags(spark, row_tags(initial, lexicon), lexicon)
    return spark.read.parquet(latest[1])


def stream_amenity_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Amenity mention counts kept current while the feed streams into the store; resumes in ``out``."""
    t = CrawlTables(spark, root)
    out = out or state_path(spark, "stream-counts", root, table_path(root, "listing_store"))
    return run_counts_stream(spark, table_path(root, "listing_items"), t.listing_store, out)
