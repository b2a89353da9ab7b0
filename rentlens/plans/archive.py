"""Upkeep of the document store: archive ended postings, bring back erased fields.

Both jobs write complete store versions and never change one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.plans import listing as L
from rentlens.plans.crawl import expired_postings
from rentlens.session import state_path, work_path
from rentlens.sources.sinks import all_versions, commit_tables, commit_version, latest_version
from rentlens.sources.tables import CrawlTables, table_path

RAW = list(vocab.RAW_FIELDS)
DOCUMENT = ["doc_id", *RAW, "crawl_seq", "first_seq"]


def archive_ended(
    spark: SparkSession, store: DataFrame, items: DataFrame, expired: DataFrame, base: str
) -> DataFrame:
    """Merge ``items`` into the store under ``base`` and move the postings that have ended to its archive.

    ``expired`` has the postings whose page is gone and since when (``Posting_id``,
    ``expired_at``). A posting has ended unless an item was crawled later than that. The
    new store version and what it adds to the archive are committed by one log entry, so a
    run that stops in between leaves neither, and the next one does both.

    An archived posting that comes back online returns to the store with its old id; one
    that was archived and hasn't changed is not archived again. ``store`` is the start where
    no version exists yet. Returns the archive: documents with ``ended_at``.
    """
    last = latest_version(spark, base)
    archived = all_versions(spark, base, "archive")
    current = spark.read.parquet(f"{last[1]}/store") if last else store
    if archived is not None:
        current = current.select(DOCUMENT).unionByName(archived.select(DOCUMENT))
    seen = items.filter(F.col("Posting_id").isNotNull()).groupBy("Posting_id").agg(F.max("crawled_at").alias("last_at"))
    gone = expired.join(seen, "Posting_id", "left").filter("last_at IS NULL OR last_at <= expired_at")
    gone = gone.select("Posting_id", F.col("expired_at").alias("ended_at"))
    # Both tables come from this one copy, so no document can be in both or neither.
    merged = L.merge_store(current, items).join(gone, "Posting_id", "left").select(*DOCUMENT, "ended_at").checkpoint()
    ended = merged.filter("ended_at IS NOT NULL")
    if archived is not None:
        ended = ended.join(archived.select("Posting_id", "crawl_seq"), ["Posting_id", "crawl_seq"], "left_anti")
    tables = {"store": merged.filter("ended_at IS NULL").drop("ended_at"), "archive": ended.select(*DOCUMENT, "ended_at")}
    commit_tables(spark, tables, base, last[0] + 1 if last else 0)
    return all_versions(spark, base, "archive")


def restore_erased(snap: DataFrame, store: DataFrame, items: DataFrame) -> DataFrame:
    """Fill each missing field of a document from the posting's latest state that has it.

    ``snap`` is the merged store, ``store`` and ``items`` are the states it came from. A
    field is missing when it is NULL, or ``[]`` for lists; blank text is a value. Fields are
    filled one by one, and ``restored`` names those filled. The document without a
    Posting_id stays as it is: its items belong to different postings.
    """
    fields = sorted(f for f in RAW if f != "Posting_id")
    lists = {f.name for f in snap.schema if f.dataType.typeName() == "array"}

    def present(field: str) -> F.Column:
        return F.size(field) > 0 if field in lists else F.col(field).isNotNull()

    states = store.select(*RAW, "crawl_seq").unionByName(items.select(*RAW, "crawl_seq"))
    latest = states.filter(F.col("Posting_id").isNotNull()).groupBy("Posting_id").agg(
        *[F.max_by(f, F.when(present(f), F.col("crawl_seq"))).alias(f"_{f}") for f in fields]
    )
    erased = {f: ~F.coalesce(present(f), F.lit(False)) & F.col(f"_{f}").isNotNull() for f in fields}
    return snap.join(latest, "Posting_id", "left").select(
        *[F.when(erased[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in erased else F.col(c) for c in DOCUMENT],
        F.array_compact(F.array(*[F.when(erased[f], F.lit(f)) for f in fields])).alias("restored"),
    )


# ---------------------------------------------------------------- jobs


def archive_ended_postings(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Move postings whose page is gone from the merged store to the archive; returns the archive.

    Store and archive lie in the folder ``state``, where the next run goes on.
    """
    t = CrawlTables(spark, root)
    state = state or state_path(spark, "listing-archive", root, table_path(root, "listing_store"))
    return archive_ended(spark, t.listing_store, t.listing_items, expired_postings(spark, root), state)


def restore_erased_fields(spark: SparkSession, root: str) -> DataFrame:
    """Repair the merged store where later crawls erased values; written as a complete version."""
    t = CrawlTables(spark, root)
    repaired = restore_erased(L.snapshot(spark, root), t.listing_store, t.listing_items)
    return spark.read.parquet(commit_version(spark, repaired, work_path(spark, "listing-repaired"), 0))
