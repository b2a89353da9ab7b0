"""Monitoring and change tracking over the raw item feed and the store.

The feed is append-only and may deliver an item twice (same ``crawl_seq``,
identical row), so every job here counts an item once. Jobs that compare an
item with its posting's previous state use the bucketed neighbour operator,
which stays spread over many tasks even for a posting that holds a large
share of all items.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.operators.ordered import (
    Buckets,
    cumulative_sum,
    in_buckets,
    number_and_next,
    plan_buckets,
    previous_in_group,
    running_max_before,
)
from rentlens.plans import listing as L
from rentlens.session import work_path
from rentlens.sources.tables import CrawlTables

RAW = list(vocab.RAW_FIELDS)
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def distinct_items(items: DataFrame) -> DataFrame:
    """The feed with repeated deliveries (same crawl_seq) counted once."""
    return items.dropDuplicates(["crawl_seq"])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def same_state(a: Column, b: Column, fields=RAW) -> Column:
    """True when two state structs agree on all ``fields`` (NULL equals NULL)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def deliveries(store: DataFrame, items: DataFrame) -> DataFrame:
    """Every state of every posting: its store document, then each item as often as it was delivered.

    Columns: the 16 raw fields, crawl_seq, crawled_at (NULL for the store
    document) and is_item.
    """
    s = store.select(
        *RAW, "crawl_seq", F.lit(None).cast("timestamp").alias("crawled_at"), F.lit(False).alias("is_item")
    )
    i = items.select(*RAW, "crawl_seq", "crawled_at", F.lit(True).alias("is_item"))
    return s.unionByName(i)


def states(store: DataFrame, items: DataFrame) -> DataFrame:
    """The :func:`deliveries` with each item once."""
    return deliveries(store, distinct_items(items))


def seq_buckets(store: DataFrame, items: DataFrame) -> Buckets:
    """One bucket plan over crawl_seq within postings, from a scan of these two columns alone.

    Shared by every order operator of a job, so none of them runs its own
    statistics pass over the (deduplicated, merged) states.
    """
    seqs = store.select("crawl_seq", "Posting_id").unionByName(items.select("crawl_seq", "Posting_id"))
    return plan_buckets(seqs, "crawl_seq", keys=["Posting_id"])


def with_previous_state(store: DataFrame, items: DataFrame) -> DataFrame:
    """States with ``prev``: the same posting's state with the next smaller crawl_seq.

    Deliveries of one item are neighbours in that order, so the repeated ones
    are dropped there instead of by a shuffle of their own.
    """
    s = previous_in_group(
        deliveries(store, items),
        ["Posting_id"],
        ["crawl_seq", "is_item"],
        [*RAW, "crawl_seq", "is_item"],
        "prev",
        buckets=seq_buckets(store, items),
    )
    repeated = F.col("is_item") & F.col("prev.is_item") & (F.col("prev.crawl_seq") == F.col("crawl_seq"))
    return s.filter(~F.coalesce(repeated, F.lit(False)))


def _tables(spark: SparkSession, root: str) -> CrawlTables:
    return CrawlTables(spark, root)


def merge_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many feed items would insert, update or leave unchanged a document."""
    t = _tables(spark, root)
    s = with_previous_state(t.listing_store, t.listing_items).filter("is_item")
    action = (
        F.when(F.col("prev").isNull(), "insert")
        .when(same_state(F.struct(*RAW), F.col("prev")), "unchanged")
        .otherwise("update")
    )
    return s.groupBy(action.alias("action")).agg(F.count("*").alias("n_items"))


def listing_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each item that changes its posting, the names of the changed fields."""
    t = _tables(spark, root)
    s = with_previous_state(t.listing_store, t.listing_items).filter("is_item AND prev IS NOT NULL")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col("prev")[f]), F.lit(f)) for f in sorted(RAW)])
    )
    out = s.select("Posting_id", "crawl_seq", changed.alias("changed"))
    return out.filter(F.size("changed") > 0)


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of asked monthly rent per posting, with old and new price."""
    return _price_changes(spark, root, tx.scaled_amount("Rental_price", vocab.PRICE_FACTOR))


def _price_changes(spark: SparkSession, root: str, price: Column) -> DataFrame:
    """Changes of ``price`` between consecutive states of a posting."""
    t = _tables(spark, root)
    st = states(t.listing_store, t.listing_items).filter(F.col("Posting_id").isNotNull())
    priced = st.select(
        "Posting_id",
        "crawl_seq",
        "crawled_at",
        "is_item",
        price.alias("price"),
    )
    b = seq_buckets(t.listing_store, t.listing_items)
    s = previous_in_group(priced, ["Posting_id"], "crawl_seq", ["price"], "prev", buckets=b)
    changed = s.filter(F.col("is_item") & F.col("prev").isNotNull())
    changed = changed.filter(~F.col("price").eqNullSafe(F.col("prev.price")))
    return changed.select(
        "Posting_id",
        "crawl_seq",
        "crawled_at",
        F.col("prev.price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def listing_versions_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history: one row per distinct consecutive state of each posting.

    A repeated delivery equals the state before it, so it starts no version.
    """
    t = _tables(spark, root)
    st = deliveries(t.listing_store, t.listing_items).filter(F.col("Posting_id").isNotNull())
    b = seq_buckets(t.listing_store, t.listing_items)
    st = in_buckets(st.drop("crawled_at"), ["Posting_id"], b)
    s = previous_in_group(st, ["Posting_id"], ["crawl_seq", "is_item"], RAW, "prev", buckets=b)
    starts = s.filter(F.col("prev").isNull() | ~same_state(F.struct(*RAW), F.col("prev")))
    starts = starts.drop("prev", "is_item")
    linked = number_and_next(starts, ["Posting_id"], "crawl_seq", "version", "_next", buckets=b)
    return linked.select(
        "Posting_id",
        F.col("version").cast("int").alias("version"),
        F.col("crawl_seq").alias("valid_from_seq"),
        F.col("_next").alias("valid_to_seq"),
        F.col("_next").isNull().alias("is_current"),
        *[c for c in RAW if c != "Posting_id"],
    )


def recrawl_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: crawl count, first and last crawl time, mean gap in hours."""
    # Copies of an item are identical, so the NULL-id filter can run first
    # and reach the Parquet scan.
    items = distinct_items(_tables(spark, root).listing_items.filter(F.col("Posting_id").isNotNull()))
    g = items.groupBy("Posting_id").agg(
        F.count("*").alias("n_crawls"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
    )
    span_hours = (
        F.unix_micros("last_crawled_at") - F.unix_micros("first_crawled_at")
    ) / F.lit(float(_MICROS_PER_HOUR))
    return g.select(
        "Posting_id",
        "n_crawls",
        "first_crawled_at",
        "last_crawled_at",
        F.when(F.col("n_crawls") > 1, span_hours / (F.col("n_crawls") - 1)).alias("mean_gap_hours"),
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Items crawled earlier than some item that arrived before them, and by how much."""
    raw = _tables(spark, root).listing_items
    items = distinct_items(raw).select("crawl_seq", "crawled_at")
    b = plan_buckets(raw.select("crawl_seq"), "crawl_seq")
    m = running_max_before(items, "crawled_at", ["crawl_seq"], "_m", buckets=b)
    late = m.filter(F.col("crawled_at") < F.col("_m"))
    lag = F.floor((F.unix_micros("_m") - F.unix_micros("crawled_at")) / F.lit(1_000_000)).cast("long")
    return late.select("crawl_seq", "crawled_at", lag.alias("lag_seconds"))


def crawl_runs(spark: SparkSession, root: str, idle_minutes: int = 30) -> DataFrame:
    """Crawl runs separated by idle gaps: span, items and postings of each."""
    raw = _tables(spark, root).listing_items
    items = distinct_items(raw).select(
        "crawl_seq", "crawled_at", "Posting_id", F.unix_micros("crawled_at").alias("_ts")
    )
    order = ["_ts", "crawl_seq"]
    b = plan_buckets(raw.select(F.unix_micros("crawled_at").alias("_ts")), "_ts")
    p = previous_in_group(items, [], order, ["_ts"], "prev", buckets=b)
    gap = F.col("_ts") - F.col("prev._ts")
    starts = F.when(F.col("prev").isNull() | (gap > idle_minutes * 60_000_000), 1).otherwise(0)
    numbered = cumulative_sum(p, starts.cast("long"), order, "run_no", buckets=b)
    return numbered.groupBy("run_no").agg(
        F.min("crawled_at").alias("started_at"),
        F.max("crawled_at").alias("ended_at"),
        F.count("*").alias("n_items"),
        F.count_distinct("Posting_id").alias("n_postings"),
    ).select(F.col("run_no").cast("int").alias("run_no"), "started_at", "ended_at", "n_items", "n_postings")


def daily_new_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per day: postings first seen in the feed, and how many the store did not know."""
    t = _tables(spark, root)
    items = t.listing_items.filter(F.col("Posting_id").isNotNull())
    first = items.groupBy("Posting_id").agg(F.min_by("crawled_at", "crawl_seq").alias("_first_at"))
    known = t.listing_store.filter(F.col("Posting_id").isNotNull()).select(
        "Posting_id", F.lit(True).alias("_known")
    ).dropDuplicates(["Posting_id"])
    flagged = first.join(known, "Posting_id", "left")
    return flagged.groupBy(utc_date("_first_at").alias("day")).agg(
        F.count("*").alias("n_first_seen"),
        F.count_if(F.col("_known").isNull()).alias("n_new"),
    )


def stale_listings(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Stored postings the crawler has not seen for ``days`` days."""
    t = _tables(spark, root)
    items = t.listing_items.filter(F.col("Posting_id").isNotNull())
    writes = t.listing_store.select("Posting_id", "crawl_seq").unionByName(items.select("Posting_id", "crawl_seq"))
    snap = writes.filter(F.col("Posting_id").isNotNull()).groupBy("Posting_id").agg(F.max("crawl_seq").alias("crawl_seq"))
    last = items.groupBy("Posting_id").agg(F.max("crawled_at").alias("last_crawled_at"))
    newest = t.listing_items.agg(F.max(F.unix_micros("crawled_at")).alias("t")).first()["t"]
    joined = snap.join(last, "Posting_id", "left")
    if newest is None:
        cutoff_ok = F.lit(False)
    else:
        cutoff = F.timestamp_micros(F.lit(int(newest) - days * _MICROS_PER_DAY))
        cutoff_ok = F.col("last_crawled_at") >= cutoff
    stale = joined.filter(F.col("last_crawled_at").isNull() | ~cutoff_ok)
    return stale.select("Posting_id", "last_crawled_at", "crawl_seq")


def field_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw field: items, NULLs (selector missed) and blank values."""
    items = distinct_items(_tables(spark, root).listing_items)
    aggs = [F.count("*").alias("_n")]
    for i, f in enumerate(RAW):
        c = F.col(f)
        if f == "Describe":
            blank = c.isNotNull() & F.forall(c, lambda x: x.isNull() | (tx.unicode_trim(x) == ""))
        else:
            blank = c.isNotNull() & (tx.unicode_trim(c) == "")
        aggs += [F.count_if(c.isNull()).alias(f"_null_{i}"), F.count_if(blank).alias(f"_blank_{i}")]
    one = items.agg(*aggs)
    pairs = ", ".join(f"'{f}', _null_{i}, _blank_{i}" for i, f in enumerate(RAW))
    long = one.selectExpr("_n", f"stack({len(RAW)}, {pairs}) AS (field, n_null, n_blank)")
    return long.select(
        "field", F.col("_n").alias("n_rows"), F.col("n_null").cast("long"), F.col("n_blank").cast("long")
    )


def quarantine_reasons(items: DataFrame) -> DataFrame:
    """Items with ``reasons``: why the listing tables could not use them (sorted)."""
    pid = tx.unicode_trim("Posting_id")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("Posting_id").isNull() | ~pid.rlike("^[0-9]+$"), F.lit("bad_posting_id")),
            F.when(F.col("District").isNull(), F.lit("missing_district")),
            F.when(F.col("poster").isNull(), F.lit("missing_poster")),
            F.when(F.col("Ward").isNull(), F.lit("missing_ward")),
        )
    )
    return items.withColumn("reasons", reasons)


def split_quarantine(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable items unchanged, quarantined items with their reasons)."""
    tagged = quarantine_reasons(distinct_items(items))
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return good, bad


def quarantine_bad_items(spark: SparkSession, root: str) -> DataFrame:
    """Set aside feed items the listing tables cannot use, with the reasons.

    Usable items and quarantined items are written to separate tables under
    a new folder in the shared folder; returns the quarantined rows.
    """
    good, bad = split_quarantine(_tables(spark, root).listing_items)
    out = work_path(spark, "quarantine")
    good.write.mode("overwrite").parquet(os.path.join(out, "accepted"))
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantined"))
    q = spark.read.parquet(os.path.join(out, "quarantined"))
    return q.select("crawl_seq", "Posting_id", "reasons")


def price_drop_alerts(spark: SparkSession, root: str, min_drop: float = 0.2) -> DataFrame:
    """Postings whose asked rent fell by at least ``min_drop`` since their previous state.

    A watch-list report over the price changes: one row per change where
    both prices are known and the new price is at most ``1 - min_drop``
    times the old one, with the fraction of the drop. Prices are read with
    their units and decimals, so that 130 thousand to 1 million is no drop.
    """
    changes = _price_changes(spark, root, tx.stated_amount("Rental_price", vocab.PRICE_UNITS)).filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") > 0)
    )
    drop = (F.col("old_price") - F.col("new_price")) / F.col("old_price")
    return changes.select(
        "Posting_id", "crawl_seq", "crawled_at", "old_price", "new_price", drop.alias("drop_share")
    ).filter(F.col("drop_share") >= min_drop)
