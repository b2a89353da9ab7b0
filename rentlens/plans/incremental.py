"""Refresh the published tables from the postings that changed since the last run.

Each run reads the last version of the tables and commits the next one. Only changed
documents are parsed, tagged and turned into posts; all other rows are copied. Two things
depend on the order of all listings:

* a missing room count comes from the listing before it, so a change can reach unchanged
  listings. The fill therefore runs over all of them, on a narrow table without texts, and
  the listings whose counts came out differently get their house anew;
* a full rebuild numbers houses by their order, so one new house would renumber all later
  ones. Here a house keeps its id as long as it has listings, and new houses get the next
  ids. The first run numbers them as a full rebuild does.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.operators.ordered import dense_sequence, forward_fill
from rentlens.operators.quality import enforce_not_null
from rentlens.plans import listing as L
from rentlens.session import shared_dir, work_path
from rentlens.sources.sinks import commit_tables, latest_version
from rentlens.sources.tables import CrawlTables

ROOMS = ["num_bedrooms", "num_toilets"]


def _match(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on equal ``columns``, NULL equal to NULL; the result has those of ``left`` once."""
    other = right.select([F.col(c).alias(f"_{c}") if c in columns else F.col(c) for c in right.columns])
    return left.join(other, [left[c].eqNullSafe(other[f"_{c}"]) for c in columns], how).drop(*[f"_{c}" for c in columns])


def _house_number(house_id: str = "house_id") -> Column:
    return F.substring(house_id, len(vocab.HOUSE_ID_PREFIX) + 1, 20).cast("long")


def _new_houses(unplaced: DataFrame, house: DataFrame) -> DataFrame:
    """Houses of the listings ``unplaced`` that ``house`` lacks, numbered after its last one."""
    first = unplaced.groupBy(*L.HOUSE_KEYS).agg(F.min(F.struct(*L.LISTING_ORDER)).alias("_first"))
    new = _match(first, house.select(L.HOUSE_KEYS), L.HOUSE_KEYS, "left_anti").select(*L.HOUSE_KEYS, "_first.*").checkpoint()
    top = house.agg(F.max(_house_number())).first()[0]
    numbered = dense_sequence(new, L.LISTING_ORDER, "_number", start=vocab.HOUSE_ID_START if top is None else top + 1)
    return numbered.select(F.concat(F.lit(vocab.HOUSE_ID_PREFIX), F.col("_number").cast("string")).alias("house_id"), *L.HOUSE_KEYS)


def refresh_changed(
    spark: SparkSession, documents: DataFrame, base: str, lexicon=vocab.AMENITY_LEXICON
) -> list[tuple[str, int, int]]:
    """Bring the four tables under ``base`` up to date with ``documents`` and commit them as one version.

    ``documents`` are the current store documents of all postings that may have changed, one
    for each Posting_id; on the first run, of all postings. Those that the tables already
    show (same ``crawl_seq``) are skipped, so repeating a run recomputes nothing. A run that
    fails leaves the last version current. With another lexicon than last time, all posts are
    tagged again. Returns (table_name, rows, rows recomputed) per table.
    """
    shared_dir(spark)
    last = latest_version(spark, base)

    def before(name: str, like: DataFrame) -> DataFrame:
        return spark.read.parquet(os.path.join(last[1], name)) if last else like.limit(0)

    seen = before("seen", documents.select("Posting_id", "crawl_seq"))
    changed = _match(documents, seen, ["Posting_id", "crawl_seq"], "left_anti").checkpoint()
    keys = changed.select(F.col("Posting_id").alias("post_id"))
    parsed = L.parse(changed).checkpoint()

    # Room counts as parsed are kept beside the filled ones, for the next fill.
    rows = parsed.select(
        *L.LISTING_ORDER,
        *L.HOUSE_KEYS,
        *[F.col(c).alias(f"parsed_{c}") for c in ROOMS],
        F.lit(None).cast("string").alias("house_id"),
    )
    rows = _match(before("listing", rows), keys, ["post_id"], "left_anti").unionByName(rows)
    rows = rows.withColumnsRenamed({c: f"last_{c}" for c in ROOMS} | {f"parsed_{c}": c for c in ROOMS} | {"house_id": "last_house"})
    rows = rows.select("*", *[F.col(c).alias(f"parsed_{c}") for c in ROOMS]).checkpoint()
    filled = forward_fill(rows, ROOMS, L.LISTING_ORDER)
    same = F.col("last_house").isNotNull()
    for c in ROOMS:
        same &= F.col(c).eqNullSafe(F.col(f"last_{c}"))
    filled = filled.select("*", same.alias("same")).checkpoint()

    old_house = before("house", filled.select(F.col("last_house").alias("house_id"), *L.HOUSE_KEYS))
    unplaced = filled.filter("NOT same")
    added = _new_houses(unplaced, old_house).checkpoint()
    houses = old_house.unionByName(added)
    placed = filled.filter("same").withColumn("house_id", F.col("last_house"))
    listing = placed.unionByName(L.attach_house(unplaced, houses)).checkpoint()
    house = houses.join(listing.select("house_id"), "house_id", "left_semi")

    homes = listing.select("post_id", "house_id")
    fresh = L.post_facts(_match(parsed, homes, ["post_id"], "inner")).checkpoint()
    moved = listing.filter("last_house <> house_id").select("post_id", F.col("house_id").alias("_moved")).checkpoint()
    kept = _match(_match(before("post", fresh), keys, ["post_id"], "left_anti"), moved, ["post_id"], "left")
    post = kept.withColumn("house_id", F.coalesce("_moved", "house_id")).drop("_moved").unionByName(fresh)

    amenity = L.amenity_dimension(spark, lexicon).checkpoint()
    relabelled = last is not None and sorted(before("amenity", amenity).collect()) != sorted(amenity.collect())
    tags = L.amenity_tags(post if relabelled else fresh, lexicon)
    new_links = L.post_amenity_bridge(tags, amenity, sum(len(names) for names in lexicon.values()))
    new_links = enforce_not_null(new_links, new_links.columns, "post_amenity").checkpoint()
    links = new_links
    if not relabelled:
        links = before("post_amenity", new_links).join(keys, "post_id", "left_anti").unionByName(new_links)

    now_seen = changed.select("Posting_id", "crawl_seq")
    tables = {
        "house": house,
        "post": post,
        "amenity": amenity,
        "post_amenity": links,
        "listing": listing.select(*L.LISTING_ORDER, *L.HOUSE_KEYS, *[f"parsed_{c}" for c in ROOMS], "house_id"),
        "seen": _match(seen, now_seen.select("Posting_id"), ["Posting_id"], "left_anti").unionByName(now_seen),
    }
    path = commit_tables(spark, tables, base, last[0] + 1 if last else 0)
    recomputed = {
        "house": added.count(),
        "post": fresh.count() + moved.count(),
        "amenity": amenity.count() if relabelled or not last else 0,
        "post_amenity": new_links.count(),
    }
    return [(name, spark.read.parquet(os.path.join(path, name)).count(), n) for name, n in recomputed.items()]


def changed_documents(store: DataFrame, items: DataFrame) -> DataFrame:
    """The store documents that the feed ``items`` touch, as they are after merging it."""
    return L.merge_store(_match(store, items.select("Posting_id").distinct(), ["Posting_id"], "left_semi"), items)


_SCHEMA = "table_name string, row_count bigint, rows_recomputed bigint"


def incremental_listing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables of the stored documents, then refresh them from the postings in the feed.

    Returns what the refresh did: rows of each table and how many of them it recomputed.
    """
    t = CrawlTables(spark, root)
    base = work_path(spark, "incremental")
    refresh_changed(spark, L.merge_store(t.listing_store, t.listing_items.limit(0)), base)
    return spark.createDataFrame(refresh_changed(spark, changed_documents(t.listing_store, t.listing_items), base), _SCHEMA)
