"""Brute-force checks of similarity and grouping jobs, and multi-batch streams."""

import itertools
import os

from pyspark.sql import functions as F

from rentlens.operators.graph import connected_components
from rentlens.sources.tables import read_table


def test_connected_components_against_union_find(spark):
    edges = [("p1", "h1"), ("p2", "h1"), ("p2", "h2"), ("p3", "h2"), ("p4", "h3"), ("p5", "h4"), ("p5", "h5"), ("p6", "h5")]
    df = spark.createDataFrame(edges, "left string, right string")
    got = {r["left"]: r["label"] for r in connected_components(df).collect()}
    assert got == {"p1": "p1", "p2": "p1", "p3": "p1", "p4": "p4", "p5": "p5", "p6": "p5"}


def _split_feed(spark, items, folder, parts=3):
    # The feed arrives as several files, one micro-batch each, in arrival order.
    bounds = items.approxQuantile("crawl_seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = items
        if lo is not None:
            part = part.filter(F.col("crawl_seq") > lo)
        if hi is not None:
            part = part.filter(F.col("crawl_seq") <= hi)
        part.write.mode("append").parquet(folder)


def test_streamed_amenity_counts_match_batch(spark, sf0001, scratch):
    from rentlens.plans import listing as Lst
    from rentlens.streaming import store as S

    items = read_table(spark, sf0001, "listing_items")
    store = read_table(spark, sf0001, "listing_store")
    feed = os.path.join(scratch, "feed")
    _split_feed(spark, items, feed)
    streamed = S.run_counts_stream(spark, feed, store, os.path.join(scratch, "counts"), files_per_batch=1)
    batch = Lst.amenity_counts(Lst.amenity_dimension(spark, Lst.vocab.AMENITY_LEXICON),
                               Lst.model(spark, sf0001).post_amenity)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_hourly_volume_matches_batch_rule(spark, sf0001, scratch):
    from rentlens.plans import feed as Fd
    from rentlens.streaming import volume as V

    items = read_table(spark, sf0001, "listing_items")
    folder = os.path.join(scratch, "feed")
    _split_feed(spark, items, folder)
    state = V.run_volume(spark, folder, os.path.join(scratch, "vol"), files_per_batch=1)
    streamed = V.hourly_counts(spark.read.parquet(state))
    distinct = Fd.distinct_items(items).select("crawl_seq", "crawled_at", "Posting_id").collect()
    rows = sorted(distinct, key=lambda r: r["crawl_seq"])
    best, flags = None, []
    for r in rows:
        kept = best is None or r["crawled_at"].timestamp() >= best.timestamp() - 6 * 3600
        flags.append((r["crawled_at"].replace(minute=0, second=0, microsecond=0), r["Posting_id"], kept))
        best = r["crawled_at"] if best is None or r["crawled_at"] > best else best
    want = {}
    for hour, pid, kept in flags:
        n, posts, dropped = want.get(hour, (0, set(), 0))
        if kept:
            n += 1
            if pid is not None:
                posts = posts | {pid}
        else:
            dropped += 1
        want[hour] = (n, posts, dropped)
    got = {r["window_start"]: (r["n_items"], r["n_postings"], r["n_dropped"]) for r in streamed.collect()}
    assert got == {h: (n, len(p), d) for h, (n, p, d) in want.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("concat('p', lpad(id, 4, '0')) AS left", "id AS right").union(
        spark.range(299).selectExpr("concat('p', lpad(id + 1, 4, '0'))", "id")
    )
    assert {r["label"] for r in connected_components(edges).select("label").distinct().collect()} == {"p0000"}
