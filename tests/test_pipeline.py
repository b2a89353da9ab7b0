"""The listing pipeline against reference SQL, plus merge and stream invariants."""

import datetime
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.operators.latest import upsert_latest
from rentlens.plans import feed, listing, oracles, publish
from rentlens.sources.tables import read_table
from rentlens.streaming.store import current_snapshot, run_store_stream

TABLES = ["listing_items", "listing_store", "detail_pages", "index_pages", "seen_links"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.sql(sql).fetchall()


CASES = [
    ("upsert_listing_store", "store_snapshot"),
    ("clean_listings", "clean_listings"),
    ("house_table", "house_table"),
    ("post_table", "post_table"),
    ("description_trigrams", "description_trigrams"),
    ("tag_listing_amenities", "tag_listing_amenities"),
    ("post_amenity_table", "post_amenity_table"),
    ("amenity_mention_counts", "amenity_mention_counts"),
    ("post_wide", "post_wide"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf001, job, sql):
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(listing, job)(spark, sf001).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in _duck(sf001, oracles.oracle(sql)))
    assert got == want


def test_upsert_example_and_idempotence(spark):
    fields = list(vocab.RAW_FIELDS)
    cols = ", ".join(f"{f} {'array<string>' if f == 'Describe' else 'string'}" for f in fields)

    def item(seq, pid, title):
        row = {f: None for f in fields}
        row.update(Posting_id=pid, Title=title, Describe=[])
        return (seq, *[row[f] for f in fields])

    items = spark.createDataFrame(
        [item(1, "a", "x"), item(2, None, "y"), item(3, "a", None), item(4, None, "z"), item(4, None, "z")],
        f"crawl_seq long, {cols}",
    )
    once = upsert_latest(None, items, "Posting_id", "crawl_seq", fields)
    rows = {r["Posting_id"]: r for r in once.collect()}
    assert rows["a"]["Title"] is None and rows["a"]["first_seq"] == 1
    assert rows[None]["Title"] == "z" and rows[None]["first_seq"] == 2
    twice = upsert_latest(once, items, "Posting_id", "crawl_seq", fields)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_every_post_gets_one_house(spark, sf001):
    post = listing.post_table(spark, sf001)
    assert post.filter(F.col("house_id").isNull()).count() == 0
    assert post.count() == listing.clean_listings(spark, sf001).count()


def test_quality_reports_find_seeded_violations(spark):
    house = spark.createDataFrame([("H1",), ("H1",), (None,)], "house_id string")
    post = spark.createDataFrame([("p1", "H1"), ("p2", "H9"), ("p3", None)], "post_id string, house_id string")
    amenity = spark.createDataFrame([("A1",)], "amenity_id string")
    bridge = spark.createDataFrame([("p1", "A1"), ("p7", "A2")], "post_id string, amenity_id string")
    tables = {"house": house, "post": post, "amenity": amenity, "post_amenity": bridge}
    pk = {(r[0], r[1]): r[2] for r in publish.pk_report(tables).collect()}
    assert pk == {("house", "H1"): 2, ("house", "NULL"): 1}
    fk = {(r[0], r[1]): r[2] for r in publish.fk_report(tables).collect()}
    assert fk == {("post_house", "H9"): 1, ("post_amenity_post", "p7"): 1, ("post_amenity_amenity", "A2"): 1}


def test_stream_store_equals_batch_across_batches_and_restart(spark, sf0001, scratch):
    items = read_table(spark, sf0001, "listing_items")
    store = read_table(spark, sf0001, "listing_store")
    feed = os.path.join(scratch, "feed")
    # The feed arrives as several files, one micro-batch each.
    parts = items.withColumn("_part", F.pmod(F.col("crawl_seq"), F.lit(3)))
    for p in range(3):
        parts.filter(F.col("_part") == p).drop("_part").write.mode("append").parquet(feed)
    out = os.path.join(scratch, "stream")
    run_store_stream(spark, feed, store, out, files_per_batch=1)
    # A second run over the same folder resumes from its checkpoint.
    items.limit(5).write.mode("append").parquet(feed)
    run_store_stream(spark, feed, store, out, files_per_batch=1)
    streamed = current_snapshot(spark, out, store)
    batch = listing.merge_store(store, items)
    assert streamed.count() == batch.count()
    # Every column agrees except the ids minted for new keys, which only
    # have to be unique and different from the stored ones.
    assert streamed.drop("doc_id").exceptAll(batch.drop("doc_id")).count() == 0
    stored_ids = {r[0] for r in store.select("doc_id").collect()}
    known = {r[0]: r[1] for r in store.select("Posting_id", "doc_id").collect()}
    ids = streamed.select("Posting_id", "doc_id").collect()
    assert len({r[1] for r in ids}) == len(ids)
    for pid, doc_id in ids:
        if pid in known:
            assert doc_id == known[pid]
        else:
            assert doc_id not in stored_ids


def _with_house_attributes(spark, folder):
    """Every published post with its house's attributes in place of the id, and every other table."""
    read = {t: spark.read.parquet(os.path.join(folder, t)) for t in publish.TABLE_ORDER}
    assert read["house"].count() == read["house"].select("house_id").distinct().count()
    posts = read["post"].join(read["house"], "house_id", "left").drop("house_id")
    return {"post": posts, "house": read["house"].drop("house_id"), "amenity": read["amenity"], "post_amenity": read["post_amenity"]}


def _assert_same_tables(spark, one, other):
    one, other = _with_house_attributes(spark, one), _with_house_attributes(spark, other)
    for table in one:
        assert one[table].count() == other[table].count(), table
        assert one[table].exceptAll(other[table].select(one[table].columns)).count() == 0, table


def test_incremental_refresh_equals_full_rebuild(spark, sf0001, scratch):
    from rentlens.plans import incremental
    from rentlens.sources.sinks import latest_version

    store = read_table(spark, sf0001, "listing_store")
    items = read_table(spark, sf0001, "listing_items")
    base = os.path.join(scratch, "inc")

    incremental.refresh_changed(spark, listing.merge_store(store, items.limit(0)), base)
    first = latest_version(spark, base)[1]
    full = os.path.join(scratch, "full_store")
    publish.refresh(spark, listing.merge_store(store, items.limit(0)), full, os.path.join(scratch, "stage_store"))
    for table in publish.TABLE_ORDER:
        a, b = (spark.read.parquet(os.path.join(p, table)) for p in (first, full))
        assert a.count() == b.count() and a.exceptAll(b.select(a.columns)).count() == 0, table

    changes = incremental.changed_documents(store, items)
    incremental.refresh_changed(spark, changes, base)
    second = latest_version(spark, base)[1]
    full = os.path.join(scratch, "full")
    publish.refresh(spark, listing.merge_store(store, items), full, os.path.join(scratch, "stage"))
    _assert_same_tables(spark, second, full)
    # A house that is still there keeps its id.
    ids = [{tuple(r[1:]): r[0] for r in spark.read.parquet(os.path.join(p, "house")).collect()} for p in (first, second)]
    assert set(ids[0]) & set(ids[1])
    assert all(ids[0][h] == ids[1][h] for h in set(ids[0]) & set(ids[1]))
    # The same changes once more change nothing.
    assert [n for _, _, n in incremental.refresh_changed(spark, changes, base)] == [0, 0, 0, 0]


def test_refresh_recomputes_only_what_a_change_reaches(spark, sf0001, scratch):
    from rentlens.plans import incremental
    from rentlens.sources.sinks import latest_version

    store = listing.merge_store(read_table(spark, sf0001, "listing_store"), read_table(spark, sf0001, "listing_items")).checkpoint()
    base = os.path.join(scratch, "inc")
    incremental.refresh_changed(spark, store, base)
    # Made-up changes: about one posting in a hundred gets more rooms, or loses its district.
    top = store.agg(F.max("crawl_seq")).first()[0]
    some = store.filter("pmod(xxhash64(Posting_id), 100) = 7")
    some = some.withColumn("Bedrooms", F.lit("77 PN")).withColumn("crawl_seq", F.lit(top + 1))
    some = some.withColumn("District", F.when(F.xxhash64("Posting_id") % 3 != 0, F.col("District"))).checkpoint()
    assert some.count() > 2
    counts = incremental.refresh_changed(spark, some, base)
    assert all(n < rows / 10 for table, rows, n in counts if table != "amenity")
    changed = store.join(some, "Posting_id", "left_anti").unionByName(some)
    full = os.path.join(scratch, "full")
    publish.refresh(spark, changed, full, os.path.join(scratch, "stage"))
    _assert_same_tables(spark, latest_version(spark, base)[1], full)
