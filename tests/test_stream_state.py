"""Streams that carry state: parts of the store, and corrections of hourly counts."""

import datetime
import os

from pyspark.sql import functions as F
from test_store_upkeep import DAY, items_of, store_of

from rentlens.plans import listing
from rentlens.sources import sinks
from rentlens.streaming import store as S
from rentlens.streaming import volume as V


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_small_batch_rewrites_only_its_parts(spark, scratch):
    base = os.path.join(scratch, "snapshot")
    initial = store_of(spark, *[{"Posting_id": str(i) if i else None} for i in range(200)])
    first = items_of(spark, *[{"Posting_id": str(i), "Title": "first"} for i in range(150, 250)])
    second = items_of(spark, {"Posting_id": "7", "Title": "second", "crawl_seq": 900}, {"Posting_id": None, "Title": "x", "crawl_seq": 901})
    S.merge_batch(spark, base, initial, first, 0, parts=16)
    S.merge_batch(spark, base, initial, second, 1, parts=16)
    assert os.listdir(os.path.join(base, f"v{0:012d}")).count("_SUCCESS") == 1
    written = [d for d in os.listdir(os.path.join(base, f"v{1:012d}")) if d.startswith("part=")]
    assert 1 <= len(written) <= 2
    expected = listing.merge_store(listing.merge_store(initial, first), second)
    assert rows(sinks.read_parts(spark, base).select(expected.columns)) == rows(expected)
    # A replayed batch starts from the same version and gives the same table.
    S.merge_batch(spark, base, initial, second, 1, parts=16)
    assert rows(sinks.read_parts(spark, base).select(expected.columns)) == rows(expected)
    before = sinks.read_parts(spark, base, before=1)
    assert before.filter("Title = 'second'").isEmpty() and before.count() == 250


def crawled(hour):
    return {"Posting_id": "p", "crawled_at": DAY + datetime.timedelta(hours=hour)}


def test_dropped_items_correct_windows_already_emitted(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    batches = [[crawled(0.5), crawled(1.5), crawled(9)], [crawled(0.2), crawled(9.5)], [crawled(9.7)], [crawled(0.1), crawled(30)]]
    found = []
    seq = 0
    for batch in batches:
        made = [{**row, "crawl_seq": (seq := seq + 1)} for row in batch]
        items_of(spark, *made).coalesce(1).write.mode("append").parquet(feed)
        V.run_volume(spark, feed, out)
        found.append({r["window_start"].hour: tuple(r)[1:] for r in V.emitted_windows(spark, out).collect()})
    assert found == [
        {0: (1, 1, 0), 1: (1, 1, 0)},
        {0: (1, 1, 1), 1: (1, 1, 0)},
        {0: (1, 1, 1), 1: (1, 1, 0)},
        {0: (1, 1, 2), 1: (1, 1, 0), 9: (3, 1, 0)},
    ]
    emitted = spark.read.parquet(os.path.join(out, "windows")).groupBy("batch_id").agg(F.count("*").alias("n"))
    assert {r["batch_id"]: r["n"] for r in emitted.collect()} == {0: 2, 1: 1, 3: 2}
