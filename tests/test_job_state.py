"""Jobs that keep state: a second run goes on from the first or replaces it, with the same result."""

import os

import pytest
from pyspark.sql import functions as F

from rentlens.plans import listing, publish
from rentlens.session import state_path
from rentlens.sources.sinks import latest_version
from rentlens.sources.tables import read_table


def test_store_gets_a_version_only_for_new_items(spark, sf0001, scratch):
    store, items = read_table(spark, sf0001, "listing_store"), read_table(spark, sf0001, "listing_items")
    half = items.approxQuantile("crawl_seq", [0.5], 0.0)[0]
    base = os.path.join(scratch, "versions")
    listing.merge_into_versions(spark, store, items.filter(F.col("crawl_seq") <= half), base)
    merged = listing.merge_into_versions(spark, store, items, base)
    assert latest_version(spark, base)[0] == 1
    again = listing.merge_into_versions(spark, store, items, base)
    assert latest_version(spark, base)[0] == 1
    whole = listing.merge_store(store, items)
    assert merged.count() == again.count() == whole.count() and again.exceptAll(whole).count() == 0


def test_published_tables_are_replaced(spark, sf0001, scratch):
    target = os.path.join(scratch, "tables")
    counts = [sorted(map(tuple, publish.refresh_listing_tables(spark, sf0001, target).collect())) for _ in range(2)]
    assert counts[0] == counts[1]
    assert all(spark.read.parquet(os.path.join(target, name)).count() == n for name, n in counts[1])


def test_state_starts_over_with_another_start_table(spark, scratch):
    start = os.path.join(scratch, "start")
    os.mkdir(start)
    os.utime(start, (1_000, 1_000))
    first = state_path(spark, "job", scratch, start)
    assert first == state_path(spark, "job", scratch + "/", start)
    os.utime(start, (2_000, 2_000))
    assert first != state_path(spark, "job", scratch, start)
