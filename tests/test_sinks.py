"""Publishing round trips: Parquet folders and an in-process JDBC database."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rentlens.plans import listing, publish
from rentlens.sources.sinks import commit_version, latest_version, publish_tables, version_before
from rentlens.sources.tables import read_table


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_refresh_publishes_parents_first_and_is_repeatable(spark, sf0001, scratch):
    snap = listing.snapshot(spark, sf0001)
    target = os.path.join(scratch, "tables")
    first, loaded = publish.refresh(spark, snap, target, os.path.join(scratch, "s1"))
    assert [t for t, _ in first] == publish.TABLE_ORDER
    assert loaded == snap.count()
    copies = {t: spark.read.parquet(os.path.join(target, t)).cache() for t in publish.TABLE_ORDER}
    for t in copies.values():
        t.count()
    again, _ = publish.refresh(spark, snap, target, os.path.join(scratch, "s2"))
    assert first == again
    for t in publish.TABLE_ORDER:
        assert _same(spark.read.parquet(os.path.join(target, t)), copies[t])
    checks = spark.read.parquet(os.path.join(scratch, "s2", "checks", "not_null"))
    assert checks.filter((F.col("table_name") == "post_amenity") & (F.col("n_null") > 0)).count() == 0


def test_jdbc_round_trip(spark, sf0001):
    m = listing.model(spark, sf0001)
    tables = [("house", m.house), ("amenity", m.amenity), ("post", m.post), ("post_amenity", m.post_amenity)]
    url = f"jdbc:derby:memory:rentlens_{uuid.uuid4().hex[:8]};create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    counts = publish_tables(tables, url, fmt="jdbc", options=options)
    for (name, df), (written_name, n) in zip(tables, counts):
        back = spark.read.format("jdbc").options(url=url, dbtable=name, **options).load()
        assert written_name == name and n == df.count() == back.count()
        assert _same(back.select(*df.columns), df)


def test_snapshot_versions(spark, scratch):
    base = os.path.join(scratch, "versions")
    assert latest_version(spark, base) is None
    commit_version(spark, spark.range(3), base, 0)
    commit_version(spark, spark.range(5), base, 1)
    commit_version(spark, spark.range(5), base, 1)
    v, path = latest_version(spark, base)
    assert v == 1 and spark.read.parquet(path).count() == 5
    assert version_before(spark, base, 1)[0] == 0


def test_scan_documents_reads_json_store_with_fixed_schema(spark, sf0001, scratch):
    from rentlens.sources.tables import STORE_SCHEMA, scan_documents

    store = read_table(spark, sf0001, "listing_store")
    path = os.path.join(scratch, "store_json")
    store.write.mode("overwrite").json(path)
    back = scan_documents(spark, path, fmt="json", schema=STORE_SCHEMA)
    assert back.schema == STORE_SCHEMA
    assert _same(back, store)


def test_a_tag_without_amenity_fails_before_publishing(spark, sf0001, scratch, monkeypatch):
    snap = listing.snapshot(spark, sf0001)
    target = os.path.join(scratch, "out")
    publish.refresh(spark, snap, target, os.path.join(scratch, "s1"))
    before = {t: spark.read.parquet(os.path.join(target, t)).inputFiles() for t in publish.TABLE_ORDER}

    bridge = spark.read.parquet(os.path.join(target, "post_amenity"))
    used = bridge.first()["amenity_name"]
    whole = listing.amenity_dimension
    monkeypatch.setattr(listing, "amenity_dimension", lambda *a: whole(*a).filter(F.col("amenity_name") != used))
    with pytest.raises(Exception, match="post_amenity"):
        publish.refresh(spark, snap, target, os.path.join(scratch, "s2"))
    assert before == {t: spark.read.parquet(os.path.join(target, t)).inputFiles() for t in publish.TABLE_ORDER}
