"""Archive, repair, address groups and search index: reference SQL and made-up cases."""

import datetime
import unicodedata

import pytest
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.plans import archive, houses, search
from rentlens.sources import sinks
from rentlens.sources.tables import ITEM_SCHEMA, STORE_SCHEMA

DAY = datetime.datetime(2026, 1, 1)


def table(spark, schema, rows):
    """Made-up rows that name only some columns."""
    empty = {"Describe": [], "crawled_at": DAY, "source_url": ""}
    return spark.createDataFrame([tuple((empty | r).get(f.name) for f in schema) for r in rows], schema)


def store_of(spark, *rows):
    return table(spark, STORE_SCHEMA, [{"doc_id": f"{i + 1:024x}", "crawl_seq": i, "first_seq": i, **r} for i, r in enumerate(rows)])


def items_of(spark, *rows):
    return table(spark, ITEM_SCHEMA, [{"crawl_seq": 100 + i, **r} for i, r in enumerate(rows)])


def expired_of(spark, **days):
    return spark.createDataFrame([(p, DAY + datetime.timedelta(days=d)) for p, d in days.items()], "Posting_id string, expired_at timestamp")


def current(spark, base):
    return spark.read.parquet(f"{sinks.latest_version(spark, base)[1]}/store")


def ids(df):
    return sorted((r["Posting_id"] for r in df.collect()), key=str)


def test_archive_survives_a_stop_and_repeats_nothing(spark, scratch, monkeypatch):
    base = f"{scratch}/archive"
    store = store_of(spark, {"Posting_id": "a"}, {"Posting_id": "b"}, {"Posting_id": None})
    items = items_of(
        spark,
        {"Posting_id": "b", "Title": "new", "crawled_at": DAY + datetime.timedelta(days=3)},
        {"Posting_id": "c", "crawled_at": DAY + datetime.timedelta(days=9)},
    )
    expired = expired_of(spark, a=5, b=5, c=5)
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped before the log entry")

        m.setattr(sinks, "_log_version", stop)
        with pytest.raises(RuntimeError):
            archive.archive_ended(spark, store, items, expired, base)
    assert sinks.latest_version(spark, base) is None

    first = archive.archive_ended(spark, store, items, expired, base)
    assert ids(first) == ["a", "b"] and ids(current(spark, base)) == [None, "c"]
    assert {r["Title"] for r in first.collect()} == {None, "new"}
    again = archive.archive_ended(spark, store, items, expired, base)
    assert again.exceptAll(first).isEmpty() and again.count() == 2
    assert ids(current(spark, base)) == [None, "c"]

    # Back online: it returns to the store as the document it was.
    more = items.unionByName(items_of(spark, {"Posting_id": "a", "crawl_seq": 200, "crawled_at": DAY + datetime.timedelta(days=20)}))
    assert ids(archive.archive_ended(spark, store, more, expired, base)) == ["a", "b"]
    back = {r["Posting_id"]: r["doc_id"] for r in current(spark, base).collect()}
    assert set(back) == {None, "a", "c"} and back["a"] == f"{1:024x}"


def test_restored_fields_come_from_the_latest_state_that_has_them(spark):
    store = store_of(spark, {"Posting_id": "a", "Title": "old", "City": "x", "Describe": ["text"]}, {"Posting_id": None, "Title": "t"})
    items = items_of(
        spark,
        {"Posting_id": "a", "Title": "newer", "Ward": ""},
        {"Posting_id": "a", "View": "7"},
        {"Posting_id": None, "View": "1"},
        {"Posting_id": "b"},
    )
    merged = archive.L.merge_store(store, items)
    found = {r["Posting_id"]: r.asDict() for r in archive.restore_erased(merged, store, items).collect()}
    a = found["a"]
    assert (a["Title"], a["City"], a["Ward"], a["View"], a["Describe"]) == ("newer", "x", "", "7", ["text"])
    assert a["restored"] == ["City", "Describe", "Title", "Ward"]
    assert found[None]["Title"] is None and found[None]["restored"] == []
    assert found["b"]["restored"] == []


def test_one_address_in_several_spellings(spark):
    name = "12 Đường Trần Hưng Đạo, Phường 5"
    rows = [
        ("H1000", name), ("H999", unicodedata.normalize("NFD", name).upper()), ("H1001", "12  trần hưng đạo,phường 5 "),
        ("H1002", "12/3 Trần Hưng Đạo, 5"), ("H1003", "12 3 Trần Hưng Đạo, 5"), ("H1004", None), ("H1005", None),
        ("H1006", "phường ,"), ("H1007", ","),
    ]
    made = [(h, a, "Phường 5", "Quận 1", "Huế") for h, a in rows] + [("H1", name, None, "1", "Huế"), ("H2", name, "", "1", "Huế")]
    house = spark.createDataFrame(made, "house_id string, address string, ward string, district string, city string")
    found = {r[0]: (r[1], r[2]) for r in houses.link_addresses(house).collect()}
    assert {h: found[h] for h in ("H999", "H1000", "H1001")} == dict.fromkeys(("H999", "H1000", "H1001"), ("H999", 3))
    assert all(found[h] == (h, 1) for h in found if h not in ("H999", "H1000", "H1001"))
    assert len(found) == len(made)


def test_index_ignores_case_separators_and_composition(spark):
    posts = [
        ("1", "Nhà ĐẸP", "đẹp-đẹp; của"), ("2", None, unicodedata.normalize("NFD", "nhà") + " rộng 50m2"),
        ("3", None, ""), (None, "nhà", "nhà"),
    ]
    post = spark.createDataFrame(posts, "post_id string, title string, content string")
    found = {(r["word"], r["post_id"]): r["n"] for r in search.index_posts(post).collect()}
    assert found == {("nhà", "1"): 1, ("đẹp", "1"): 3, ("nhà", "2"): 1, ("rộng", "2"): 1, ("50m2", "2"): 1}
    weights = {(r["word"], r["post_id"]): r["weight"] for r in search.index_posts(post).collect()}
    assert weights["đẹp", "1"] > weights["nhà", "1"] and weights["nhà", "2"] > weights["nhà", "1"]
    assert search.index_posts(post.filter(F.lit(False))).count() == 0
    assert "của" in vocab.STOP_WORDS
