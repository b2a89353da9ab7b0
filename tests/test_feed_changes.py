"""Changes of postings over repeated deliveries, with one shuffle of whole rows."""

import pytest

from rentlens.plans import feed
from rentlens.sources.tables import ITEM_SCHEMA, STORE_SCHEMA, table_path


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture()
def root(spark, scratch):
    """A made-up crawl: posting a is stored, then unchanged and renamed; b is new; items come twice."""
    filler = [{"Posting_id": f"f{i}", "crawl_seq": 100 + i} for i in range(200)]
    items = [
        {"Posting_id": "a", "Title": "old", "crawl_seq": 2},
        {"Posting_id": "a", "Title": "new", "crawl_seq": 3},
        {"Posting_id": "b", "Title": "b", "crawl_seq": 4},
        *filler,
    ]
    store = [{"Posting_id": "a", "Title": "old", "crawl_seq": 1}]
    for name, schema, rows in (("listing_items", ITEM_SCHEMA, items * 2), ("listing_store", STORE_SCHEMA, store)):
        full = [tuple(r.get(f) for f in schema.names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(table_path(scratch, name))
    return scratch


def test_versions_of_items_delivered_twice(spark, root):
    got = feed.listing_versions_history(spark, root)
    assert _exchanges(got) == 1
    rows = {(r["Posting_id"], r["version"]): (r["Title"], r["valid_from_seq"], r["valid_to_seq"]) for r in got.collect()}
    assert len(rows) == 203
    assert rows["a", 1] == ("old", 1, 3) and rows["a", 2] == ("new", 3, None) and rows["b", 1] == ("b", 4, None)


def test_changed_fields_of_items_delivered_twice(spark, root):
    got = feed.listing_field_changes(spark, root)
    assert _exchanges(got) == 1
    assert [tuple(r) for r in got.collect()] == [("a", 3, ["Title"])]


def test_actions_of_items_delivered_twice(spark, root):
    got = feed.merge_action_counts(spark, root)
    # one for the rows, one for the counts
    assert _exchanges(got) == 2
    assert {r["action"]: r["n_items"] for r in got.collect()} == {"insert": 201, "update": 1, "unchanged": 1}
