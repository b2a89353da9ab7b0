"""The shuffle into shards: a permutation in both directions, even shards, stable places."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import shards


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 65, 1000, 4097])
def test_permutation_hits_every_number_once_and_reverses(size):
    p = shards.Permutation(size, seed=5)
    out = p(np.arange(size))
    assert sorted(out.tolist()) == list(range(size))
    assert (p.inverse(out) == np.arange(size)).all()


def test_permutation_depends_on_the_seed_and_leaves_no_order():
    n = 10_000
    a, b = (shards.Permutation(n, seed=s)(np.arange(n)) for s in (1, 2))
    assert (a == b).mean() < 0.01
    assert abs(np.corrcoef(a, np.arange(n))[0, 1]) < 0.05
    assert abs(np.corrcoef(a[1:], a[:-1])[0, 1]) < 0.05


def test_permutation_rejects_values_outside():
    with pytest.raises(ValueError):
        shards.Permutation(10)(np.array([10]))


def _places(df):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in df.collect()}


def test_places_are_those_of_the_permutation_however_rows_are_stored(spark):
    docs = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = _places(shards.shuffle(docs, 7, seed=3, rows_per_bucket=100))
    moved = shards.Permutation(1000, seed=3)(np.arange(1000))
    assert found == {3 * k: (int(p) % 7, int(p) // 7) for k, p in enumerate(moved)}
    assert _places(shards.shuffle(docs.repartition(5, "text"), 7, seed=3)) == found


def test_shards_are_even_and_slots_gapless_with_odd_rows(spark):
    rows = [(i % 50 if i % 3 else None, None if i % 5 else "x", i % 2) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = shards.shuffle(docs, 8, rows_per_bucket=60)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    slots = {}
    for r in found.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [62] * 4 + [63] * 4
    assert shards.shuffle(docs.limit(0), 8).count() == 0


def test_written_parts_hold_the_rows_in_slot_order(spark, scratch):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("words").alias("text"))
    shuffled = shards.shuffle(docs, 4)
    shards.write_shards(shuffled, f"{scratch}/shards", rows_per_file=20)
    part = [r["slot"] for r in spark.read.parquet(f"{scratch}/shards/shard=2/part=1").collect()]
    assert part == list(range(20, 40))
    back = spark.read.parquet(f"{scratch}/shards").select("doc_id", "shard", "slot")
    assert back.exceptAll(shuffled.select("doc_id", "shard", "slot")).isEmpty() and back.count() == 200
