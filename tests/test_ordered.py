"""Bucketed order operators against plain global computations."""

import random

import pandas as pd
from pyspark.sql import functions as F

from rentlens.operators.ordered import (
    cumulative_sum,
    dense_sequence,
    forward_fill,
    in_buckets,
    number_and_next,
    plan_buckets,
    previous_in_group,
    running_max_before,
)


def test_forward_fill_example(spark):
    df = spark.createDataFrame(
        [(1, None), (2, 2), (3, None), (4, None), (5, 3), (6, None)], "seq long, v int"
    )
    for width in (1, 2, 100):
        got = forward_fill(df, ["v"], ["seq"], rows_per_bucket=width).orderBy("seq")
        assert [r["v"] for r in got.collect()] == [None, 2, 2, 2, 3, 3]


def test_forward_fill_matches_pandas(spark):
    rng = random.Random(3)
    rows = [(i * 7 + rng.randint(0, 3), rng.choice([None, None, 1, 2, 3]), rng.choice([None, 5, 6]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, a int, b int")
    want = pd.DataFrame(rows, columns=["seq", "a", "b"]).sort_values("seq")
    want[["a", "b"]] = want[["a", "b"]].ffill()
    for width in (1, 17, 1000):
        got = forward_fill(df, ["a", "b"], ["seq"], rows_per_bucket=width).orderBy("seq").toPandas()
        assert got["a"].fillna(-1).tolist() == want["a"].fillna(-1).astype(int).tolist()
        assert got["b"].fillna(-1).tolist() == want["b"].fillna(-1).astype(int).tolist()


def test_dense_sequence_matches_global_row_number(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(10_000), 300)
    df = spark.createDataFrame([(s, f"p{s}") for s in seqs], "seq long, pid string")
    for width in (1, 13, 10_000):
        got = dense_sequence(df, ["seq", "pid"], "r", start=100, rows_per_bucket=width)
        ranks = {r["seq"]: r["r"] for r in got.collect()}
        assert ranks == {s: 100 + i for i, s in enumerate(sorted(seqs))}


def test_previous_in_group_with_hot_key(spark):
    rng = random.Random(9)
    rows = [(i, "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None]), i * 10) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = previous_in_group(df, ["k"], "seq", ["v"], "prev", rows_per_bucket=7)
    prev = {r["seq"]: (r["prev"]["v"] if r["prev"] else None) for r in got.collect()}
    last = {}
    for seq, k, v in rows:
        assert prev[seq] == last.get(k), seq
        last[k] = v


def test_running_max_and_keyed_cumsum(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 1000), rng.choice(["x", "y"])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, v long, k string")
    got = {r["seq"]: r["m"] for r in running_max_before(df, "v", ["seq"], "m", rows_per_bucket=9).collect()}
    best = None
    for seq, v, _ in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)
    cs = cumulative_sum(df, F.col("v"), ["seq"], "c", rows_per_bucket=9, keys=["k"])
    got = {r["seq"]: r["c"] for r in cs.collect()}
    run = {}
    for seq, v, k in rows:
        run[k] = run.get(k, 0) + v
        assert got[seq] == run[k]


def test_number_and_next_with_hot_key(spark):
    rng = random.Random(13)
    rows = [(i * 3, "hot" if rng.random() < 0.5 else rng.choice(["a", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string")
    got = {r["seq"]: (r["n"], r["nx"]) for r in number_and_next(df, ["k"], "seq", "n", "nx", rows_per_bucket=11).collect()}
    by_key = {}
    for seq, k in rows:
        by_key.setdefault(k, []).append(seq)
    for k, seqs in by_key.items():
        for i, seq in enumerate(seqs):
            assert got[seq] == (i + 1, seqs[i + 1] if i + 1 < len(seqs) else None)


def test_buckets_follow_the_data(spark):
    """Half the values near 1, half near 10^12, and one key with a third of the rows."""
    rows = [(i if i % 2 else 10**12 + i, "hot" if i % 3 == 0 else f"k{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "seq long, k string")
    plan = plan_buckets(df, "seq", rows_per_bucket=300)
    sizes = df.groupBy(plan.expr().alias("b")).agg(F.count("*").alias("n"), F.count_if(F.col("k") == "hot").alias("hot"))
    sizes = sizes.collect()
    assert len(sizes) == plan.n_buckets == 20
    assert max(r["n"] for r in sizes) <= 2 * 300
    assert all(r["hot"] for r in sizes)


def test_buckets_keep_order_with_ties_nulls_and_no_rows(spark):
    df = spark.createDataFrame([(v,) for v in [None, 5, 5, 5, 5, 5, 1, -3, 9, None]], "seq long")
    plan = plan_buckets(df, "seq", rows_per_bucket=1)
    got = df.select("seq", plan.expr().alias("b")).collect()
    rows = sorted(got, key=lambda r: (r["seq"] is not None, r["seq"] or 0))
    assert [r["b"] for r in rows] == sorted(r["b"] for r in rows)
    assert len({r["b"] for r in got if r["seq"] == 5}) == 1
    assert plan_buckets(df.filter("seq > 100"), "seq").n_buckets == 1


def test_sampled_cuts_keep_buckets_even(spark):
    # Half of the rows lie in a hundredth of the range.
    df = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, F.col("id") / 100).otherwise(F.col("id")).cast("long").alias("seq"))
    plan = plan_buckets(df, "seq", rows_per_bucket=20_000)
    sizes = [r["count"] for r in df.groupBy(plan.expr().alias("b")).count().collect()]
    assert len(sizes) == plan.n_buckets == 20
    assert max(sizes) < 30_000 and min(sizes) > 10_000


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_large_keys_are_split_and_steps_share_a_shuffle(spark):
    rng = random.Random(17)
    small = [(i * 2, rng.choice([None, *(f"k{j}" for j in range(300))]), i % 7) for i in range(2000)]
    mixed = [(seq, "large" if rng.random() < 0.4 else k, v) for seq, k, v in small]
    for rows, large_keys in ((small, 0), (mixed, 1)):
        df = spark.createDataFrame(rows, "seq long, k string, v int")
        plan = plan_buckets(df, "seq", rows_per_bucket=200, keys=["k"])
        assert len(plan.large_keys) == large_keys and plan.n_buckets == 10
        steps = previous_in_group(in_buckets(df, ["k"], plan), ["k"], "seq", ["v"], "prev", buckets=plan)
        steps = number_and_next(steps, ["k"], "seq", "n", "nx", buckets=plan)
        if not large_keys:
            assert _exchanges(steps) == 1
        by_key = {}
        for seq, k, v in rows:
            by_key.setdefault(k, []).append((seq, v))
        want = {
            s[i][0]: (s[i - 1][1] if i else None, i + 1, s[i + 1][0] if i + 1 < len(s) else None)
            for s in by_key.values()
            for i in range(len(s))
        }
        got = [(r["seq"], (r["prev"] and r["prev"]["v"], r["n"], r["nx"])) for r in steps.collect()]
        assert len(got) == len(want) and dict(got) == want
