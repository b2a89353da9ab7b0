"""Order-dependent operators that never put a whole table or key in one task.

A window without ``partitionBy`` (a running fill over the whole table, a
dense id sequence) or partitioned by one hot key (a posting re-crawled
millions of times) makes Spark send every affected row to a single task.
These operators split the order into value buckets instead:

1. quantiles of a sample of the order column cut it into buckets of about
   ``rows_per_bucket`` rows, wherever the values lie;
2. the window runs inside each bucket (or each key and bucket);
3. a per-bucket summary, one row per bucket, carries state across bucket
   boundaries through a window over that small table;
4. the carried value is joined back and combined with the in-bucket result.

Buckets come from the order values, not from partition ids, so task retries
and different partition counts give the same answer. Any bucket plan gives
the same result; it only decides how evenly work is spread. A caller that
chains several operators over one order can plan the buckets once, from a
cheap column scan, and pass them in, instead of letting each operator run a
statistics pass over its (possibly expensive) input.

Few keys are large. Where the buckets are planned for keys, only the large ones
are split into buckets; all rows of any other key meet in one task by the key
alone, so whole rows are shuffled once and nothing is carried for them.
The summary has at most
``count / rows_per_bucket + 1`` rows per key, a bound known before it is
built; only a summary of proven small size is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
SAMPLE_PER_BUCKET = 100
# A bucket summary with at most this many rows is broadcast to the join.
BROADCAST_SUMMARY_ROWS = 200_000
# A key with more than this share of a bucket's rows is split into buckets.
LARGE_KEY_SHARE = 1 / 8

_BUCKET = "_bucket"
# The bucket of all rows whose key is not split.
_WHOLE = -1


def _constant_array(values: Sequence[int | float], kind: str) -> Column:
    """A constant array from one literal, which Catalyst folds once per query however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


@dataclass(frozen=True)
class Buckets:
    """Buckets over an integral order column: each begins at one of ``cuts``, the first before them.

    ``large_keys`` holds the hashes of the keys that are split into buckets; None splits every key.
    """

    column: str
    cuts: tuple[int, ...] = ()
    large_keys: tuple[int, ...] | None = None

    @property
    def n_buckets(self) -> int:
        return len(self.cuts) + 1

    def expr(self) -> Column:
        """The bucket number of each row: how many cuts are at or below its value.

        A binary search over the cuts, so that many buckets cost little more
        than few. NULL sorts first and falls into the first bucket.
        """
        if not self.cuts:
            return F.lit(0)
        cuts = _constant_array(self.cuts, "bigint")
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.cuts).bit_length()))])
        value = F.col(self.column)
        return F.aggregate(
            steps,
            F.lit(0),
            lambda below, step: F.when(F.get(cuts, below + step - 1) <= value, below + step).otherwise(below),
        )


def in_buckets(df: DataFrame, keys: Sequence[str], buckets: Buckets) -> DataFrame:
    """``df`` with the bucket of each row, for operators that work per key.

    They keep a bucket column that is there already, so several of them over the
    same keys share one shuffle.
    """
    if _BUCKET in df.columns:
        return df
    if buckets.large_keys is None:
        return df.withColumn(_BUCKET, buckets.expr())
    # Equal hashes of two keys only split one more key.
    large = F.xxhash64(*keys).isin(*buckets.large_keys)
    return df.withColumn(_BUCKET, F.when(large, buckets.expr()).otherwise(_WHOLE))


def plan_buckets(
    df: DataFrame,
    column: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    keys: Sequence[str] = (),
) -> Buckets:
    """Choose buckets of about equally many rows over the integral column ``column`` of ``df``.

    Two small aggregates over that column: the row count, then quantiles of a
    random sample of about :data:`SAMPLE_PER_BUCKET` rows per bucket; only the
    cuts reach the driver. So the one task that merges the quantiles sees values
    in proportion to the buckets, not to the rows, and buckets differ in size
    by a tenth or so. There are at least as many
    buckets as the cluster has cores (when there are that many rows), so a
    small input still runs in parallel and leaves its output spread for the
    steps after it; large inputs get one bucket per ``rows_per_bucket`` rows.

    With ``keys``, for operators that work per key, a third aggregate counts the
    rows of each key, and only keys with more than :data:`LARGE_KEY_SHARE` of a
    bucket's rows are split: at most ``n_buckets / LARGE_KEY_SHARE`` of them.
    """
    n = df.agg(F.count(column)).first()[0]
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n / rows_per_bucket), min(cores, n))
    if n_buckets < 2:
        return Buckets(column, large_keys=() if keys else None)
    shares = _constant_array([i / n_buckets for i in range(1, n_buckets)], "double")
    values = df.select(column)
    # A small table is read whole: its sample could be too uneven, or empty.
    if n > 2 * SAMPLE_PER_BUCKET * n_buckets and n > 10_000:
        values = values.sample(SAMPLE_PER_BUCKET * n_buckets / n, seed=0)
    # An error of at most a twentieth of a bucket at either end.
    cuts = values.agg(F.percentile_approx(column, shares, max(10_000, 20 * n_buckets))).first()[0]
    large = None
    if keys:
        sizes = df.groupBy(F.xxhash64(*keys).alias("key")).count()
        large = tuple(r["key"] for r in sizes.filter(F.col("count") > LARGE_KEY_SHARE * n / n_buckets).collect())
    return Buckets(column, tuple(sorted(set(cuts or ()))), large)


def _join_summary(df: DataFrame, summary: DataFrame, on: list[str], n_rows: int) -> DataFrame:
    if n_rows <= BROADCAST_SUMMARY_ROWS:
        summary = F.broadcast(summary)
    return df.join(summary, on=on, how="left")


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Fill each NULL in ``columns`` with the nearest earlier non-null value.

    "Earlier" is the global order ``order`` (a unique ordering; its first
    column must be integral and drives the buckets). Columns are filled
    independently; NULLs before a column's first value stay NULL.
    """
    buckets = buckets or plan_buckets(df, order[0], rows_per_bucket)
    ordering = F.struct(*[F.col(c) for c in order])
    with_b = df.withColumn(_BUCKET, buckets.expr())
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = with_b.select(
        "*",
        *[F.last(c, ignorenulls=True).over(inside).alias(f"_in_{c}") for c in columns],
    )
    last_per_bucket = with_b.groupBy(_BUCKET).agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}")
            for c in columns
        ]
    )
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_bucket.select(
        _BUCKET,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
    )
    joined = _join_summary(filled, carry, [_BUCKET], buckets.n_buckets)
    out = joined.select(
        *[
            F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
    return out


def cumulative_sum(
    df: DataFrame,
    value: Column,
    order: Sequence[str],
    alias: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    keys: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``alias``: the running sum of ``value`` in ``order``, per group of ``keys``.

    The sum includes the current row. ``order`` must be unique within a group
    and its first column integral. With no ``keys`` the sum runs over the whole
    table; NULL keys form one group.
    """
    keys = list(keys)
    buckets = buckets or plan_buckets(df, order[0], rows_per_bucket)
    with_b = df.withColumn(_BUCKET, buckets.expr()).withColumn("_v", value)
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = with_b.withColumn("_run", F.sum("_v").over(inside))
    totals = with_b.groupBy(*keys, _BUCKET).agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _BUCKET, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    if keys:
        cond = [running[k].eqNullSafe(offsets[k]) for k in keys] + [
            running[_BUCKET] == offsets[_BUCKET]
        ]
        joined = running.join(offsets, on=cond, how="left")
    else:
        joined = _join_summary(running, offsets, [_BUCKET], buckets.n_buckets)
    return joined.select(
        *[running[c] for c in df.columns],
        (offsets["_offset"] + running["_run"]).alias(alias),
    )


def dense_sequence(
    df: DataFrame,
    order: Sequence[str],
    alias: str,
    start: int = 0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the unique global order ``order``."""
    out = cumulative_sum(df, F.lit(1).cast("long"), order, alias, rows_per_bucket, buckets=buckets)
    return out.withColumn(alias, F.col(alias) + F.lit(start - 1))


def running_max_before(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    alias: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``alias``: the greatest ``value`` among rows strictly earlier in ``order``."""
    buckets = buckets or plan_buckets(df, order[0], rows_per_bucket)
    with_b = df.withColumn(_BUCKET, buckets.expr())
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running = with_b.withColumn("_in", F.max(value).over(inside))
    maxima = with_b.groupBy(_BUCKET).agg(F.max(value).alias("_bmax"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(_BUCKET, F.max("_bmax").over(before).alias("_carry"))
    joined = _join_summary(running, carry, [_BUCKET], buckets.n_buckets)
    return joined.select(
        *[F.col(c) for c in df.columns], F.greatest("_in", "_carry").alias(alias)
    )


def neighbour_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    values: Sequence[str],
    alias: str = "prev",
    following: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``alias``: a struct of ``values`` from the adjacent row of the same key.

    The previous row (or, with ``following``, the next one) in ``order``
    among rows with equal ``keys`` (NULL keys form one group; no keys means
    the whole table); NULL at the key's first (last) row. ``order`` is unique
    within a key and its first column is integral.

    A key holding a third of all rows is still spread over many tasks: its lag or
    lead runs per bucket, and each of its buckets also gets a copy of the edge row
    of the bucket next to it, which is dropped afterwards.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    buckets = buckets or plan_buckets(df, order[0], rows_per_bucket, keys)
    rows = in_buckets(df, keys, buckets).withColumn("_copy", F.lit(False))
    if buckets.large_keys != ():
        carried = [c for c in dict.fromkeys([*order, *values]) if c not in keys]
        edge = (F.min_by if following else F.max_by)(F.struct(*carried), F.struct(*order))
        edges = rows.filter(F.col(_BUCKET) != _WHOLE).groupBy(*keys, _BUCKET).agg(edge.alias("_edge"))
        by_key = Window.partitionBy(*keys).orderBy(_BUCKET)
        beside = (F.lag if following else F.lead)(_BUCKET).over(by_key)
        copies = edges.select(*keys, "_edge.*", beside.alias(_BUCKET), F.lit(True).alias("_copy"))
        rows = rows.unionByName(copies.filter(F.col(_BUCKET).isNotNull()), allowMissingColumns=True)
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    step = (F.lead if following else F.lag)(F.struct(*values)).over(inside)
    return rows.withColumn(alias, step).filter(~F.col("_copy")).select(*df.columns, alias)


def previous_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    values: Sequence[str],
    alias: str = "prev",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """The previous row's ``values`` per key; see :func:`neighbour_in_group`."""
    return neighbour_in_group(df, keys, order, values, alias, False, rows_per_bucket, buckets)


def next_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    values: Sequence[str],
    alias: str = "next",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """The next row's ``values`` per key; see :func:`neighbour_in_group`."""
    return neighbour_in_group(df, keys, order, values, alias, True, rows_per_bucket, buckets)


def number_and_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    number_alias: str,
    next_alias: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its key, and the next row's ``order``.

    One bucketed pass does both: inside each (key, bucket) a row number and
    a lead, and per bucket of a split key one summary row (row count, first
    ``order``) from which the key's earlier buckets give the offset and the
    following bucket gives the next value at the bucket's edge. ``order`` is
    unique within a key and integral; NULL keys form one group.
    """
    keys = list(keys)
    buckets = buckets or plan_buckets(df, order, rows_per_bucket, keys)
    with_b = in_buckets(df, keys, buckets)
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(order)
    stepped = with_b.select(
        "*",
        F.row_number().over(inside).alias("_rn"),
        F.lead(order).over(inside).alias("_lead"),
    )
    if buckets.large_keys == ():
        return stepped.select(
            *df.columns, F.col("_rn").cast("long").alias(number_alias), F.col("_lead").alias(next_alias)
        )
    summary = with_b.filter(F.col(_BUCKET) != _WHOLE).groupBy(*keys, _BUCKET).agg(
        F.count("*").alias("_n"), F.min(order).alias("_first")
    )
    by_key = Window.partitionBy(*keys).orderBy(_BUCKET)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_key).alias("_next_first"),
    )
    if buckets.large_keys and len(buckets.large_keys) * buckets.n_buckets <= BROADCAST_SUMMARY_ROWS:
        carry = F.broadcast(carry)
    cond = [stepped[k].eqNullSafe(carry[k]) for k in keys] + [stepped[_BUCKET] == carry[_BUCKET]]
    joined = stepped.join(carry, on=cond, how="left")
    return joined.select(
        *[stepped[c] for c in df.columns],
        (F.coalesce(carry["_offset"], F.lit(0)) + stepped["_rn"]).alias(number_alias),
        F.coalesce(stepped["_lead"], carry["_next_first"]).alias(next_alias),
    )


def ranked_key(
    df: DataFrame, order: Sequence[str], prefix: str, start: int, alias: str
) -> DataFrame:
    """Prefix-and-number ids in ``order`` for a table of bounded, small size.

    Uses one global window, which is right only for dimension-sized input
    such as a keyword lexicon; large tables use :func:`dense_sequence`.
    """
    w = Window.orderBy(*order)
    number = F.row_number().over(w) + F.lit(start - 1)
    return df.select(F.concat(F.lit(prefix), number.cast("string")).alias(alias), *df.columns)
