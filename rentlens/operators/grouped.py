"""Per-group statistics that stay distributed when one group is very large.

* :func:`discrete_quantile` finds the exact value at a rank by counting
  (group, value) pairs first, so a group holding a third of all rows shrinks
  to one row per distinct value before any window runs.
* :func:`top_k_per_group` ranks in two stages: first inside (group, salt)
  slices, keeping at most ``k`` rows per slice, then across the surviving
  ``k * salts`` candidates of each group. No task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def discrete_quantile(
    df: DataFrame, groups: Sequence[str], value: str, q: float, alias: str
) -> DataFrame:
    """Per group: the non-NULL ``value`` at position ``ceil(q * n)`` in ascending order.

    ``n`` counts the group's non-NULL values. Groups without one are absent.
    """
    groups = list(groups)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count("*").alias("_c")
    )
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    cum = counts.select(
        *groups,
        value,
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    target = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
    return cum.filter(F.col("_cum") >= target).groupBy(*groups).agg(F.min(value).alias(alias))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    rank_alias: str = "rank",
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    ``salt_of`` is any deterministic per-row value (a row id) used to spread
    each group over ``salts`` slices for the first stage.
    """
    groups = list(groups)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    stage1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r1", F.row_number().over(stage1)).filter(F.col("_r1") <= k)
    stage2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = candidates.withColumn(rank_alias, F.row_number().over(stage2)).filter(
        F.col(rank_alias) <= k
    )
    return ranked.drop("_salt", "_r1")
