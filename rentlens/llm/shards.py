"""A reproducible global shuffle of a corpus into shards.

Rows are numbered in id order. A keyed permutation of those numbers says where each
row goes: number ``k`` moves to ``p = permutation(k)``, which is slot ``p // shards`` of
shard ``p % shards``. Nothing but the table's size and the seed decides, so a loader can
compute any row's place, and the row at any place, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.ordered import DEFAULT_ROWS_PER_BUCKET, dense_sequence

_NUMBER = "_number"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Permutation:
    """A keyed permutation of ``0 .. size - 1``, computable in both directions.

    A Feistel network permutes the least even number of bits that holds ``size``. Values
    that it sends beyond ``size`` go through it again until they are inside (cycle
    walking), fewer than four times on average.
    """

    def __init__(self, size: int, seed: int = 0, rounds: int = 6) -> None:
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 0).bit_length() + 1) // 2))
        self.keys = _mixed(np.uint64(seed % (1 << 64)) + np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def _pass(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self.half) - np.uint64(1)
        left, right = values >> self.half, values & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right + key) & mask)
        # The halves end swapped, so that the same network with its keys reversed undoes it.
        return (right << self.half) | left

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        out = np.asarray(values, dtype=np.uint64).copy()
        if (out >= self.size).any():
            raise ValueError("a value lies outside the permutation")
        left = np.arange(len(out))
        while len(left):
            out[left] = self._pass(out[left], keys)
            left = left[out[left] >= self.size]
        return out.astype(np.int64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Where each of ``values`` goes."""
        return self._walk(values, self.keys)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        """What went to each of ``values``."""
        return self._walk(values, self.keys[::-1])


def shuffle(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, from 0 without gaps in each shard).

    Shards differ by one row at most. The places depend on the table's rows, ``shards``
    and ``seed`` only, not on files or partitions. ``id_col`` is an integer column; rows
    with equal or missing ids are told apart by their other columns, and rows that are
    equal throughout may swap places. An empty table stays empty. Columns named ``shard``
    or ``slot`` are replaced; map columns are not supported.
    """
    kept = docs.drop("shard", "slot")
    keyed = kept.withColumn("_others", F.xxhash64(*[kept[c] for c in kept.columns]))
    numbered = dense_sequence(keyed, [id_col, "_others"], _NUMBER, rows_per_bucket=rows_per_bucket)
    permutation = Permutation(docs.count(), seed)

    @F.pandas_udf("long")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in numbers:
            yield pd.Series(permutation(some.to_numpy()))

    placed = numbered.withColumn("_place", place(_NUMBER))
    return placed.select(
        *kept.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def write_shards(shuffled: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write shuffled rows as Parquet folders ``shard=S/part=P``, each part in slot order.

    Part ``P`` of a shard holds slots from ``P * rows_per_file`` on, so no file or task
    grows with the corpus, and a loader that reads the parts in order gets the shuffle.
    """
    parts = shuffled.withColumn("part", F.floor(F.col("slot") / rows_per_file).cast("int"))
    parts = parts.repartition("shard", "part").sortWithinPartitions("shard", "part", "slot")
    parts.write.partitionBy("shard", "part").parquet(path)
