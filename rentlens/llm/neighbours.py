"""Nearest neighbours by Euclidean distance from a hash-prefix forest.

Rows are dealt to blocks, and each block has a forest: per tree, a long string of hash
bits for every vector, in a sorted array. Vectors whose strings share a prefix lie in one
run of the array. A query goes down every tree to the runs with the longest common
prefix and then up again, one bit at a time in all trees together, until the runs hold
enough different candidates. Their exact distances decide.

How many are enough depends on the data, so it is measured on a sample first. Where
neighbours are little closer than the rest, as in evenly spread high-dimensional vectors,
a query must look at half of all rows to find nineteen in twenty; for clustered vectors a
few hundredths do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries that meet a block at a time.
BLOCK_ROWS, QUERY_ROWS = 20_000, 20_000
#: Rows on which the share of candidates is measured, and the shares to choose from.
SAMPLE_ROWS = 4_000
SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
_BITS = 32


class Forest:
    """Sorted hash strings of one block."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.center = vectors.mean(axis=0)
        self.planes = rng.normal(size=(trees, vectors.shape[1], _BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Per tree and vector, on which side of each plane it lies, first bit first."""
        powers = np.uint32(1) << np.arange(_BITS - 1, -1, -1, dtype=np.uint32)
        moved = vectors - self.center
        return np.stack([((moved @ p > 0) * powers).sum(axis=1, dtype=np.uint32) for p in self.planes])

    def candidates(self, strings: np.ndarray, enough: int) -> np.ndarray:
        """Places of the vectors that share the longest prefixes with a query's strings."""
        size = self.sorted.shape[1]
        if enough >= size:
            return np.arange(size)
        found = np.zeros(size, bool)
        for length in range(_BITS, -1, -1):
            rest = np.uint32((1 << (_BITS - length)) - 1)
            total = 0
            runs = []
            for tree, string in zip(self.sorted, strings, strict=True):
                a = np.searchsorted(tree, string & ~rest)
                b = np.searchsorted(tree, string | rest, side="right")
                runs.append((a, b))
                total += b - a
            if total < enough:
                continue
            for order, (a, b) in zip(self.order, runs, strict=True):
                found[order[a:b]] = True
            if found.sum() >= enough:
                break
        return np.flatnonzero(found)


def nearest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows with another id, ties by id."""
    other = ids != own
    vectors, ids = vectors[other], ids[other]
    if len(ids) > k:
        rough = (vectors * vectors).sum(axis=1) - 2 * vectors @ query
        limit = np.partition(rough, k - 1)[k - 1]
        some = rough <= limit + 1e-9 * (1 + abs(limit) + query @ query)
        vectors, ids = vectors[some], ids[some]
    exact = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    best = np.lexsort((ids, exact))[:k]
    return ids[best], exact[best]


def measured_share(vectors: np.ndarray, k: int, trees: int, seed: int, recall: float, queries: int = 200) -> float:
    """The least share of candidates with which a forest over ``vectors`` reaches ``recall``; 1 if none does."""
    ids = np.arange(len(vectors))
    if len(ids) <= k + 1:
        return 1.0
    forest = Forest(vectors, trees, seed)
    asked = ids[:: max(1, len(ids) // queries)]
    strings = forest.strings(vectors[asked])
    # Distances, not ids: of equally near rows any will do.
    limits = [nearest(vectors, ids, vectors[q], q, k)[1][-1] * (1 + 1e-9) for q in asked]
    for share in SHARES:
        hits = 0
        for i, (q, limit) in enumerate(zip(asked, limits, strict=True)):
            some = forest.candidates(strings[:, i], max(k + 1, int(share * len(ids))))
            hits += int((nearest(vectors[some], ids[some], vectors[q], q, k)[1] <= limit).sum())
        if hits >= recall * k * len(asked):
            return share
    return 1.0


def _searcher(k: int, trees: int, share: float, seed: int) -> Callable:
    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        rows, row_ids = values[~asks], ids[~asks]
        out = []
        if len(rows) and asks.any():
            forest = Forest(rows, trees, seed)
            strings = forest.strings(values[asks])
            enough = max(k + 1, int(share * len(rows)))
            for i, (own, query) in enumerate(zip(ids[asks], values[asks], strict=True)):
                some = forest.candidates(strings[:, i], enough)
                found, distance = nearest(rows[some], row_ids[some], query, own, k)
                out.append((np.full(len(found), own), found, distance))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    return search


def _sampled_share(rows: DataFrame, k: int, trees: int, seed: int, recall: float) -> float:
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    lengths = Counter(len(r["embedding"]) for r in sample)
    if not lengths:
        return 1.0
    usual = lengths.most_common(1)[0][0]
    return measured_share(np.array([r["embedding"] for r in sample if len(r["embedding"]) == usual]), k, trees, seed, recall)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    trees: int = 32,
    recall: float = 0.96,
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
    seed: int = 11,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of every row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Ranks start at 1, ties go to the smaller
    vec_id, ``score`` is the exact distance. Vectors that are NULL, empty, zero or hold
    a NULL or non-finite component take no part, nor do rows without an id; only vectors
    of one length are compared. Equal rows count once. A query looks at the part of each
    block with which a sample of :data:`SAMPLE_ROWS` rows reached ``recall``.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    share = _sampled_share(rows, k, trees, seed, recall)
    blocks, chunks = max(1, -(-sizes[0] // block_rows)), max(1, -(-(sizes[1] or 0) // query_rows))
    dealt = F.xxhash64("vec_id")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    length = F.size("embedding").alias("length")
    stored = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), length, F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), every_chunk)
    asking = rows.filter("asks").select("vec_id", "embedding", "asks", length, every_block, F.pmod(dealt, F.lit(chunks)).cast("int").alias("chunk"))
    found = (
        stored.unionByName(asking)
        .groupBy("length", "block", "chunk")
        .applyInArrow(_searcher(k, trees, share, seed), "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
