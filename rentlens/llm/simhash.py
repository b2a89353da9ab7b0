"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint has one bit for each bit of a 64-bit hash, set where more than half
of the document's word shingles have it set. Fingerprints are joined with
themselves as binary tries: pairs of nodes are followed downwards together, the
differing bits on the way are counted, and a pair is left once it exceeds the
budget. Documents linked directly or through others form a group.

The trie is walked twice, once from the first half of the bits and once from the
second: of two fingerprints within ``d`` bits, one half differs in ``d // 2`` at
most, so either walk may leave a pair much earlier than at ``d``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, stored, text_slices
from rentlens.operators.graph import component_labels

#: Fingerprints of one trie node that a task takes at a time.
NODE_SIZE = 65_536
#: Node pairs followed at a time within a task.
PAIRS_AT_ONCE = 1_000_000


def _hashes(text: bytes, shingle: int, seed: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words; of all words if there are fewer."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], seed) for a, b in zip(starts[: len(starts) - k].tolist(), ends[k:].tolist(), strict=True)]


def _fingerprint(hashes: np.ndarray) -> np.uint64:
    count = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[a : a + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * count > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint long)`` for every row; texts without words get 0."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            found = [
                _fingerprint(np.array(_hashes(t.as_buffer().to_pybytes(), shingle, seed), np.uint64))
                for t in batch.column("text").cast(pa.binary())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return id_and_text(docs).mapInArrow(make, "doc_id long, fingerprint long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a[i]`` and ``b[i]``; a label is its set's smallest place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (further := labels[labels])).any():
            labels = further


def trie_links(left: np.ndarray, right: np.ndarray | None, budget: int, half_budget: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``left``, or between it and ``right``.

    Both are sorted arrays of distinct unsigned 64-bit fingerprints, so that a trie
    node is a range of places. A pair of nodes whose members already form one set is
    left too: a dense cluster costs no look at each of its pairs.
    """
    n = len(left)
    all_values = left if right is None else np.concatenate([left, right])
    labels = np.arange(len(all_values))
    near = np.flatnonzero(np.bitwise_count(all_values[1:] ^ all_values[:-1]) <= budget)
    labels = merge(labels, near, near + 1)
    offset = 0 if right is None else n
    size = n if right is None else len(right)
    zeros = {}
    stack = [(63, np.array([[0, n, offset, offset + size, 0]], dtype=np.int64))]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            stack += [(bit, pairs[half:]), (bit, pairs[:half])]
            continue
        a, a_end, b, b_end, differ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        close = np.bitwise_count(all_values[x] ^ all_values[y]) <= budget
        labels = merge(labels, x[close], y[close])
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        done = single | (
            (labels[a] == labels[b]) & (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
        )
        if done.all() or bit < 0:
            continue
        a, a_end, b, b_end, differ = pairs[~done].T
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum((all_values >> np.uint64(bit)) & np.uint64(1) == 0)])
        low = zeros[bit]
        a_mid, b_mid = a + low[a_end] - low[a], b + low[b_end] - low[b]
        same = a == b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ], axis=1),
                np.stack([a_mid, a_end, b_mid, b_end, differ], axis=1),
                np.stack([a, a_mid, b_mid, b_end, differ + 1], axis=1),
                np.stack([a_mid, a_end, b, b_mid, differ + 1], axis=1)[~same],
            ]
        )
        allowed = half_budget if bit >= 32 else budget
        keep = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2]) & (children[:, 4] <= allowed)
        stack.append((bit - 1, children[keep]))
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return all_values[moved], all_values[labels[moved]]


def _turn(x: np.ndarray, turned: bool) -> np.ndarray:
    return (x << np.uint64(32)) | (x >> np.uint64(32)) if turned else x


def _linker(budget: int) -> Callable:
    def link(key: tuple, table: pa.Table) -> pa.Table:
        turned = key[0].as_py()
        values = _turn(table["fingerprint"].to_numpy().view(np.uint64), turned)
        side = table["side"].to_numpy()
        own = key[1:3] == key[3:5]
        left = np.sort(values[side == 0])
        a, b = trie_links(left, None if own else np.sort(values[side == 1]), budget, budget // 2)
        return pa.table({"a": _turn(a, turned).view(np.int64), "b": _turn(b, turned).view(np.int64)})

    return link


def links(prints: DataFrame, max_distance: int = 4, node_size: int = NODE_SIZE) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints linked through ``max_distance`` bits or fewer.

    ``prints`` has distinct values in ``fingerprint``. They are dealt to tasks by
    pairs of trie nodes, as deep as the number of fingerprints asks for; a node that
    still holds more than ``node_size`` is dealt in slices, every slice meeting every
    slice of its partners.
    """
    depth = min(16, max(0, -(-prints.count() // node_size) - 1).bit_length())
    flips = [sum(1 << i for i in c) for k in range(max_distance // 2 + 1) for c in combinations(range(depth), k)]
    turned = F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")
    rows = prints.select("fingerprint", turned)
    first = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    second = F.shiftrightunsigned(F.shiftleft("fingerprint", 32), 64 - depth) if depth else F.lit(0).cast("long")
    rows = rows.withColumn("node", F.when(F.col("turned"), second).otherwise(first))
    # At most two rows for each of 65,536 nodes, and only those that are too large.
    sizes = rows.groupBy("turned", "node").agg(F.ceil(F.count("*") / node_size).alias("slices")).filter("slices > 1")
    sizes = F.broadcast(sizes)
    rows = rows.join(sizes, ["turned", "node"], "left").withColumn(
        "slice", F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
    )
    rows = rows.drop("slices").withColumn("flip", F.explode(F.lit(flips).cast("array<long>")))
    rows = rows.withColumn("other", F.col("node").bitwiseXOR(F.col("flip")))
    rows = rows.join(sizes.withColumnRenamed("node", "other"), ["turned", "other"], "left")
    rows = rows.withColumn("other_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1)))
    own, other = F.struct("node", "slice"), F.struct(F.col("other").alias("node"), F.col("other_slice").alias("slice"))
    rows = rows.select(
        "turned", "fingerprint", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
        (own > other).cast("int").alias("side"),
    )
    keys = ["turned", "low_node", "low_slice", "high_node", "high_slice"]
    rows = rows.select("turned", "fingerprint", "side", *(F.col(k.replace("_", ".")).alias(k) for k in keys[1:]))
    return rows.groupBy(*keys).applyInArrow(_linker(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)``: one row per input row.

    ``component_id`` is the smallest doc_id among the documents that can be reached
    through links, the document itself included. Texts without words share the
    fingerprint 0 and are linked like any other. NULL ids are ignored in that choice;
    a group of them alone has a NULL component. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle, seed), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = component_labels(links(prints.select("fingerprint"), max_distance))
    labelled = prints.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
