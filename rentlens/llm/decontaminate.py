"""Documents that hold benchmark items, word for word or paraphrased.

Documents are cut into overlapping passages, weighted by TF-IDF over the rarer words of
the benchmark. Distributed randomised singular value decompositions of these passages
give latent spaces, in which passages close to an item's by cosine are candidates. For
them the longest common subsequence of words with the item, and whether the item's
answer is there, decide.

The benchmark travels to every task: its size, not the corpus's, bounds what is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, pack, text_slices, unpack
from rentlens.llm.passages import STRIDE, WINDOW, trimmed, windows


#: Groups of tasks whose sketches are added up first.
_SLICES = 256


def _words(text: str) -> list[str]:
    return trimmed(pa.array(text.split(), pa.string())).to_pylist()


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


class Space:
    """A latent space for some of the items' passages, over the weighted words in them."""

    def __init__(self, own: np.ndarray, owner: np.ndarray, weight: np.ndarray, rank: int, seed: int) -> None:
        """``own`` holds the passages' words by their number in the benchmark, ``owner`` the item of each."""
        terms = np.setdiff1d(own, np.flatnonzero(np.append(weight, 0) == 0))
        terms = terms[terms >= 0]
        self.number = np.full(len(weight) + 1, -1, np.int32)
        self.number[terms] = np.arange(len(terms))
        self.own, self.owner = self.number[own], owner
        self.weight = weight[terms]
        self.table = np.random.default_rng(seed).normal(size=(len(terms), rank)).astype(np.float32)

    def rows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which passages have words of this space, and those words by their number in it (-1: none)."""
        own = self.number[terms]
        some = np.flatnonzero((own >= 0).any(axis=1))
        return some, own[some]

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        """The TF-IDF vectors of passages, scaled to length 1, times ``table``."""
        table = self.table * self.weight[:, None]
        out = np.zeros((len(terms), table.shape[1]), np.float32)
        for column in terms.T:
            some = np.flatnonzero(column >= 0)
            out[some] += table[column[some]]
        norm = np.sqrt((np.append(self.weight, np.float32(0))[terms] ** 2).sum(axis=1))
        return out / np.maximum(norm, 1e-9)[:, None]

    def settle(self, sketch: np.ndarray) -> None:
        """From the sketch of the corpus to cosines with the space's own passages, which ``vectors`` gives from then on.

        An orthonormal basis of the sketch spans the leading singular vectors. The own
        passages belong to the matrix too, so that one never seen in the corpus has a place.
        """
        own = outer(self.own, self.weight, self.vectors(self.own))
        self.table = np.linalg.qr(sketch + max(1.0, float(np.abs(sketch).max(initial=0))) * own)[0].astype(np.float32)
        at = self.vectors(self.own)
        self.table = self.table @ (at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)).T


class Benchmark:
    """Items, the words that mark them, and the latent spaces of their passages.

    A space of fixed rank holds only so many passages before copies of them fall short in
    it. So every ``together`` passages have a space of their own, with about half as many
    dimensions: words that go together in the corpus share them.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], common: float = 0.01, rank: int = 96, together: int = 200, seed: int = 3
    ) -> None:
        self.items = [(i, w) for i, text in items if (w := _words(text or ""))]
        self.terms = pa.array(sorted({w for _, words in self.items for w in words}), pa.string())
        self.common, self.rank, self.together, self.seed = common, rank, together, seed
        self.weight = np.ones(len(self.terms), np.float32)
        self.spaces: list[Space] = []

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Which benchmark word each word is; -1 for none, or one too common to have a weight."""
        found = np.asarray(pc.fill_null(pc.index_in(trimmed(words), self.terms), -1)).astype(np.int32)
        return np.where(np.append(self.weight, 0)[found] > 0, found, np.int32(-1))

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every passage with weighted words: those words (-1: none), its text, and its first word's number."""
        words, places, text, first = windows(texts, lambda words: self.places_of(words) >= 0)
        terms = np.sort(np.append(self.places_of(words), np.int32(-1))[places], axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = -1
        return terms, text, first

    def set_weights(self, words: int, counts: dict[int, int]) -> None:
        """Inverse passage frequencies; words in many passages say little about an item.

        They have no weight, except for the rarest third of each item passage: an item that
        is itself widespread makes all its words common, and must still be found.

        Passages overlap by half, so a word lies in two. One that is there twice counts
        twice, which matters only to words that are too common anyhow.
        """
        own, owner, _ = self.rows(pa.array([" ".join(w) for _, w in self.items], pa.string()))
        passages = words / STRIDE + 1
        n = np.array([counts.get(i, 0) for i in range(len(self.terms))]) * (WINDOW // STRIDE)
        weight = np.log((passages + 1) / (np.minimum(n, passages) + 1)) + 1
        often = np.where(own >= 0, n[own], np.inf)
        third = np.sort(often, axis=1)[np.arange(len(own)), ((own >= 0).sum(axis=1) - 1) // 3]
        kept = n <= max(20, self.common * passages)
        kept[own[(own >= 0) & (often <= third[:, None])]] = True
        self.weight = np.where(kept, weight, 0).astype(np.float32)
        for a in range(0, len(own), self.together):
            part = slice(a, a + self.together)
            self.spaces.append(Space(own[part], owner[part], self.weight, self.rank, self.seed))


def _counter(benchmark: Benchmark):
    """How many words there are, and how often each benchmark word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(benchmark.terms) + 1, np.int64)
        for batch in text_slices(batches, 4 << 20):
            coded = pc.utf8_split_whitespace(batch.column("text")).flatten().dictionary_encode()
            number = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            counts[0] += number.sum()
            at = benchmark.places_of(coded.dictionary)
            np.add.at(counts, at[at >= 0] + 1, number[at >= 0])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some - 1, pa.int64()), pa.array(counts[some])], names=["term", "n"])

    return count


def outer(terms: np.ndarray, weight: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The transposed passage matrix times ``vectors``, one row per term."""
    passage, at = np.nonzero(terms >= 0)
    term = terms[passage, at]
    order = np.argsort(term, kind="stable")
    passage, term = passage[order], term[order]
    norm = np.sqrt((np.where(terms >= 0, weight[terms], 0) ** 2).sum(axis=1))
    out = np.zeros((len(weight), vectors.shape[1]), np.float32)
    for a in range(0, len(term), 100_000):
        t, p = term[a : a + 100_000], passage[a : a + 100_000]
        first = np.flatnonzero(np.diff(t, prepend=-1))
        out[t[first]] += np.add.reduceat(vectors[p] * (weight[t] / np.maximum(norm[p], 1e-9))[:, None], first, axis=0)
    return out


def _sketcher(benchmark: Benchmark):
    """Sum what each task's passages add to the sketches; part by part, so that parts are summed apart."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        totals = [np.zeros_like(space.table) for space in benchmark.spaces]
        for batch in text_slices(batches, 4 << 20):
            terms, _, _ = benchmark.rows(batch.column("text"))
            for space, total in zip(benchmark.spaces, totals, strict=True):
                _, own = space.rows(terms)
                total += outer(own, space.weight, space.vectors(own))
        for i, total in enumerate(totals):
            parts = [(i, k, task % _SLICES, pack(total[k : k + 500])) for k in range(0, len(total), 500)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*parts, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["space", "part", "slice", "total"],
            )

    return sketch


def _add(table: pa.Table) -> pa.Table:
    total = sum(unpack(t) for t in table["total"].to_pylist())
    return table.slice(0, 1).drop_columns("total").append_column("total", pa.array([pack(total)], pa.binary()))


def learn(docs: DataFrame, benchmark: DataFrame, common: float = 0.01, rank: int = 96) -> Benchmark | None:
    """Weights and latent spaces from all passages of ``docs`` and ``benchmark`` (item_id, text).

    None if the benchmark has no words.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).collect()
    known = Benchmark([tuple(i) for i in items], common, rank)
    if not known.items:
        return None
    texts = id_and_text(docs)
    counts = texts.mapInArrow(_counter(known), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counted = {r["term"]: r["n"] for r in counts}
    known.set_weights(counted.pop(-1, 0), counted)
    kind = "space long, part long, slice long, total binary"
    sums = texts.mapInArrow(_sketcher(known), kind)
    # In two steps, so that no group holds what all tasks send.
    for keys in (["space", "part", "slice"], ["space", "part"]):
        sums = sums.groupBy(*keys).applyInArrow(_add, kind)
    sketches = [np.zeros_like(space.table) for space in known.spaces]
    for row in sums.collect():
        total = unpack(row["total"])
        sketches[row["space"]][row["part"] : row["part"] + len(total)] = total
    for space, sketch in zip(known.spaces, sketches, strict=True):
        space.settle(sketch)
    return known


def find(
    docs: DataFrame, known: Benchmark, near: float = 0.35, least_common: float = 0.6, least_answer: float = 0.5
) -> DataFrame:
    """``(doc_id, item_id, similarity, common)``: every document and benchmark item in it.

    A passage within cosine ``near`` of an item's is compared with the whole item: the
    longest common subsequence must cover ``least_common`` of the item's words, and
    ``least_answer`` of the last sentence's words must be there. Texts that are NULL or
    empty hold no item; equal rows of ``docs`` each give their own.
    """

    def answers(item: list[str]) -> set[str]:
        return set(item[-max(3, len(item) // 4) :])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            terms, text, first = known.rows(batch.column("text"))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            words: dict[int, np.ndarray] = {}
            for space, a in ((s, a) for s in known.spaces for a in range(0, len(terms), 4096)):
                some, own = space.rows(terms[a : a + 4096])
                # Not divided by what is left of a passage in the latent space: one shared word is not close.
                close = space.vectors(own)
                for p, q in zip(*np.nonzero(close >= near), strict=True):
                    passage, item = a + some[p], space.owner[q]
                    doc = int(text[passage])
                    if best.get((doc, item), (0, 0))[1] >= 0.999:
                        continue
                    if doc not in words:
                        words[doc] = np.array(_words(batch.column("text")[doc].as_py()), dtype=object)
                    wanted = known.items[item][1]
                    area = words[doc][max(0, first[passage] - len(wanted)) : first[passage] + WINDOW + len(wanted)]
                    present = set(area)
                    if sum(w in present for w in wanted) < least_common * len(wanted):
                        continue
                    common = common_length(np.array(wanted, dtype=object), area) / len(wanted)
                    answer = answers(wanted)
                    if common >= least_common and len(answer & present) >= least_answer * len(answer):
                        score = (float(close[p, q]), common)
                        best[doc, item] = max(best.get((doc, item), (0.0, 0.0)), score, key=lambda s: s[::-1])
            rows = [(batch.column("doc_id")[d].as_py(), known.items[i][0], *s) for (d, i), s in best.items()]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "item_id", "similarity", "common"],
                )

    return id_and_text(docs).mapInArrow(look, "doc_id long, item_id long, similarity double, common double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Learn from ``docs`` and ``benchmark`` and find the items in them; see ``find``."""
    known = learn(docs, benchmark)
    if known is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, common double")
    return find(docs, known)
