"""Group spelling variants: words of a corpus that are one letter apart.

The vocabulary is a finite-state machine that accepts its words. Composed with a machine
that edits one letter, and with itself again, it accepts exactly the pairs of words that
are one edit apart, and running through the composition lists them without comparing words
pair by pair.

The composition runs in parts, each from initial states of its own. Of two words one edit
apart, the shorter with ``m`` letters, either the first ``m // 2`` letters are common or the
last ``m - m // 2``. So words meet in the part of their first half, where the machine starts
behind the common letters, or in that of their last half, where it reads words backwards.
Half a word is left to decide in each part, which keeps parts small in any vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, stored, text_slices

#: What is not part of a word: words are runs of Latin letters.
SEPARATORS = "[^A-Za-zÀ-ÿ]+"


def word_lists(texts: pa.Array) -> pa.Array:
    """The words of each text in order, A to Z lower-cased; some may be empty."""
    return pc.split_pattern(pc.replace_substring_regex(pc.ascii_lower(texts), SEPARATORS, " "), " ")


def count_words(docs: DataFrame, min_letters: int, min_count: int, text_col: str = "text") -> DataFrame:
    """``(word, n)``: words of at least ``min_letters`` letters that occur ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 8 << 20):
            words = word_lists(part.column("text")).flatten()
            words = words.filter(pc.greater_equal(pc.utf8_length(words), min_letters))
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["word", "n"])

    texts = id_and_text(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))).select("text")
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic machine without cycles that accepts the given sorted words.

    ``arcs[s]`` maps a letter to the next state and ``final`` holds the states that accept.
    States with the same continuations are one state.
    """

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        known: dict[tuple, int] = {}

        def settle(arcs: dict[str, int], accepts: bool) -> int:
            key = (accepts, *arcs.items())
            state = known.get(key)
            if state is None:
                state = known[key] = len(self.arcs)
                self.arcs.append(arcs)
                if accepts:
                    self.final.add(state)
            return state

        # The states along the last word, still open: others may branch off them.
        open_arcs: list[dict[str, int]] = [{}]
        accepts = [False]
        last = ""

        def close(depth: int) -> None:
            while len(open_arcs) > depth + 1:
                state = settle(open_arcs.pop(), accepts.pop())
                open_arcs[-1][last[len(open_arcs) - 1]] = state

        for word in words:
            common = 0
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
            close(common)
            for _ in word[common:]:
                open_arcs.append({})
                accepts.append(False)
            accepts[len(word)] = True
            last = word
        close(0)
        self.start = settle(open_arcs[0], accepts[0])


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of the distinct sorted ``words`` that differ by one replaced or inserted letter.

    Runs through the acceptor composed with the one-edit machine and itself. Of an
    inserted letter's possible places in a run of equal letters only the last counts, so
    every pair comes once, the shorter word first.
    """
    machine = Acceptor(words)
    arcs, final = machine.arcs, machine.final
    unedited = [(machine.start, "")]
    while unedited:
        state, read = unedited.pop()
        out = arcs[state]
        unedited += [(to, read + letter) for letter, to in out.items()]
        edited = [(p, q, read + x, read + y, "") for (x, p), (y, q) in combinations(out.items(), 2)]
        edited += [(state, to, read, read + letter, letter) for letter, to in out.items()]
        while edited:
            p, q, one, other, inserted = edited.pop()
            if p in final and q in final:
                yield one, other
            ahead = arcs[q]
            for letter, to in arcs[p].items():
                if letter in ahead and letter != inserted:
                    edited.append((to, ahead[letter], one + letter, other + letter, ""))


def _pairs_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each part's composition; rows arrive sorted by part and word."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)
        yield (None,) * 5

    def found() -> Iterator[tuple[str, int, str, int]]:
        held: dict[str, tuple[str, int]] = {}
        current = None
        for backwards, least, half, rest, n in rows():
            if (backwards, least, half) != current:
                if len(held) > 1:
                    yield from solve(held, *current)
                held, current = {}, (backwards, least, half)
            held[rest] = n

    def solve(held: dict[str, int], backwards: bool, least: int, half: str) -> Iterator[tuple[str, int, str, int]]:
        for one, other in one_edit_pairs(list(held)):
            # Two longer words meet in another part.
            if len(half) + len(one) != least:
                continue
            a, b = half + one, half + other
            if backwards:
                a, b = a[::-1], b[::-1]
                if a[: least // 2] == b[: least // 2]:
                    continue  # An insertion next to the middle, found forwards too.
            yield a, held[one], b, held[other]

    out: list[tuple] = []
    for a, n_a, b, n_b in found():
        out += [(a, b, n_b), (b, a, n_a)]
        if len(out) >= 50_000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two words of ``vocabulary`` one edit apart, in both directions.

    ``vocabulary`` has distinct words and their counts ``n``.
    """
    length = F.length("word")
    # As the shorter word of a pair, or the longer one.
    roles = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("least")).filter("least > 0")
    parts = roles.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    read = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    size = F.when(F.col("backwards"), F.col("least") - F.floor(F.col("least") / 2)).otherwise(F.floor(F.col("least") / 2))
    parts = parts.select("backwards", "least", read.alias("read"), size.cast("int").alias("size"), "n")
    parts = parts.select("backwards", "least", F.expr("left(read, size)").alias("half"), F.expr("substr(read, size + 1)").alias("rest"), "n")
    keys = ["backwards", "least", "half"]
    return parts.repartition(*keys).sortWithinPartitions(*keys, "rest").mapInArrow(_pairs_by_part, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms that begins at each word ends.

    Every pass doubles the steps taken. Counts at least double with every form, so chains
    are short and can't be cycles.
    """
    chains = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if chains.join(further, "root", "left_semi").isEmpty():
            return chains
        step = chains.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        chains = stored(step, "forms")


def variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2, text_col: str = "text") -> DataFrame:
    """The vocabulary of a corpus, with the usual spelling of each word that has one.

    A word's ``form`` is the most frequent word one letter apart (of equally frequent ones
    the first in code-point order) if that occurs ``ratio`` times as often or more. ``root``
    is the last word reached from form to form, or the word itself. ``n`` counts the word,
    ``n_near`` the words one letter apart, and ``form_n`` is the form's count.

    Words are runs of Latin letters, lower-cased from A to Z, of at least ``min_letters``
    letters and ``min_count`` occurrences. NULL and empty texts have none; an empty table
    gives an empty one. Other columns don't matter.
    """
    words = stored(count_words(docs, min_letters, min_count, text_col), "vocabulary")
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    )
    joined = words.join(near, words["word"] == near["of"], "left")
    usual = -F.col("first.less") >= ratio * F.col("n")
    found = stored(
        joined.select(
            "word",
            F.when(usual, F.col("first.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("first.less")).alias("form_n"),
        ),
        "variants",
    )
    roots = _last_forms(found.filter("form IS NOT NULL"))
    rooted = found.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
