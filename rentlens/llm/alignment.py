"""Align the tokens of two tokenizers over the same texts.

Both tokenizers encode every whole text. Where tokens of both end at the same byte, the
text can be cut; tokens between two such cuts form a group, whose tokens of either side
stand for the same bytes. How often a token id of one side shares a group with an id of the
other, over the whole corpus, shows which ids correspond.

1. A task cuts the texts of a block of documents into words, before spaces that no token of
   either side reaches across. Equal words have equal tokens and align alike: a task encodes
   each once, as far as it can remember them, and aligns it once per block.
2. Blocks report in how many of their documents each pair of ids is linked; Spark adds up
   the pairs, a row each, and sends the totals back to the blocks that hold them.
3. Each block works out its documents' results from its words and these totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.bpe import encode_words
from rentlens.llm.common import (
    from_planes,
    id_and_text,
    pack,
    ragged_take,
    release_memory,
    stored,
    text_slices,
    to_planes,
    unpack,
)
from rentlens.llm.vocabulary import PieceVocabulary, RankVocabulary

#: Bytes of text in a block of documents.
BLOCK_BYTES = 3 << 20
#: Bytes of words whose tokens a task remembers.
KNOWN_BYTES = 4 << 20
#: White space as the numbers that its UTF-8 bytes form.
_WHITE = np.array([int.from_bytes(c.encode()) for c in map(chr, range(0x3001)) if c.isspace()])


@dataclass
class Side:
    """Token ids of one tokenizer: those of several words, one after the other."""

    ids: np.ndarray
    counts: np.ndarray

    def keep(self, some: np.ndarray) -> Side:
        """Leave the words outside the mask ``some`` without tokens."""
        return Side(self.ids[np.repeat(some, self.counts)], np.where(some, self.counts, 0))

    def joined(self, table: pa.Array) -> pa.Array:
        """The token bytes of each word, joined."""
        found = table.take(pa.array(self.ids))
        upto = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.binary_length(found), 0), dtype=np.int64))])
        at = upto[np.concatenate([[0], np.cumsum(self.counts)])]
        data = found.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(self.counts), [None, pa.py_buffer(at), data])

    def take(self, at: np.ndarray) -> Side:
        """The words at the places ``at``."""
        return Side(ragged_take(self.ids, np.cumsum(self.counts) - self.counts, self.counts, at), self.counts[at])

    def __add__(self, other: Side) -> Side:
        return Side(np.concatenate([self.ids, other.ids]), np.concatenate([self.counts, other.counts]))


def cut_at_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts, which begin with a space, before each space that follows anything but white space.

    Returns the distinct words, the code of every word in text order, and how many words each
    text has. A run of white space is never cut, except before a space that opens it.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data or b"", np.uint8)
    at = np.flatnonzero(flat[ends[0] : ends[-1]] == ord(" ")).astype(np.int32) + ends[0]
    before = np.zeros(len(at), np.int32)
    cut = np.ones(len(at), bool)
    for size in (1, 2, 3):
        before |= flat[np.maximum(at - size, 0)].astype(np.int32) << 8 * (size - 1)
        cut &= ~np.isin(before, _WHITE)
    # A last space stays with its word: alone, with its leading space taken off, it would be no text.
    final = np.searchsorted(at, ends[1:]) - 1
    cut[final[at[final] + 1 == ends[1:]]] = False
    cut[np.searchsorted(at, ends[:-1])] = True
    starts = np.append(at[cut], ends[-1])
    words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.diff(np.searchsorted(starts, ends))


class WordTokens:
    """Tokens of words on both sides; words met before are not encoded again.

    Once the words take more than ``known_bytes``, all are forgotten.
    """

    def __init__(self, a: RankVocabulary, b: PieceVocabulary, known_bytes: int = KNOWN_BYTES) -> None:
        self.a, self.b, self.known_bytes = a, b, known_bytes
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.left = self.right = Side(np.zeros(0, np.int32), np.zeros(0, np.int32))

    def _encode(self, words: pa.Array) -> tuple[Side, Side]:
        found = encode_words(self.a, words), self.b.encode_all(pc.utf8_slice_codeunits(words, 1))
        left, right = (Side(ids.astype(np.int32), counts.astype(np.int32)) for ids, counts in found)
        whole = words.cast(pa.large_binary())
        true = pc.and_(*(pc.equal(s.joined(v.token_bytes), whole) for s, v in ((left, self.a), (right, self.b))))
        return left.keep(np.asarray(true)), right.keep(np.asarray(true))

    def of(self, words: pa.Array) -> tuple[Side, Side]:
        """The tokens of distinct ``words``, each with a space in front, which the right side adds itself.

        A word that the tokens of either side don't spell byte for byte has none.
        """
        at = pc.index_in(words, self.words)
        new = np.asarray(pc.is_null(at))
        at = np.asarray(pc.fill_null(at, 0)).copy()
        at[new] = len(self.words) + np.arange(np.count_nonzero(new))
        unknown = words.filter(pa.array(new))
        left, right = self._encode(unknown)
        self.words = pa.concat_arrays([self.words, unknown])
        self.left, self.right = self.left + left, self.right + right
        found = self.left.take(at), self.right.take(at)
        if self.words.nbytes > self.known_bytes:
            self._forget()
        return found


def encode_both(texts: pa.Array, tokens: WordTokens) -> tuple[Side, Side, np.ndarray, np.ndarray]:
    """Tokens of the distinct words of whole texts, the code of every word, and how many each text has.

    A text that is empty, or that the tokens of either side don't spell exactly, has no words.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
    if tokens.b.within_words:
        words, codes, per_text = cut_at_words(spaced)
    else:
        coded = spaced.dictionary_encode()
        words, codes, per_text = coded.dictionary, coded.indices.to_numpy(), np.ones(len(texts), np.int64)
    left, right = tokens.of(words)
    true = _segment_sums(left.counts[codes] == 0, per_text) == 0
    true &= np.asarray(pc.greater(pc.binary_length(texts), 0))
    codes = codes[np.repeat(true, per_text)]
    used = np.bincount(codes, minlength=len(words)) > 0
    return left.keep(used), right.keep(used), codes, np.where(true, per_text, 0)


def _shared_ends(left: Side, right: Side, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens on either side that end where one of the other side does."""
    ends_a, ends_b = np.cumsum(sizes_a[left.ids]), np.cumsum(sizes_b[right.ids])
    seen = np.zeros((int(ends_a[-1]) if len(ends_a) else 0) + 1, np.int8)
    seen[ends_a] += 1
    seen[ends_b] += 1
    return np.flatnonzero(seen[ends_a] == 2), np.flatnonzero(seen[ends_b] == 2)


def _runs(last: np.ndarray) -> np.ndarray:
    """Lengths of the runs whose last places are ``last``."""
    return np.diff(last, prepend=-1)


@dataclass
class Aligned:
    """Words in groups: their text form, and every linked pair of ids."""

    text: pa.Array
    n_groups: np.ndarray
    #: Links of each word, and the pair ``a << 32 | b`` of every link.
    n_links: np.ndarray
    pairs: np.ndarray


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def align_words(left: Side, right: Side, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
    """Cut words into groups at all shared ends and link the tokens of each group.

    ``sizes_a`` and ``sizes_b`` hold how many bytes each id of either side stands for.
    """
    at_a, at_b = _shared_ends(left, right, sizes_a, sizes_b)
    n_a, n_b = _runs(at_a), _runs(at_b)
    n_groups = np.diff(np.searchsorted(at_a, np.cumsum(left.counts)), prepend=0)
    shown = [
        pc.binary_join(_lists(pa.array(side.ids).cast(pa.string()), n), ",") for side, n in ((left, n_a), (right, n_b))
    ]
    text = pc.binary_join(_lists(pc.binary_join_element_wise(*shown, "|"), n_groups), ";")
    links = n_a * n_b
    group = np.repeat(np.arange(len(links)), links)
    k = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    one = left.ids[(at_a + 1 - n_a)[group] + k // n_b[group]].astype(np.int64)
    other = right.ids[(at_b + 1 - n_b)[group] + k % n_b[group]].astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(links)])
    n_links = np.diff(upto[np.concatenate([[0], np.cumsum(n_groups)])])
    return Aligned(text, n_groups, n_links, one << 32 | other)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; an empty run gives 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in order; sorting finds them much faster than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


_BLOCKS = "block long, a array<int>, b array<int>, docs array<long>, payload binary"


def _tokenizer(a: RankVocabulary, b: PieceVocabulary, block_bytes: int):
    """Per block of documents: its words, and in how many documents each pair of ids is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        tokens = WordTokens(a, b)
        for i, part in enumerate(text_slices(batches, block_bytes)):
            left, right, codes, per_text = encode_both(part.column("text"), tokens)
            n_a, n_b = (_segment_sums(s.counts[codes], per_text) for s in (left, right))
            aligned = align_words(left, right, a.token_sizes, b.token_sizes)
            # Each distinct word once per document, then each of its pairs once.
            doc = np.repeat(np.arange(len(per_text)), per_text)
            once = _distinct(doc * max(len(left.counts), 1) + codes)
            doc, code = np.divmod(once, max(len(left.counts), 1))
            pairs, number = np.unique(aligned.pairs, return_inverse=True)
            links = aligned.n_links
            held = ragged_take(number, np.cumsum(links) - links, links, code)
            held = _distinct(np.repeat(doc, links[code]) * max(len(pairs), 1) + held) % max(len(pairs), 1)
            numbers = (n_a, n_b, per_text, codes, left.ids, left.counts, right.ids, right.counts)
            payload = pack((part.column("doc_id"), *map(to_planes, numbers)))
            columns = [
                pa.array([task << 32 | i], pa.int64()),
                _lists(pa.array((pairs >> 32).astype(np.int32)), [len(pairs)]),
                _lists(pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), [len(pairs)]),
                _lists(pa.array(np.bincount(held, minlength=len(pairs)).astype(np.int64)), [len(pairs)]),
                pa.array([payload], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "a", "b", "docs", "payload"])
            release_memory()

    return run


_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


def _finisher(sizes_a: np.ndarray, sizes_b: np.ndarray):
    """Put a block's words and the corpus-wide counts of its pairs together."""

    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        release_memory()  # of the block before
        doc_ids, *numbers = unpack(block["payload"][0].as_py())
        n_a, n_b, per_text, codes, *words = map(from_planes, numbers)
        left, right = Side(*words[:2]), Side(*words[2:])
        aligned = align_words(left, right, sizes_a, sizes_b)
        key = counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy()
        order = np.argsort(key)
        at = order[np.searchsorted(key[order], aligned.pairs)] if len(key) else np.zeros(0, np.int64)
        total, best = (counts[c].to_numpy()[at].astype(np.int64) for c in ("n", "best"))
        per_word = [aligned.n_groups, aligned.n_links, *(_segment_sums(v, aligned.n_links) for v in (best, total))]
        sums = [pa.array(_segment_sums(v[codes], per_text)) for v in per_word]
        text = pc.binary_join(_lists(aligned.text.take(pa.array(codes)), per_text), ";")
        columns = [doc_ids, pa.array(n_a.astype(np.int64)), pa.array(n_b.astype(np.int64)), *sums, text]
        return pa.table(columns, names=[c.split()[0] for c in _RESULT.split(", ")])

    return run


def align(
    docs: DataFrame,
    a: RankVocabulary,
    b: PieceVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Align the tokens of ``a`` and ``b`` in every text, one row per input row.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the pairs
    of tokens that share one. A pair of ids counts as often as documents hold it linked:
    ``count_sum`` adds that up over the links, and ``n_best`` counts the links whose pair is
    the most frequent of its ``a`` id, ties included. ``groups`` lists the ids of each group,
    as in ``12,7|3;9|4,5``.

    NULL and empty texts, and those that the tokens of either side don't spell exactly
    (texts with the mark that ``b`` writes for a space), have zeros and empty ``groups``.
    Repeated rows count as documents of their own, missing ids are kept, other columns are
    ignored, and an empty table gives an empty one.
    """
    blocks = stored(id_and_text(docs, id_col, text_col).mapInArrow(_tokenizer(a, b, block_bytes), _BLOCKS), "aligned")
    held = blocks.select("block", F.inline(F.arrays_zip("a", "b", "docs")))
    counts = held.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    back = held.join(counts, ["a", "b"]).select(F.col("block").alias("holder"), "a", "b", "n", "best")
    states = blocks.select("block", "payload").groupBy("block")
    return states.cogroup(back.groupBy("holder")).applyInArrow(_finisher(a.token_sizes, b.token_sizes), _RESULT)
