"""Byte-level BPE encoding and decoding of whole corpora.

Words repeat far more often than they are new, so each distinct word of the
corpus is encoded once:

1. every task cuts its texts into words and sends, per block of documents, the
   distinct ones, shuffled by a hash so that equal words of all blocks meet;
2. there each distinct word is encoded once for many blocks, and its ids return to them;
3. there they take the places of the words, whose order a second pass over the
   texts has sent.

A frequent word crosses the network once per block, however often it occurs, so
no key is hot. A task holds one block, or the words of as many blocks as
:data:`WORD_BYTES` allows, whatever the size of the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import (
    from_planes,
    id_and_text,
    pack,
    ragged_take,
    release_memory,
    text_slices,
    to_planes,
    unpack,
)
from rentlens.llm.vocabulary import RankVocabulary

#: Bytes of text in a block of documents.
BLOCK_BYTES = 8 << 20
#: Compressed bytes of words that are encoded together.
WORD_BYTES = 8 << 20


def _at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, cut before every space, and how many each text has."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = data or pa.py_buffer(b"")
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] == ord(" ")).astype(np.int32) + ends[0]
    # The pieces lie in the texts' own bytes, one after the other.
    starts = np.sort(np.concatenate([ends, spaces]), kind="stable")
    pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(spaces, ends)) + 1


def cut_words(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts into words that encode on their own.

    Returns the distinct words, the code of every word in text order, and how
    many words each text has. The split pattern always ends a match before a
    single space between two other characters, so those spaces are safe cuts and
    a word may hold several pre-tokens (``" it,"``). A text where white space
    meets white space is cut into the matches of the pattern themselves.
    """
    import regex

    coded, counts = _at_spaces(texts)
    words, codes = coded.dictionary, coded.indices.to_numpy()
    loose = np.asarray(pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))) | (
        np.asarray(pc.starts_with(words, " "))
        & np.asarray(pc.utf8_is_space(pc.utf8_slice_codeunits(words, 1, 2)))
    )
    ends = np.cumsum(counts)
    marks = np.concatenate([[0], np.cumsum(loose[codes])])
    odd = marks[ends] > marks[ends - counts]
    if odd.any():
        find = regex.compile(pattern).findall
        parts = [find(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        own = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
        moved = pc.index_in(own.dictionary, words)
        new = own.dictionary.filter(pc.is_null(moved))
        at = np.asarray(pc.fill_null(moved, 0)).astype(np.int32)
        at[np.asarray(pc.is_null(moved))] = len(words) + np.arange(len(new), dtype=np.int32)
        words = pa.concat_arrays([words, new])
        pieces = np.split(codes, ends[:-1])
        k = 0
        own_codes = at[own.indices.to_numpy()] if len(own) else np.zeros(0, np.int32)
        for i, p in zip(np.flatnonzero(odd), parts, strict=True):
            pieces[i] = own_codes[k : k + len(p)]
            k += len(p)
        counts = np.array([len(p) for p in pieces], dtype=np.int64)
        codes = np.concatenate(pieces)
    return words, codes, counts


def encode_words(vocabulary: RankVocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words``, one after the other, and how many each has.

    Words that start with a space and hold no other outer white space are encoded
    many at a time, as a text; token sizes tell where each ends.
    """
    joined = np.asarray(pc.match_substring_regex(words, r"^ [^\s\p{Z}\x{85}\x{1c}-\x{1f}]")) & ~np.asarray(
        pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))
    )
    counts = np.zeros(len(words), np.int64)
    parts: list[np.ndarray] = []
    order: list[np.ndarray] = []
    together = np.flatnonzero(joined)
    for a in range(0, len(together), vocabulary.words_per_call):
        at = together[a : a + vocabulary.words_per_call]
        some = words.take(pa.array(at))
        ids = vocabulary.encode("".join(some.to_pylist()))
        ends = np.cumsum(np.asarray(pc.binary_length(some), dtype=np.int64))
        last = np.searchsorted(np.cumsum(vocabulary.token_sizes[ids]), ends, side="right")
        counts[at] = np.diff(last, prepend=0)
        parts.append(ids)
        order.append(at)
    alone = np.flatnonzero(~joined)
    for i, word in zip(alone, words.take(pa.array(alone)).to_pylist(), strict=True):
        ids = vocabulary.encode(word)
        counts[i] = len(ids)
        parts.append(ids)
    order.append(alone)
    where = np.concatenate(order)
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    stored = np.zeros(len(words), np.int64)
    stored[where] = np.cumsum(counts[where]) - counts[where]
    return ragged_take(ids, stored, counts, np.arange(len(words))), counts


def _pack_words(words: pa.Array) -> bytes:
    _, offsets, text = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
    return pack((to_planes(np.diff(ends)), text[ends[0] : ends[-1]].to_pybytes() if text else b""))


def _unpack_words(data: bytes) -> pa.Array:
    planes, text = unpack(data)
    offsets = np.concatenate([[0], np.cumsum(from_planes(planes))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])


_TYPES = {"file": pa.int32(), "block": pa.int64(), "part": pa.int32(), "payload": pa.binary()}
_MESSAGE = "file int, block long, part int, payload binary"


def _messages(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES.values(), strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=list(_TYPES))


def _cutter(pattern: str, buckets: int, bounds: np.ndarray, block_bytes: int, order_only: bool) -> Callable:
    """Per block, a message for each bucket with the distinct words in it, or one with the order of all words."""

    def send(file: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, texts = table["doc_id"].combine_chunks(), table["text"].combine_chunks()
        # Named by its content, so that both passes over the documents agree on the name.
        name = xxhash.xxh64()
        for column in (ids, texts):
            for buffer in column.buffers():
                name.update(buffer or b"-")
        block = name.intdigest() - (1 << 63)
        words, codes, counts = cut_words(texts, pattern)
        bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % buckets
        order = np.argsort(bucket, kind="stable")
        if order_only:
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            return _messages([(file, block, -1, pack((ids, counts, to_planes(place[codes]))))])
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        words = words.take(pa.array(order))
        return _messages(
            [
                (file, block, int(b), _pack_words(words[cuts[b] : cuts[b + 1]]))
                for b in np.flatnonzero(np.diff(cuts))
            ]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        sizes: dict[int, int] = {}
        for piece in text_slices(batches, block_bytes // 4):
            ids = np.asarray(pc.fill_null(piece.column("doc_id"), np.iinfo(np.int64).min))
            files = np.searchsorted(bounds, ids)
            for f in np.unique(files).tolist():
                own = piece if (files == f).all() else piece.filter(pa.array(files == f))
                held.setdefault(f, []).append(own)
                sizes[f] = sizes.get(f, 0) + own.column("text").nbytes
            while sizes and (max(sizes.values()) >= block_bytes or sum(sizes.values()) >= 2 * block_bytes):
                full = max(sizes, key=sizes.get)
                del sizes[full]
                yield send(full, held.pop(full))
                release_memory()
        while held:
            yield send(*held.popitem())
            release_memory()

    return cut


@functools.lru_cache(maxsize=1)
def _built(kind: type[RankVocabulary], data: bytes, pattern: str) -> RankVocabulary:
    """One vocabulary for all tasks of a worker: building it takes as long as encoding many words."""
    return kind(data, pattern)


def _word_encoder(vocabulary: RankVocabulary) -> Callable:
    """Encode each distinct word of many blocks once and answer every block that holds it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(np.asarray(pc.binary_length(batch.column("payload")), dtype=np.int64)) // WORD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    yield answer(batch.slice(a, b - a))
                    release_memory()

    def answer(words: pa.RecordBatch) -> pa.RecordBatch:
        lists = [_unpack_words(p) for p in words.column("payload").to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        own = _built(type(vocabulary), vocabulary.data, vocabulary.pattern)
        ids, counts = encode_words(own, coded.dictionary)
        starts = np.cumsum(counts) - counts
        codes = np.split(coded.indices.to_numpy(), np.cumsum([len(x) for x in lists])[:-1])
        answers = [pack((to_planes(ragged_take(ids, starts, counts, c)), to_planes(counts[c]))) for c in codes]
        return pa.RecordBatch.from_arrays([*words.columns[:-1], pa.array(answers, pa.binary())], names=list(_TYPES))

    return encode


def assemble(block: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Put the ids of a block's words in the places of the words.

    ``block`` holds the messages of one block. Yields document ids, the number of
    token ids of each document, and all token ids, for some documents at a time.
    """
    payloads = dict(zip(block["part"].to_pylist(), block["payload"].to_pylist(), strict=True))
    parts = [unpack(payloads[p]) for p in sorted(payloads) if p >= 0]
    ids = np.concatenate([from_planes(p[0]) for p in parts] or [np.zeros(0, np.int32)]).view(np.uint32)
    sizes = np.concatenate([from_planes(p[1]) for p in parts] or [np.zeros(0, np.int32)]).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    # Equal blocks have one name: they share the answers, each has its own order.
    orders = block.filter(pc.equal(block["part"], -1))["payload"].to_pylist()
    if not orders:
        raise ValueError("the documents changed between two reads: store them first")
    for order in orders:
        docs, counts, planes = unpack(order)
        codes = from_planes(planes)
        ends = np.concatenate([[0], np.cumsum(counts)])
        step = ends[:-1] // 300_000
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(counts)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            some = codes[ends[a] : ends[b]]
            upto = np.concatenate([[0], np.cumsum(sizes[some])])
            yield docs[a:b], np.diff(upto[ends[a : b + 1] - ends[a]]), ragged_take(ids, starts, sizes, some)


def encoded_blocks(
    docs: DataFrame,
    vocabulary: RankVocabulary,
    bounds: list[int] | None = None,
    buckets: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The messages ``(file, block, part, payload)`` from which ``assemble`` builds each block's ids.

    ``docs`` has doc_id and text. ``bounds``, in ascending order, cut the ids into
    ranges; a block holds documents of one range, whose number is ``file``.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settings = (vocabulary.pattern, buckets, np.array(bounds or [], np.int64), block_bytes)
    words = docs.mapInArrow(_cutter(*settings, order_only=False), _MESSAGE)
    # Cutting the texts again costs less than sending the order of all words along.
    orders = docs.mapInArrow(_cutter(*settings, order_only=True), _MESSAGE)
    return words.repartition(buckets, "part").mapInArrow(_word_encoder(vocabulary), _MESSAGE).union(orders)


def _collector(packed: bool) -> Callable:
    def collect(table: pa.Table) -> pa.Table:
        out = []
        for docs, counts, ids in assemble(table):
            offsets = np.concatenate([[0], np.cumsum(counts)])
            if packed:
                at = pa.py_buffer((offsets * 4).astype(np.int32))
                lists = pa.Array.from_buffers(pa.binary(), len(docs), [None, at, pa.py_buffer(ids.astype("<u4"))])
            else:
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            out.append(pa.RecordBatch.from_arrays([docs, lists], names=["doc_id", "ids"]))
        release_memory()
        return pa.Table.from_batches(out)

    return collect


def encode(
    docs: DataFrame,
    vocabulary: RankVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Token ids of every text: ``(doc_id, ids array<int>)``, one row per input row.

    With ``packed``, ``ids`` is binary instead: unsigned little-endian integers of 4
    bytes. NULL and empty texts give no ids; NULL and repeated doc_ids are kept as
    they are, since rows are put together by place. No special tokens are added.
    Other columns are ignored. ``docs`` is read twice and must give the same rows in
    the same order, as stored tables do; otherwise the job fails.
    """
    blocks = encoded_blocks(id_and_text(docs, id_col, text_col), vocabulary, buckets=buckets)
    kind = "binary" if packed else "array<int>"
    return blocks.groupBy("block").applyInArrow(_collector(packed), f"doc_id long, ids {kind}")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a column of arrays or packed ids, and where each row's begin and end."""
    if pa.types.is_binary(column.type):
        sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64) // 4
        flat = np.frombuffer(b"".join(x for x in column.to_pylist() if x), "<u4")
    else:
        sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
        flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat, np.concatenate([[0], np.cumsum(sizes)])


def decode(encoded: DataFrame, vocabulary: RankVocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the joined bytes of the ids in ``ids_col``, arrays or packed.

    The token-byte table is as large as the vocabulary and goes to every task,
    which looks up many ids at once. NULL ids give NULL, an id outside the
    vocabulary fails the job.
    """
    schema = encoded.select("*", F.lit(None).cast("binary").alias("decoded")).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary.token_bytes
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                column = part.column(part.schema.get_field_index(ids_col))
                flat, ends = _lists(column)
                found = table.take(pa.array(flat))
                if found.null_count:
                    raise ValueError("an id is not in the vocabulary")
                upto = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(found), dtype=np.int64))])
                data = found.buffers()[2] or pa.py_buffer(b"")
                whole = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(upto[ends]), data])
                whole = pc.if_else(pc.is_null(column), pa.scalar(None, pa.binary()), whole.cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, whole], names=[*part.schema.names, "decoded"])
            release_memory()

    return encoded.mapInArrow(look_up, schema)
