"""Token ids as files of length-delimited binary records, with an offset index.

Each record is framed as

    length   8 bytes, little-endian: size of the data in bytes
    check    4 bytes: masked CRC-32C of the length
    data     the document
    check    4 bytes: masked CRC-32C of the data

which readers of length-delimited training records understand. The data are the
document's id (8 bytes), a flag that is 0 where that id is NULL (4), the number
of token ids (4), and the ids in 2 bytes each where the vocabulary allows it,
else 4, padded to a multiple of 4 bytes.

Files hold consecutive ranges of document ids and are named in that order. The
index, a Parquet table beside them, has one row per record, so that a reader can
fetch records in shuffled order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.bpe import assemble, encoded_blocks
from rentlens.llm.common import id_and_text
from rentlens.llm.vocabulary import RankVocabulary

#: Documents in a file.
DOCS_PER_FILE = 8192

_POLYNOMIAL = 0x82F63B78  # CRC-32C, bits reversed
_MASK = 0xA282EAD8  # added to a rotated check, so that checks of data holding checks stay sound


def _zero_word() -> np.ndarray:
    """What four zero bytes make of each single bit of a check."""
    images = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
    for _ in range(32):
        images = (images >> 1) ^ np.where(images & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return images


def _table(images: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits as four tables, one per byte."""
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.stack(
        [np.bitwise_xor.reduce(np.where(bits, images[8 * p : 8 * p + 8], 0), axis=1).astype(np.uint32) for p in range(4)]
    )


def _apply(table: np.ndarray, x: np.ndarray) -> np.ndarray:
    return table[0][x & 255] ^ table[1][(x >> 8) & 255] ^ table[2][(x >> 16) & 255] ^ table[3][x >> 24]


def _shifts(levels: int) -> list[np.ndarray]:
    """Tables that move a check past 1, 2, 4, ... zero words."""
    images, out = _zero_word(), []
    for _ in range(levels):
        out.append(_table(images))
        images = _apply(out[-1], images)
    return out


_SHIFTS = _shifts(30)


def masked_crc32c(records: list[np.ndarray]) -> np.ndarray:
    """Masked CRC-32C of every record, an array of little-endian 32-bit words.

    A check is linear in its data: neighbouring halves are joined pairwise for
    many records at once. Zeros in front change nothing, so records of like
    length share a matrix, aligned on the right.
    """
    checks = np.zeros(len(records), np.uint32)
    sizes = np.array([len(r) for r in records], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    a = 0
    while a < len(order):
        b = a + 1
        # a matrix of about 4 MB at most, unless one record is larger
        while b < len(order) and (b - a + 1) * max(1, sizes[order[b]]) <= 1 << 20 and sizes[order[b]] <= 2 * sizes[order[a]]:
            b += 1
        width = 1 << int(max(1, sizes[order[b - 1]]) - 1).bit_length()
        x = np.zeros((b - a, width), np.uint32)
        for row, i in zip(x, order[a:b], strict=True):
            if sizes[i]:
                row[width - sizes[i] :] = records[i]
                row[width - sizes[i]] ^= 0xFFFFFFFF
        level = 0
        while x.shape[1] > 1:
            x = _apply(_SHIFTS[level], x[:, ::2]) ^ x[:, 1::2]
            level += 1
        found = _apply(_SHIFTS[0], x[:, 0]) ^ np.uint32(0xFFFFFFFF)
        checks[order[a:b]] = np.where(sizes[order[a:b]] > 0, found, 0)
        a = b
    return ((checks >> 15) | (checks << 17)) + np.uint32(_MASK)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``: a local or mounted folder, or the scheme's own."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def frame(docs: list[int | None], ids: list[np.ndarray], wide: bool) -> tuple[bytes, np.ndarray]:
    """The bytes of a file of records, and where each record starts and the last ends."""
    data = []
    for doc, own in zip(docs, ids, strict=True):
        size = len(own) if wide else (len(own) + 1) // 2
        record = np.zeros(4 + size, "<u4")
        record[:2] = np.array([doc or 0], "<i8").view("<u4")
        record[2:4] = doc is not None, len(own)
        record[4:].view("<u4" if wide else "<u2")[: len(own)] = own
        data.append(record)
    lengths = np.array([r.nbytes for r in data], "<u8")
    heads = masked_crc32c(list(lengths.view("<u4").reshape(-1, 2)))
    tails = masked_crc32c(data)
    starts = np.concatenate([[0], np.cumsum(lengths.astype(np.int64) + 16)])
    out = np.zeros(starts[-1] // 4, "<u4")
    for at, n, head, record, tail in zip(starts[:-1] // 4, lengths, heads, data, tails, strict=True):
        end = at + 3 + len(record)
        out[at], out[at + 1], out[at + 2] = n & 0xFFFFFFFF, n >> 32, head
        out[at + 3 : end] = record
        out[end] = tail
    return out.tobytes(), starts


def unframe(content: bytes | pa.Buffer, wide: bool) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document id and token ids of every record; fails where a check does not hold."""
    words = np.frombuffer(content, "<u4")
    heads, data, checks, at = [], [], [], 0
    while at < len(words):
        n = (int(words[at]) | int(words[at + 1]) << 32) // 4
        heads.append(words[at : at + 2])
        data.append(words[at + 3 : at + 3 + n])
        checks.append((words[at + 2], words[at + 3 + n]))
        at += n + 4
    if at != len(words) or not np.array_equal(
        np.array(checks, np.uint32).reshape(-1, 2), np.stack([masked_crc32c(heads), masked_crc32c(data)], axis=1)
    ):
        raise ValueError("a record file is damaged")
    for record in data:
        doc = int(record[:2].view("<i8")[0]) if record[2] else None
        yield doc, record[4:].view("<u4" if wide else "<u2")[: record[3]]


def _writer(path: str, end_id: int | None, wide: bool) -> Callable:
    """Write the file of one range of documents; a repeated task replaces it with the same bytes."""

    def write(key: tuple, table: pa.Table) -> pa.Table:
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        end = np.array([] if end_id is None else [end_id], np.uint32)
        kind = np.uint32 if wide else np.uint16
        for block in table["block"].unique():
            for some, counts, flat in assemble(table.filter(pa.compute.equal(table["block"], block))):
                docs += some.to_pylist()
                ids += [np.concatenate([x, end]).astype(kind) for x in np.split(flat, np.cumsum(counts)[:-1])]
        order = sorted(range(len(docs)), key=lambda i: (docs[i] is not None, docs[i] or 0))
        docs, ids = [docs[i] for i in order], [ids[i] for i in order]
        content, starts = frame(docs, ids, wide)
        name = f"part-{key[0].as_py():08d}.records"
        store, folder = _file_system(path)
        store.create_dir(folder, recursive=True)
        own = f"{folder}/_{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as f:
            f.write(content)
        store.move(own, f"{folder}/{name}")
        return pa.table(
            {
                "doc_id": pa.array(docs, pa.int64()),
                "file": pa.array([name] * len(docs)),
                "offset": pa.array(starts[:-1], pa.int64()),
                "bytes": pa.array(np.diff(starts), pa.int64()),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
            }
        )

    return write


def is_wide(vocabulary: RankVocabulary) -> bool:
    return len(vocabulary.token_sizes) > 1 << 16


def write_records(
    docs: DataFrame,
    vocabulary: RankVocabulary,
    path: str,
    end_id: int | None = None,
    docs_per_file: int = DOCS_PER_FILE,
) -> DataFrame:
    """Encode ``docs`` and write them to ``path`` in ascending order of doc_id; returns the index.

    ``end_id`` is appended to every document. NULL ids come first, equal ids stay
    in one file, NULL and empty texts give a record with the end id alone, and an
    empty table gives no file and an empty index. ``path`` must be a new folder
    that every executor reaches.
    """
    rows = id_and_text(docs)
    files = max(1, -(-rows.select("doc_id").count() // docs_per_file))
    cuts = [i / files for i in range(1, files)]
    bounds = rows.select(F.percentile_approx("doc_id", cuts, 100_000)).first()[0] if cuts else []
    blocks = encoded_blocks(rows, vocabulary, sorted(set(bounds or [])))
    blocks.groupBy("file").applyInArrow(
        _writer(f"{path}/data", end_id, is_wide(vocabulary)),
        "doc_id long, file string, offset long, bytes long, n_tokens long",
    ).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Every document in the files at ``path``: doc_id, file, place in the file, and its ids.

    Also ``start``, the number of ids in all documents before it.
    """
    index = spark.read.parquet(f"{path}/index")
    # One row per file: a small table, so a running total in one task is cheap.
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(f"{path}/data")
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{folder}/{name}") as f:
                    content = f.read_buffer()
                rows = []
                for place, (doc, ids) in enumerate(unframe(content, wide)):
                    rows.append((name, place, doc, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    # Tasks get names and open the files themselves, so that no file passes through the JVM as one value.
    files = totals.repartition(max(1, index.select("file").distinct().count()), "file")
    return files.mapInArrow(parse, "file string, place long, doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"file": pa.string(), "place": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)], names=list(types)
    )


