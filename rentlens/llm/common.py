"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import work_path


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (long) and the text (string, NULL as empty): nothing else reaches a scan or a task."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def pack(value: object) -> bytes:
    """A compact binary form of numpy and Arrow arrays, for a binary column."""
    return zstandard.ZstdCompressor(1).compress(pickle.dumps(value, 5))


def unpack(data: bytes) -> object:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def to_planes(numbers: np.ndarray) -> np.ndarray:
    """Integers of 4 bytes as byte planes, which compress better than whole integers."""
    return np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)


def from_planes(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece hold about ``max_bytes``.

    A text is never cut: one that is longer comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.binary_length(batch.column("text")), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark reuses a Python worker for later tasks and stages, beside others that run then:
    what its allocators keep would add up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[c] : starts[c] + lengths[c]]`` for every c in ``codes``."""
    n = lengths[codes].astype(np.int64)
    before = np.cumsum(n) - n
    where = np.repeat(starts[codes] - before, n)
    where += np.arange(len(where))
    return values[where]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
