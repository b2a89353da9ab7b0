"""Keyed "latest row wins" merges, the document store's upsert as a Spark job.

The store replaces a whole document when an item with the same key arrives,
so the merged state of a key is the row with the greatest sequence number
among the stored document and all of its items. That is an aggregation, not
a window: ``max_by`` over a struct keeps the winning row, Spark computes it
partially on the map side, and a key that holds a third of all items
collapses to one row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    first_col: str = "first_seq",
    first_from: str | None = None,
) -> DataFrame:
    """One row per ``key`` (NULL keys form one group) holding the latest ``values``.

    The winner is the row with the greatest ``order``; all of ``values`` come
    from it, so a later NULL erases an earlier value. ``first_col`` is the
    smallest ``first_from`` (default: ``order``) of the key. Exact copies of a
    row (same ``order``) are harmless: they carry the same values.
    """
    payload = F.struct(*[F.col(c) for c in values if c != key], F.col(order).alias("_order"))
    first_src = F.col(first_from or order)
    merged = rows.groupBy(key).agg(
        F.max_by(payload, F.col(order)).alias("_w"),
        F.min(first_src).alias(first_col),
    )
    out = [F.col(key)]
    out += [F.col(f"_w.{c}").alias(c) for c in values if c != key]
    out += [F.col("_w._order").alias(order), F.col(first_col)]
    return merged.select(*out)


def new_document_id(first_seq: Column) -> Column:
    """Id for a document the store did not hold: 24 lower-case hex digits.

    Store-assigned ids begin with the creation time in seconds, so they are
    never zero in their leading eight digits. A new id is the document's
    creation sequence number written into the remaining sixteen, behind eight
    zeros: unique because each sequence number stands for one write, never
    equal to a store-assigned id, and the same on every run and replay.
    """
    return F.concat(F.lit("00000000"), F.lpad(F.lower(F.hex(first_seq)), 16, "0"))


def upsert_latest(
    current: DataFrame | None,
    updates: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    id_col: str = "doc_id",
    first_col: str = "first_seq",
) -> DataFrame:
    """Merge ``updates`` into ``current`` (one row per key) by latest ``order``.

    New keys are inserted and known keys replaced whole by their latest row.
    ``current`` carries ``id_col`` and ``first_col``; a known key keeps its id
    and its creation order (the smallest ``first_col``), and a new key gets
    :func:`new_document_id`. Applying the same updates again changes nothing.
    Output columns: ``id_col``, ``values``, ``order``, ``first_col``.
    """
    upd = updates.select(
        F.lit(None).cast("string").alias(id_col),
        *[F.col(c) for c in values],
        F.col(order),
        F.col(order).alias(first_col),
    )
    if current is not None:
        cur = current.select(id_col, *values, order, first_col)
        rows = cur.unionByName(upd)
    else:
        rows = upd
    payload = F.struct(*[F.col(c) for c in values if c != key], F.col(order).alias("_order"))
    merged = rows.groupBy(key).agg(
        F.max_by(payload, F.col(order)).alias("_w"),
        F.min(first_col).alias(first_col),
        F.max(id_col).alias("_id"),
    )
    return merged.select(
        F.coalesce(F.col("_id"), new_document_id(F.col(first_col))).alias(id_col),
        *[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in values],
        F.col("_w._order").alias(order),
        F.col(first_col),
    )
