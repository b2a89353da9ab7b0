"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text


def learn(model: Callable, docs: DataFrame, labels: DataFrame, per_label: int) -> object | None:
    """``model`` trained on :func:`sample_texts`, or None where no document has a label."""
    examples = sample_texts(docs, labels, per_label)
    return model(examples) if examples else None


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """Whole texts and labels of up to ``per_label`` documents of each label.

    ``labels`` has doc_id and ``label``; rows with a NULL in either are passed over.
    Documents are picked by a hash of their id, so that a rerun trains on the same
    ones. At most ``per_label`` texts for each label reach the driver.
    """
    picked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label").dropna()
    picked = picked.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(64)))
    # The first of each slice, then the first of those: a frequent label doesn't meet in one task.
    for keys in (["label", "slice"], ["label"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label)
    picked = picked.drop("slice", "place")
    rows = id_and_text(docs).join(F.broadcast(picked), "doc_id").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
