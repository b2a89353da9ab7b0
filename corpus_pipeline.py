"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)`` and returns what
the next one reads as its documents; all but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import bpe, decontaminate, language, personal_data, simhash
from rentlens.llm.common import stored
from rentlens.llm.queries import language_model, read, tokenizer_file
from rentlens.llm.vocabulary import load


_KEY = "_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text, which tells rows apart where ids are missing or repeat."""
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """What operators read, with the hash as the id."""
    return _keyed(docs).select(F.col(_KEY).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters, which are in no language; ``lang`` becomes the predicted language.

    Where no document names its language, there is nothing to predict from, and ``lang`` stays as it is.
    """
    model = language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_by_key(docs), model).groupBy(F.col("doc_id").alias(_KEY)).agg(F.max("lang_pred").alias("_lang"))
    joined = _keyed(docs).join(found.filter(F.col("_lang") != language.UNDETERMINED), _KEY)
    return joined.select(*(F.col("_lang").alias("lang") if c == "lang" else F.col(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; a missing id comes last."""
    groups = simhash.near_duplicates(_by_key(docs), shingle=4, max_distance=4)
    groups = groups.groupBy(F.col("doc_id").alias(_KEY), "component_id").agg(F.count("*").alias("_copies"))
    named = groups.join(_keyed(docs).select(_KEY, "doc_id").distinct(), _KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", _KEY, "_copies")).alias("first")
    kept = stored(named.groupBy("component_id").agg(first).select(f"first.{_KEY}", "first._copies"), "kept")
    joined = _keyed(docs).join(kept, _KEY)
    # Only rows that repeat both id and text need to be compared.
    repeated = joined.filter("_copies > 1").dropDuplicates([_KEY])
    return joined.filter("_copies = 1").unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.contaminated(_by_key(docs), read(spark, root, "benchmark"))
    return _keyed(docs).join(leaks.select(F.col("doc_id").alias(_KEY)).distinct(), _KEY, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, load(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
