"""Corpus jobs over the stored tables: each a function of ``(spark, root)``.

They apply an operator with its production settings to a whole table and return
one row per input row, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (
    alignment,
    bpe,
    decontaminate,
    html,
    language,
    learning,
    neighbours,
    personal_data,
    quality,
    records,
    shards,
    simhash,
    toxicity,
    vocabulary,
)
from rentlens.llm.common import fold
from rentlens.session import work_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    Equal digests of the decoded bytes and the source text show that no byte is lost.
    """
    words = vocabulary.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(read(spark, root, "documents"), words, packed=True)
    return bpe.decode(encoded, words).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as binary records and report what the files hold."""
    words = vocabulary.load(tokenizer_file("byte_bpe_50k.json"))
    path = work_path(spark, "token-records")
    records.write_records(read(spark, root, "documents"), words, path, end_id=0)
    found = records.read_records(spark, path, records.is_wide(words))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles differ in four bits or fewer."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def language_model(docs: DataFrame, per_language: int = 500) -> language.LanguageModel | None:
    """Learn languages from up to ``per_language`` documents each, one fold of four held out."""
    known = docs.filter(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    return learning.learn(language.LanguageModel, docs, known, per_language)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read(spark, root, "documents")
    found = language.identify(docs, language_model(docs))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def _known(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Labels to learn from: one fold of five is held out."""
    return read(spark, root, "labels").filter(fold("doc_id", 5) != 0).select("doc_id", F.col(label).alias("label"))


def _judged(found: DataFrame, threshold: float) -> DataFrame:
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str, per_label: int = 1000) -> DataFrame:
    """Score every document for quality; the model learns from ``per_label`` documents of either label."""
    docs = read(spark, root, "documents")
    model = learning.learn(quality.QualityModel, docs, _known(spark, root, "quality"), per_label)
    return _judged(quality.score(docs, model), 0.3)


def document_toxicity(spark: SparkSession, root: str, per_label: int = 600) -> DataFrame:
    """Score every document for toxicity; the network learns from ``per_label`` documents of either label."""
    docs = read(spark, root, "documents")
    model = learning.learn(toxicity.ToxicityModel, docs, _known(spark, root, "toxic"), per_label)
    return _judged(toxicity.score(docs, model), 0.5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    found = html.main_texts(read(spark, root, "pages"), html.ArticleModel())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data.spans(read(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.FORMATS]
    known = F.filter("found", lambda s: s["kind"] != personal_data.OTHER)
    return found.select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find every document that holds a benchmark item, and which."""
    return decontaminate.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.search(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts; each row's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shards.shuffle(docs, 40)
    # Even row counts leave no stable place when a shard is added.
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align byte-level and piece tokens in every document, and count their links."""
    sides = (vocabulary.load(tokenizer_file(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align(read(spark, root, "documents"), *sides)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
