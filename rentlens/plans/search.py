"""The keyword search index over the published posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.plans import listing as L


def index_posts(post: DataFrame, stopwords: Sequence[str] = vocab.STOP_WORDS, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``(word, post_id, n, weight)``: every word of every post, weighted by BM25.

    A post's words are the runs of letters, marks and digits in its title and content,
    lower-cased and composed, without stop words. ``weight`` grows with the word's ``n``
    occurrences in the post and falls with the post's length and with the number of posts
    that hold the word. Posts without an id are left out; those without words have no rows
    but count as posts.
    """
    posts = post.filter(F.col("post_id").isNotNull())
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    composed = posts.select("post_id", tx.composed(F.lower(text)).alias("text"))
    found = F.regexp_extract_all("text", F.lit("[\\p{L}\\p{M}\\p{N}]+"), F.lit(0))
    words = composed.select("post_id", tx.remove_stopwords(found, stopwords).alias("words"))
    words = words.select("post_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = words.groupBy("word", "post_id", "length").agg(F.count("*").alias("n")).checkpoint()
    n_posts = posts.count()
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / max(n_posts, 1)
    held = counts.groupBy("word").agg(F.count("*").alias("held"))
    rarity = F.log(1 + (n_posts - F.col("held") + 0.5) / (F.col("held") + 0.5))
    length = k1 * (1 - b + b * F.col("length") / (mean or 1.0))
    weight = rarity * (k1 + 1) * F.col("n") / (F.col("n") + length)
    return counts.join(held, "word").select("word", "post_id", "n", weight.alias("weight"))


def listing_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The search index of the published posts."""
    return index_posts(L.model(spark, root).post)
