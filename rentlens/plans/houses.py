"""Houses that are one address spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.plans import listing as L
from rentlens.plans.market import _null_safe_join

PLACE = ["address", "ward", "district", "city"]


def address_words(value: str) -> Column:
    """The words of an address part, joined by spaces: lower-cased, composed, without administrative words.

    Words end at white space and commas. NULL stays NULL; text without words gives ''.
    """
    words = F.split(tx.composed(F.lower(value)), "(?U)[\\s,]+")
    return F.array_join(F.filter(words, lambda w: ~w.isin("", *vocab.PLACE_WORDS)), " ")


def link_addresses(house: DataFrame) -> DataFrame:
    """Per house: ``address_id``, the first house at its address, and ``n_houses`` there.

    Houses share an address when address, ward, district and city have the same words in
    the same order; a missing part equals only a missing one. A house without an address
    stands alone. The first house is that with the smallest number, not the first in text
    order.
    """
    number = F.substring("house_id", len(vocab.HOUSE_ID_PREFIX) + 1, 20).cast("long")
    words = house.select("house_id", number.alias("number"), *[address_words(c).alias(c) for c in PLACE])
    # Python composes the text; written once, its result serves both the counts and the join.
    words = words.withColumn("alone", F.when(F.coalesce("address", F.lit("")) == "", F.col("house_id"))).checkpoint()
    keys = [*PLACE, "alone"]
    shared = words.groupBy(*keys).agg(F.min("number").alias("first"), F.count("*").alias("n_houses"))
    first = F.concat(F.lit(vocab.HOUSE_ID_PREFIX), F.col("first").cast("string"))
    return _null_safe_join(words, shared, keys).select("house_id", first.alias("address_id"), "n_houses")


def consolidate_houses(spark: SparkSession, root: str) -> DataFrame:
    """Which houses of the house table are one address."""
    return link_addresses(L.model(spark, root).house)
