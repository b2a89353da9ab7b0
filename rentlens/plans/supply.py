"""Housing supply over time: what appears, what goes, how long offers last, how rents move.

All reports follow postings through the item feed and place them in the city and
district of their document in the merged store. A posting crawled millions of times is
one row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.operators.grouped import discrete_quantile
from rentlens.operators.latest import upsert_latest
from rentlens.plans.feed import utc_date
from rentlens.plans.market import DISTRICT, _null_safe_join
from rentlens.sources.tables import CrawlTables

_MICROS_PER_DAY = 86_400_000_000


def month_of(ts: str) -> Column:
    """The UTC month of a timestamp, as ``yyyy-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def posting_places(store: DataFrame, items: DataFrame) -> DataFrame:
    """(Posting_id, city, district) of every document in the merged store."""
    snap = upsert_latest(store, items, "Posting_id", "crawl_seq", ["Posting_id", "City", "District"])
    return snap.filter(F.col("Posting_id").isNotNull()).select(
        "Posting_id", F.col("City").alias("city"), tx.strip_terms("District", vocab.DISTRICT_TERMS).alias("district")
    )


def posting_spans(store: DataFrame, items: DataFrame, idle_days: int = 30) -> DataFrame:
    """First and last crawl of every posting in the feed, and what became of it.

    ``appeared``: the store did not hold the posting before the feed. ``ended``: its last
    crawl is more than ``idle_days`` before the newest one of all items.
    """
    newest = items.agg(F.max(F.unix_micros("crawled_at")).alias("t")).first()["t"] or 0
    spans = items.filter(F.col("Posting_id").isNotNull()).groupBy("Posting_id").agg(
        F.min("crawled_at").alias("first_at"), F.max("crawled_at").alias("last_at")
    )
    known = store.select("Posting_id", F.lit(True).alias("known")).distinct()
    ended = F.unix_micros("last_at") < newest - idle_days * _MICROS_PER_DAY
    return spans.join(known, "Posting_id", "left").select(
        "Posting_id", "first_at", "last_at", F.col("known").isNull().alias("appeared"), ended.alias("ended")
    )


def churn(store: DataFrame, items: DataFrame) -> DataFrame:
    """Postings that appeared and disappeared, per city, district and month."""
    spans = posting_spans(store, items).join(posting_places(store, items), "Posting_id")
    events = F.array(
        F.when(F.col("appeared"), F.struct(month_of("first_at").alias("month"), F.lit(1).alias("come"), F.lit(0).alias("gone"))),
        F.when(F.col("ended"), F.struct(month_of("last_at").alias("month"), F.lit(0).alias("come"), F.lit(1).alias("gone"))),
    )
    return (
        spans.select(*DISTRICT, F.inline(F.array_compact(events)))
        .groupBy(*DISTRICT, "month")
        .agg(F.sum("come").alias("n_appeared"), F.sum("gone").alias("n_disappeared"))
    )


def time_on_market(store: DataFrame, items: DataFrame) -> DataFrame:
    """The share of offers still online after so many days, per city and district.

    A product-limit estimate: offers that have not ended count as long as they were seen.
    One row for each age at which an offer of the district ended.
    """
    spans = posting_spans(store, items).filter("appeared").join(posting_places(store, items), "Posting_id")
    age = F.floor((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(_MICROS_PER_DAY)).cast("int")
    per_age = spans.groupBy(*DISTRICT, age.alias("days")).agg(
        F.count("*").alias("n"), F.count_if("ended").alias("n_ended")
    )
    # A district has at most one row per day of crawling here.
    older = Window.partitionBy(*DISTRICT).orderBy(F.col("days").desc())
    at_risk = per_age.select(*DISTRICT, "days", F.sum("n").over(older).alias("n_at_risk"), "n_ended").filter("n_ended > 0")
    younger = Window.partitionBy(*DISTRICT).orderBy("days")
    stays = 1 - F.col("n_ended") / F.col("n_at_risk")
    return at_risk.select(*DISTRICT, "days", "n_at_risk", "n_ended", F.product(stays).over(younger).alias("share_online"))


def monthly_prices(items: DataFrame) -> DataFrame:
    """(Posting_id, month_no, price): each posting's last asked rent in every month it was crawled.

    ``month_no`` counts months, so that neighbouring months differ by one.
    """
    day = utc_date("crawled_at")
    states = items.filter(F.col("Posting_id").isNotNull()).groupBy(
        "Posting_id", (F.year(day) * 12 + F.month(day) - 1).alias("month_no")
    )
    last = F.max_by("Rental_price", F.struct("crawled_at", "crawl_seq")).alias("Rental_price")
    return states.agg(last).select("Posting_id", "month_no", tx.scaled_amount("Rental_price", vocab.PRICE_FACTOR).alias("price"))


def rent_trend(store: DataFrame, items: DataFrame) -> DataFrame:
    """Median rents per city, district and month, and their change at unchanged supply.

    ``like_for_like`` compares each posting with itself in the calendar month before and
    leaves out those not priced in both, so a month with dearer new offers is no rise.
    """
    in_order = Window.partitionBy("Posting_id").orderBy("month_no")
    before = F.lag(F.struct("month_no", "price")).over(in_order)
    prices = monthly_prices(items).withColumn("before", before)
    both = (F.col("before.month_no") == F.col("month_no") - 1) & (F.col("before.price") > 0) & (F.col("price") > 0)
    rows = prices.join(posting_places(store, items), "Posting_id").select(
        *DISTRICT, "month_no", "price", F.when(both, F.col("price") / F.col("before.price")).alias("change")
    )
    keys = [*DISTRICT, "month_no"]
    out = rows.groupBy(*keys).agg(F.count("*").alias("n_postings"), F.count("price").alias("n_priced"))
    for value, name in (("price", "median_price"), ("change", "like_for_like")):
        out = _null_safe_join(out, discrete_quantile(rows, keys, value, 0.5, name), keys)
    month = F.format_string("%04d-%02d", F.floor(F.col("month_no") / 12), F.col("month_no") % 12 + 1)
    return out.select(*DISTRICT, month.alias("month"), "n_postings", "n_priced", "median_price", "like_for_like")


# ---------------------------------------------------------------- jobs


def listing_churn_by_district(spark: SparkSession, root: str) -> DataFrame:
    """How many postings appeared and disappeared per city, district and month."""
    t = CrawlTables(spark, root)
    return churn(t.listing_store, t.listing_items)


def time_on_market_by_district(spark: SparkSession, root: str) -> DataFrame:
    """How fast offers go, per city and district."""
    t = CrawlTables(spark, root)
    return time_on_market(t.listing_store, t.listing_items)


def rent_trend_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Median rent and like-for-like change per city, district and month."""
    t = CrawlTables(spark, root)
    return rent_trend(t.listing_store, t.listing_items)
