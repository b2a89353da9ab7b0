"""Market reports over the cleaned listings and the post table.

Groups compare text exactly and keep a NULL city or district as a group of
its own. Reports that need a post's tags derive them from the same listing
row that carries the city and district, so no extra join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.operators.grouped import discrete_quantile, top_k_per_group
from rentlens.plans import listing as L

DISTRICT = ["city", "district"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, on=cond, how=how)
    return out.drop(*[f"_r_{k}" for k in keys])


def rent_stats(listings: DataFrame) -> DataFrame:
    """Per (city, district): counts, min, max, mean and median monthly rent."""
    base = listings.groupBy(*DISTRICT).agg(
        F.count("*").alias("n_posts"),
        F.count("rental_price").alias("n_priced"),
        F.min("rental_price").alias("min_price"),
        F.max("rental_price").alias("max_price"),
        F.avg("rental_price").alias("avg_price"),
    )
    median = discrete_quantile(listings, DISTRICT, "rental_price", 0.5, "median_price")
    return _null_safe_join(base, median, DISTRICT)


def rent_stats_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rent statistics per city and district."""
    return rent_stats(L.listing_columns(spark, root, *DISTRICT, "rental_price"))


def rent_by_district_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly rent by district (rows) and bedroom count (columns)."""
    lst = L.model(spark, root).listings
    beds, price = F.col("num_bedrooms"), F.col("rental_price")

    def cell(cond):
        return F.avg(F.when(cond & price.isNotNull(), price))

    return lst.groupBy(*DISTRICT).agg(
        cell(beds == 1).alias("beds_1"),
        cell(beds == 2).alias("beds_2"),
        cell(beds == 3).alias("beds_3"),
        cell(beds == 4).alias("beds_4"),
        cell(beds >= 5).alias("beds_5_plus"),
    )


def price_per_m2_by_ward(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly rent per square metre in each ward."""
    lst = L.listing_columns(spark, root, *DISTRICT, "ward", "rental_price", "room_area")
    usable = lst.filter(F.col("rental_price").isNotNull() & (F.col("room_area") > 0))
    return usable.groupBy("city", "district", "ward").agg(
        F.count("*").alias("n"),
        F.avg(F.col("rental_price") / F.col("room_area")).alias("avg_price_per_m2"),
    )


def listings_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Post counts, mean rent and mean views per listing type."""
    lst = L.listing_columns(spark, root, "type_listing", "rental_price", "views")
    post = lst.withColumn("views", tx.strict_int("views"))
    return post.groupBy("type_listing").agg(
        F.count("*").alias("n_posts"),
        F.count("rental_price").alias("n_priced"),
        F.avg("rental_price").alias("avg_price"),
        F.avg("views").alias("avg_views"),
    )


def poster_activity(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The most active posters with their post and distinct-house counts.

    The global top-n runs as a per-partition top-n plus a merge of those
    candidates (``orderBy().limit()``), never a full sort of all posters.
    """
    post = L.model(spark, root).post
    per_poster = post.groupBy("poster").agg(
        F.count("*").alias("n_posts"), F.count_distinct("house_id").alias("n_houses")
    )
    top_rows = per_poster.orderBy(F.col("n_posts").desc(), F.col("poster").asc()).limit(top)
    # The ranking window sees only the ``top`` surviving rows.
    w = F.row_number().over(Window.orderBy(F.col("n_posts").desc(), F.col("poster").asc()))
    return top_rows.select(w.cast("int").alias("rank"), "poster", "n_posts", "n_houses")


def top_viewed_per_district(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most viewed posts of each city and district."""
    lst = L.listing_columns(spark, root, *DISTRICT, "post_id", "views")
    viewed = lst.select(*DISTRICT, "post_id", tx.strict_int("views").alias("views")).filter(
        F.col("views").isNotNull() & F.col("post_id").isNotNull()
    )
    ranked = top_k_per_group(
        viewed, DISTRICT, [F.col("views").desc(), F.col("post_id").asc()], k, F.col("post_id")
    )
    return ranked.select(*DISTRICT, F.col("rank").cast("int"), "post_id", "views")


def posts_per_house(spark: SparkSession, root: str) -> DataFrame:
    """Per house: posts, distinct posters and the range of asked rents."""
    m = L.model(spark, root)
    per_house = m.post.groupBy("house_id").agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("poster").alias("n_posters"),
        F.min("rental_price").alias("min_price"),
        F.max("rental_price").alias("max_price"),
    )
    joined = m.house.select("house_id").join(per_house, "house_id", "left")
    return joined.select(
        "house_id",
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        F.coalesce("n_posters", F.lit(0)).alias("n_posters"),
        "min_price",
        "max_price",
    )


def posting_month(date_text) -> F.Column:
    """'yyyy-MM' of a d/M/yyyy date text that is a real calendar date; else NULL."""
    pattern = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z"
    c = F.col(date_text)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(c, pattern, 3),
        F.lpad(F.regexp_extract(c, pattern, 2), 2, "0"),
        F.lpad(F.regexp_extract(c, pattern, 1), 2, "0"),
    )
    day = F.when(c.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
    return F.date_format(day, "yyyy-MM")


def monthly_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """New listings per city and month of the posting date shown on the page."""
    lst = L.listing_columns(spark, root, "city", "publish_date")
    return lst.groupBy("city", posting_month("publish_date").alias("month")).agg(
        F.count("*").alias("n_posts")
    )


def street_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The raw street spellings the cleaning chain merges into each clean street.

    A clean street depends only on its own row's raw street, so the report
    reads the kept snapshot rows directly instead of joining back.
    """
    snap = L.snapshot(spark, root).filter(
        F.col("District").isNotNull() & F.col("Ward").isNotNull() & F.col("poster").isNotNull()
    )
    raw = snap.select(tx.fallback_segment("Street", "Address").alias("raw"))
    pairs = raw.select(
        tx.title_case(tx.strip_terms("raw", vocab.STREET_TERMS)).alias("street"), "raw"
    ).filter(F.col("street").isNotNull())
    per_variant = pairs.groupBy("street", "raw").agg(F.count("*").alias("_n"))
    out = per_variant.groupBy("street").agg(
        F.sum("_n").alias("n_posts"),
        F.count("*").alias("n_variants"),
        F.array_sort(F.collect_list("raw")).alias("variants"),
    )
    return out.select("street", F.col("n_posts").cast("long"), "n_variants", "variants")


def duplicate_posts_same_house(spark: SparkSession, root: str) -> DataFrame:
    """Posts for the same house whose titles agree up to case and spacing."""
    post = L.model(spark, root).post.filter(
        F.col("post_id").isNotNull() & F.col("title").isNotNull()
    )
    keyed = post.select("house_id", tx.normalized_key("title").alias("title_key"), "post_id")
    groups = keyed.groupBy("house_id", "title_key").agg(
        F.count("*").alias("n_posts"), F.array_sort(F.collect_list("post_id")).alias("post_ids")
    )
    return groups.filter(F.col("n_posts") >= 2)


def _listing_tags(m: L.ListingModel) -> DataFrame:
    """Each listing's (city, district, post_id) with its amenity tags."""
    lst = m.listings.select(*DISTRICT, "post_id", tx.join_text("content").alias("content"))
    keyed = lst.select(F.struct(*DISTRICT, "post_id").alias("_key"), "content")
    tags = L.amenity_tags(keyed, m.lexicon, id_col="_key")
    return tags.select(*[F.col(f"_key.{c}").alias(c) for c in (*DISTRICT, "post_id")], "amenities")


def amenity_counts_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Amenity mentions per city and district, with their share of the district's posts."""
    m = L.model(spark, root)
    tagged = _listing_tags(m).filter(F.col("post_id").isNotNull())
    totals = tagged.groupBy(*DISTRICT).agg(F.count("*").alias("n_district_posts"))
    per = tagged.select(*DISTRICT, "post_id", F.explode_outer("amenities").alias("amenity_name")).filter(
        F.col("amenity_name").isNotNull()
    )
    counts = per.groupBy(*DISTRICT, "amenity_name").agg(F.count_distinct("post_id").alias("n_posts"))
    joined = _null_safe_join(counts, totals, DISTRICT)
    return joined.select(
        *DISTRICT,
        "amenity_name",
        "n_posts",
        "n_district_posts",
        (F.col("n_posts") / F.col("n_district_posts")).alias("share"),
    )


def amenity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts mentioning each pair of amenities together.

    A post's tag set is bounded by the lexicon size, so the pairs of one
    post are bounded too (at most 105 for 15 keywords).
    """
    m = L.model(spark, root)
    # Outer generators and filters on their outputs: a size test on the tags
    # would be pushed below the projection that computes them and run the
    # tagging twice.
    tags = m.tags.filter(F.col("post_id").isNotNull())
    a = tags.select(
        "post_id", "amenities", F.posexplode_outer("amenities").alias("i", "amenity_a")
    ).filter(F.col("amenity_a").isNotNull())
    pairs = a.select(
        "post_id",
        "amenity_a",
        F.explode_outer(F.slice("amenities", F.col("i") + 2, 1 << 20)).alias("amenity_b"),
    ).filter(F.col("amenity_b").isNotNull())
    return pairs.groupBy("amenity_a", "amenity_b").agg(F.count_distinct("post_id").alias("n_posts"))


def approx_distinct_posters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posters per city (HyperLogLog++, about 1% error)."""
    lst = L.listing_columns(spark, root, "city", "poster")
    return lst.groupBy("city").agg(
        F.count("*").alias("n_posts"),
        F.approx_count_distinct("poster", rsd).alias("approx_posters"),
    )


def approx_rent_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of monthly rent per city and district."""
    lst = L.listing_columns(spark, root, *DISTRICT, "rental_price")
    g = lst.groupBy(*DISTRICT).agg(
        F.count("rental_price").alias("n_priced"),
        F.percentile_approx("rental_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.filter(F.col("n_priced") >= 1).select(
        *DISTRICT,
        "n_priced",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def rent_outliers(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Listings whose rent is more than ``factor`` times above or below the district median."""
    lst = L.listing_columns(spark, root, *DISTRICT, "post_id", "rental_price")
    median = discrete_quantile(lst, DISTRICT, "rental_price", 0.5, "median_price")
    priced = lst.filter(F.col("post_id").isNotNull() & F.col("rental_price").isNotNull())
    joined = _null_safe_join(priced.select("post_id", *DISTRICT, "rental_price"), median, DISTRICT)
    price, med = F.col("rental_price"), F.col("median_price")
    out = joined.filter((price > med * factor) | (price * factor < med))
    return out.select(
        "post_id",
        *DISTRICT,
        "rental_price",
        "median_price",
        F.when(med != 0, price / med).alias("ratio"),
    )


def sample_listings_per_district(spark: SparkSession, root: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``k`` randomly chosen listings per city and district, repeatable by ``seed``.

    Each listing gets a pseudo-random key from a 64-bit hash of (seed,
    post_id); the ``k`` smallest keys of each group form a uniform sample
    of its ``k``-subsets.
    """
    lst = L.listing_columns(spark, root, *DISTRICT, "post_id").filter(F.col("post_id").isNotNull())
    keyed = lst.select(*DISTRICT, "post_id", F.xxhash64(F.lit(seed), "post_id").alias("_key"))
    ranked = top_k_per_group(
        keyed, DISTRICT, [F.col("_key").asc(), F.col("post_id").asc()], k, F.col("post_id")
    )
    return ranked.select(*DISTRICT, "post_id")
