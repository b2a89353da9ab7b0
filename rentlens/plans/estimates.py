"""What a listing would usually cost, and what amenities go with higher rents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.plans import listing as L
from rentlens.plans.market import DISTRICT, _listing_tags, _null_safe_join, rent_stats

#: Attributes whose listings are compared, from coarse to fine.
GROUPS = ["city", "district", "ward", "num_bedrooms"]
#: How strongly rent may grow with area: not at all, with its root, or in proportion.
SLOPES = [0.0, 0.5, 1.0]
_SCALE = 1000


def _group_medians(levels: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Per ``keys``: the median of ``level`` weighted by ``n``, and the number of rows behind it."""
    counts = levels.groupBy(*keys, "level").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*keys).orderBy("level")
    upto = counts.select(*keys, "level", F.sum("n").over(running).alias("upto"), F.sum("n").over(Window.partitionBy(*keys)).alias("n"))
    return upto.filter(F.col("upto") * 2 >= F.col("n")).groupBy(*keys).agg(F.struct(F.min("level").alias("level"), F.max("n").alias("n")).alias(name))


def estimate_rents(listings: DataFrame, folds: int = 5, min_rows: int = 25, otherwise: float = 1e6) -> DataFrame:
    """``(post_id, rental_price, estimated_price)`` for every listing with an id and a rent.

    Listings are dealt into ``folds`` by a hash of their id, and each fold is estimated from
    the others only, so a listing's own rent has no part in its estimate.

    The level of a rent is its logarithm less a slope times that of the area. A listing gets
    the median level of the smallest group of :data:`GROUPS` around it with ``min_rows``
    listings in the other folds, plus the slope times its own area. The slope is the one
    that fits the other folds best. Listings without an area are compared by rent alone.
    Medians keep misread rents from moving estimates. Where there are no others at all, the
    estimate is ``otherwise``.
    """
    rows = listings.filter(F.col("post_id").isNotNull() & (F.col("rental_price") > 0)).select(
        "post_id",
        "rental_price",
        *GROUPS,
        F.when(F.col("room_area") > 0, F.log("room_area")).alias("area"),
        F.pmod(F.xxhash64("post_id"), F.lit(folds)).cast("int").alias("fold"),
    )
    slopes = [
        F.struct(
            F.lit(i).alias("slope"),
            F.round((F.log("rental_price") - (s * F.col("area") if s else 0)) * _SCALE).cast("int").alias("level"),
        )
        for i, s in enumerate(SLOPES)
    ]
    sized = F.col("area").isNotNull()
    levels = rows.select(*GROUPS, "fold", sized.alias("sized"), F.inline(F.array(*slopes))).filter(F.col("level").isNotNull())
    # Counts of equal levels: what follows works on these, not on listings.
    counts = levels.groupBy(*GROUPS, "fold", "sized", "slope", "level").agg(F.count("*").alias("n")).checkpoint()
    others = F.array(*[F.when(F.col("fold") != i, F.lit(i)) for i in range(folds)])
    training = counts.withColumn("fold", F.explode(F.array_compact(others)))

    fitted = counts.select(*GROUPS, "slope").distinct().withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    names = []
    for depth in range(len(GROUPS), -1, -1):
        keys = [*GROUPS[:depth], "slope", "fold"]
        fitted = _null_safe_join(fitted, _group_medians(training, keys, f"m{depth}"), keys)
        names.append(F.when(F.col(f"m{depth}.n") >= (min_rows if depth else 1), F.col(f"m{depth}.level")))
    fitted = fitted.select(*GROUPS, "slope", "fold", F.coalesce(*names).alias("usual")).checkpoint()

    keys = [*GROUPS, "slope", "fold"]
    errors = _null_safe_join(training.filter("sized"), fitted, keys).groupBy("fold", "slope").agg(
        F.sum(F.abs(F.col("level") - F.col("usual")) * F.col("n")).alias("error")
    )
    best = errors.groupBy("fold").agg(F.min(F.struct("error", "slope"))["slope"].alias("best"))
    # One row per fold.
    chosen = rows.join(F.broadcast(best), "fold", "left").withColumn(
        "slope", F.when(F.col("area").isNotNull(), F.coalesce("best", F.lit(0))).otherwise(0)
    )
    slope = F.element_at(F.array(*map(F.lit, SLOPES)), F.col("slope") + 1)
    price = F.exp(F.col("usual") / _SCALE + slope * F.coalesce("area", F.lit(0.0)))
    joined = _null_safe_join(chosen, fitted, keys)
    return joined.select("post_id", "rental_price", F.coalesce(price, F.lit(otherwise)).alias("estimated_price"))


def amenity_premium(listings: DataFrame, tags: DataFrame, amenity: DataFrame) -> DataFrame:
    """Rents of posts with and without each amenity, relative to the median of their district.

    ``tags`` has each listing's post_id and ``amenities``. Posts without an amenity are all
    posts less those with it. Logarithms are summed as whole numbers, so the difference is
    exact however few posts are left.
    """
    priced = listings.filter(F.col("post_id").isNotNull() & (F.col("rental_price") > 0)).select(*DISTRICT, "post_id", "rental_price")
    compared = _null_safe_join(priced, rent_stats(listings).select(*DISTRICT, "median_price"), DISTRICT).filter("median_price > 0")
    units = F.lit(1e12)
    relative = F.round(F.log(F.col("rental_price") / F.col("median_price")) * units).cast("decimal(18,0)")
    rows = compared.select("post_id", relative.alias("r")).join(tags.select("post_id", "amenities"), "post_id", "left")
    # The empty name stands for all posts.
    named = rows.select("r", F.explode(F.concat(F.coalesce("amenities", F.array().cast("array<string>")), F.array(F.lit("")))).alias("amenity_name"))
    sums = named.groupBy("amenity_name").agg(F.count("*").alias("n"), F.sum("r").alias("r")).checkpoint()
    every = sums.filter("amenity_name = ''").first() or {"n": 0, "r": 0}
    n_with = F.coalesce("n", F.lit(0)).cast("long")
    n_without = F.lit(every["n"]).cast("long") - n_with
    r_without = F.lit(every["r"]).cast("decimal(38,0)") - F.coalesce("r", F.lit(0))

    def mean(total, n):
        return F.when(n > 0, F.exp(total.cast("double") / units / n))

    out = amenity.select("amenity_name").join(sums, "amenity_name", "left").select(
        "amenity_name",
        n_with.alias("n_with"),
        n_without.alias("n_without"),
        mean(F.col("r"), n_with).alias("rent_with"),
        mean(r_without, n_without).alias("rent_without"),
    )
    return out.withColumn("premium", F.col("rent_with") / F.col("rent_without"))


# ---------------------------------------------------------------- jobs


def rent_estimates(spark: SparkSession, root: str) -> DataFrame:
    """The usual monthly rent of every priced listing, next to the rent asked."""
    return estimate_rents(L.model(spark, root).listings)


def amenity_rent_premium(spark: SparkSession, root: str) -> DataFrame:
    """How rents of posts that mention an amenity compare with those that don't."""
    m = L.model(spark, root)
    return amenity_premium(m.listings, _listing_tags(m), m.amenity)
