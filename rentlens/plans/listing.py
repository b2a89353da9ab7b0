"""The listing pipeline: from the merged document store to the four tables.

::

    listing_store + listing_items --upsert--> snapshot --clean--> listings
    listings --distinct houses + ids--> house
    listings + house --null-safe join--> post / post_wide
    post --tokens, stop words, trigrams, keywords--> tags --> post_amenity
    lexicon --ranked ids--> amenity

Every step is a DataFrame -> DataFrame function so the steps compose, and
each named job below is a function of ``(spark, root)``: it reads the
stored tables under ``root`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens import vocab
from rentlens.functions import text as tx
from rentlens.operators.latest import latest_per_key, upsert_latest
from rentlens.operators.ordered import dense_sequence, forward_fill, plan_buckets, ranked_key
from rentlens.operators.partitioning import spread
from rentlens.session import shared_dir, state_path
from rentlens.sources.sinks import commit_version, latest_version
from rentlens.sources.tables import CrawlTables, table_path

HOUSE_KEYS = [
    "address",
    "num_bedrooms",
    "num_toilets",
    "room_area",
    "city",
    "district",
    "ward",
    "street",
]

LISTING_COLUMNS = [
    "post_id",
    "title",
    "address",
    "street",
    "ward",
    "district",
    "city",
    "rental_price",
    "room_area",
    "num_bedrooms",
    "num_toilets",
    "poster",
    "publish_date",
    "type_listing",
    "views",
    "content",
    "first_seq",
]

# The raw fields behind each clean column that needs no fill.
RAW_SOURCES = {
    "post_id": ["Posting_id"],
    "title": ["Title"],
    "address": ["Address"],
    "street": ["Street", "Address"],
    "ward": ["Ward"],
    "district": ["District"],
    "city": ["City"],
    "rental_price": ["Rental_price"],
    "room_area": ["Room_area"],
    "poster": ["poster"],
    "publish_date": ["Posting_date"],
    "type_listing": ["Type_of_listing"],
    "views": ["View"],
    "content": ["Describe"],
}

# Listing order used by the fill and the house ids: creation order, then id.
LISTING_ORDER = ["first_seq", "post_id"]


# ---------------------------------------------------------------- store


def merge_store(store: DataFrame, items: DataFrame) -> DataFrame:
    """The store after applying the feed: one document per Posting_id."""
    return upsert_latest(store, items, "Posting_id", "crawl_seq", list(vocab.RAW_FIELDS))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = CrawlTables(spark, root)
    return merge_store(t.listing_store, t.listing_items)


def merge_into_versions(spark: SparkSession, store: DataFrame, items: DataFrame, base: str) -> DataFrame:
    """Merge ``items`` into the newest complete store version under ``base`` and commit the next.

    ``store`` is the start where no version exists yet. What a failed run wrote
    without committing is never read. Where no item is new to the store, no version is
    written. Returns the newest version.
    """
    last = latest_version(spark, base)
    current = spark.read.parquet(last[1]) if last else store
    if last:
        span = items.groupBy("Posting_id").agg(F.min("crawl_seq").alias("_first"), F.max("crawl_seq").alias("_last"))
        known = current.select(F.col("Posting_id").alias("_id"), "crawl_seq", "first_seq")
        span = span.join(known, span["Posting_id"].eqNullSafe(known["_id"]), "left")
        if span.filter("crawl_seq IS NULL OR _last > crawl_seq OR _first < first_seq").isEmpty():
            return current
    version = last[0] + 1 if last else 0
    return spark.read.parquet(commit_version(spark, merge_store(current, items), base, version))


def feed_latest(items: DataFrame) -> DataFrame:
    """Latest item of each Posting_id in the feed alone, with its first sighting."""
    return latest_per_key(items, "Posting_id", "crawl_seq", list(vocab.RAW_FIELDS))


# ---------------------------------------------------------------- cleaning


def parse(snap: DataFrame) -> DataFrame:
    """The cleaned listings of a store snapshot, room counts not yet filled.

    Order matters: the street falls back to the address before anything is
    filtered, and administrative words are stripped before the street is
    title-cased. Rows without district, ward or poster are dropped.
    """
    parsed = snap.select(
        F.col("Posting_id").alias("post_id"),
        F.col("Title").alias("title"),
        F.col("Address").alias("address"),
        tx.fallback_segment("Street", "Address").alias("street"),
        F.col("Ward").alias("ward"),
        F.col("District").alias("district"),
        F.col("City").alias("city"),
        F.col("Rental_price"),
        F.col("Room_area"),
        F.col("Bedrooms"),
        F.col("Toilets"),
        F.col("poster"),
        F.col("Posting_date").alias("publish_date"),
        F.col("Type_of_listing").alias("type_listing"),
        F.col("View").alias("views"),
        F.col("Describe").alias("content"),
        F.col("first_seq"),
    ).filter(
        F.col("district").isNotNull() & F.col("ward").isNotNull() & F.col("poster").isNotNull()
    )
    return parsed.select(
        "post_id",
        "title",
        "address",
        tx.title_case(tx.strip_terms("street", vocab.STREET_TERMS)).alias("street"),
        tx.strip_terms("ward", vocab.WARD_TERMS).alias("ward"),
        tx.strip_terms("district", vocab.DISTRICT_TERMS).alias("district"),
        "city",
        tx.scaled_amount("Rental_price", vocab.PRICE_FACTOR).alias("rental_price"),
        tx.first_integer("Room_area").alias("room_area"),
        tx.first_integer("Bedrooms").alias("num_bedrooms"),
        tx.first_integer("Toilets").alias("num_toilets"),
        "poster",
        "publish_date",
        "type_listing",
        "views",
        "content",
        "first_seq",
    )


def clean(snap: DataFrame, rows_per_bucket: int | None = None, materialize: bool = True) -> DataFrame:
    """The cleaning chain over a store snapshot: :func:`parse`, then the fill.

    Missing room counts come from earlier kept listings. With ``materialize``
    the parsed rows are checkpointed (to the session's shared checkpoint
    folder) before the fill, whose bucket planning and fill passes then read
    that copy instead of re-running the merge.
    """
    typed = parse(snap)
    if materialize:
        shared_dir(typed.sparkSession)
        typed = typed.checkpoint()
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    filled = forward_fill(typed, ["num_bedrooms", "num_toilets"], LISTING_ORDER, **kwargs)
    return filled.select(LISTING_COLUMNS)


def listing_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Some columns of the cleaned listings, for reports that use no room counts.

    Only the raw fields behind ``columns`` and the row filter are read and
    merged, and nothing is filled or written.
    """
    t = CrawlTables(spark, root)
    wanted = {"Posting_id"}.union(*[RAW_SOURCES[c] for c in (*columns, "district", "ward", "poster")])
    fields = [f for f in vocab.RAW_FIELDS if f in wanted]
    snap = upsert_latest(t.listing_store, t.listing_items, "Posting_id", "crawl_seq", fields)
    absent = [f for f in t.listing_items.schema if f.name in vocab.RAW_FIELDS and f.name not in wanted]
    snap = snap.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent])
    return parse(snap).select(*columns)


# ---------------------------------------------------------------- house


def house_dimension(listings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Distinct house attribute combinations with dense, reproducible ids.

    NULL equals NULL in the grouping. A house's id is ``H`` followed by
    ``100 + r``, r being its rank by its listings' smallest (first_seq,
    post_id); ranks are dense and computed without a global window.
    """
    first = listings.groupBy(*HOUSE_KEYS).agg(
        F.min(F.struct(*[F.col(c) for c in LISTING_ORDER])).alias("_first")
    )
    first = first.select(*HOUSE_KEYS, F.col("_first.first_seq").alias("_seq"), F.col("_first.post_id").alias("_pid"))
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    # A house's first_seq is one of its listings' first_seq values, so the
    # listings' range gives the bucket plan without aggregating the houses.
    plan = plan_buckets(listings.select(F.col("first_seq").alias("_seq")), "_seq", **kwargs)
    ranked = dense_sequence(first, ["_seq", "_pid"], "_rank", start=vocab.HOUSE_ID_START, buckets=plan)
    return ranked.select(
        F.concat(F.lit(vocab.HOUSE_ID_PREFIX), F.col("_rank").cast("string")).alias("house_id"),
        *HOUSE_KEYS,
    )


def attach_house(listings: DataFrame, house: DataFrame) -> DataFrame:
    """Listings with the id of the house whose eight attributes equal theirs.

    A null-safe equi-join, so a listing with a NULL attribute still finds
    its house: every listing gets exactly one id.
    """
    h = house.select(*[F.col(c).alias(f"_h_{c}") for c in HOUSE_KEYS], "house_id")
    cond = [listings[c].eqNullSafe(h[f"_h_{c}"]) for c in HOUSE_KEYS]
    joined = listings.join(h, on=cond, how="left")
    return joined.select(*[listings[c] for c in listings.columns], h["house_id"])


# ---------------------------------------------------------------- post


def post_facts(listings_with_house: DataFrame) -> DataFrame:
    """The eight-column post table: typed facts, house id and description text."""
    lw = listings_with_house
    return lw.select(
        "post_id",
        tx.strict_int("views").alias("views"),
        "type_listing",
        "rental_price",
        "title",
        "poster",
        tx.join_text("content").alias("content"),
        "house_id",
    )


def post_wide_table(listings_with_house: DataFrame) -> DataFrame:
    """All clean listing columns (house attributes first), house id, joined text."""
    lw = listings_with_house
    return lw.select(
        *HOUSE_KEYS,
        "post_id",
        "title",
        "rental_price",
        "poster",
        "publish_date",
        "type_listing",
        "views",
        "content",
        "house_id",
        tx.join_text("content").alias("content_str"),
    )


# ---------------------------------------------------------------- text


def amenity_dimension(spark: SparkSession, lexicon: Mapping[str, Sequence[str]]) -> DataFrame:
    """Flatten ``{category: [keyword]}`` and number the keywords by name.

    Ids are ``AM1000`` upwards in UTF-8 byte order of the keyword. The
    lexicon is a dimension of bounded size, so one global window is right.
    """
    rows = [(name, category) for category, names in lexicon.items() for name in names]
    schema = T.StructType(
        [
            T.StructField("amenity_name", T.StringType(), False),
            T.StructField("amenity_category", T.StringType(), False),
        ]
    )
    lex = spark.createDataFrame(rows, schema)
    return ranked_key(
        lex, ["amenity_name"], vocab.AMENITY_ID_PREFIX, vocab.AMENITY_ID_START, "amenity_id"
    )


def description_tokens(post: DataFrame, stopwords: Sequence[str] = vocab.STOP_WORDS) -> DataFrame:
    """Per post: lower-cased tokens without stop words, and their word trigrams."""
    toks = post.select(
        "post_id", tx.remove_stopwords(tx.tokenize("content"), stopwords).alias("tokens")
    )
    return toks.select("post_id", "tokens", tx.ngrams("tokens", 3).alias("trigrams"))


def amenity_tags(
    post: DataFrame,
    lexicon: Mapping[str, Sequence[str]] = vocab.AMENITY_LEXICON,
    stopwords: Sequence[str] = vocab.STOP_WORDS,
    n: int = 3,
    id_col: str = "post_id",
    text_col: str = "content",
) -> DataFrame:
    """Per post: the lexicon keywords its description n-grams mention, sorted.

    Three projections: tokens; their joined text and count; the keyword
    tests. Each stage's output is read several times by the next, so
    Catalyst keeps the stages apart and the tokens and the joined text are
    built once per row.
    """
    keywords = [k for names in lexicon.values() for k in names]
    toks = post.select(id_col, tx.remove_stopwords(tx.tokenize(text_col), stopwords).alias("_tokens"))
    joined = toks.select(id_col, F.array_join("_tokens", " ").alias("_joined"), F.size("_tokens").alias("_n"))
    return joined.select(id_col, tx.keyword_hits("_joined", "_n", keywords, n).alias("amenities"))


def post_amenity_bridge(tags: DataFrame, amenity: DataFrame, lexicon_size: int) -> DataFrame:
    """One row per tagged post and amenity: (post_id, amenity_id, amenity_name).

    The amenity table is the lexicon, whose size is known before the join,
    so it is broadcast only under that bound.
    """
    # explode_outer plus an explicit filter: a plain explode would make
    # Catalyst push a size test on the tags below the projection that
    # computes them, evaluating the tagging twice.
    pairs = tags.filter(F.col("post_id").isNotNull()).select(
        "post_id", F.explode_outer("amenities").alias("amenity_name")
    ).filter(F.col("amenity_name").isNotNull())
    am = amenity.select("amenity_name", "amenity_id")
    if lexicon_size <= 10_000:
        am = F.broadcast(am)
    joined = pairs.join(am, "amenity_name", "left")
    # A tag that the amenity table lacks keeps its NULL id, for the checks to find.
    return joined.select("post_id", "amenity_id", "amenity_name")


def amenity_counts(amenity: DataFrame, bridge: DataFrame) -> DataFrame:
    """Posts per amenity, including amenities no post mentions."""
    counts = bridge.groupBy("amenity_id").agg(F.count_distinct("post_id").alias("n_posts"))
    joined = amenity.join(F.broadcast(counts), "amenity_id", "left")
    return joined.select(
        "amenity_id",
        "amenity_name",
        "amenity_category",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
    )


# ---------------------------------------------------------------- bundle


class ListingModel:
    """The pipeline's intermediate tables over one snapshot, built lazily once."""

    def __init__(self, spark: SparkSession, snap: DataFrame, lexicon=vocab.AMENITY_LEXICON):
        self.spark = spark
        self.snapshot = snap
        self.lexicon = lexicon
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def listings(self) -> DataFrame:
        # Checkpointed once: every table of the model reads this copy.
        return self._get("listings", lambda: spread(clean(self.snapshot).checkpoint()))

    @property
    def house(self) -> DataFrame:
        return self._get("house", lambda: house_dimension(self.listings))

    @property
    def listings_with_house(self) -> DataFrame:
        return self._get("lwh", lambda: attach_house(self.listings, self.house))

    @property
    def post(self) -> DataFrame:
        return self._get("post", lambda: post_facts(self.listings_with_house))

    @property
    def amenity(self) -> DataFrame:
        return self._get("amenity", lambda: amenity_dimension(self.spark, self.lexicon))

    @property
    def tags(self) -> DataFrame:
        return self._get("tags", lambda: amenity_tags(self.post, self.lexicon))

    @property
    def post_amenity(self) -> DataFrame:
        n = sum(len(v) for v in self.lexicon.values())
        return self._get("pa", lambda: post_amenity_bridge(self.tags, self.amenity, n))


def model(spark: SparkSession, root: str) -> ListingModel:
    return ListingModel(spark, snapshot(spark, root))


# ---------------------------------------------------------------- jobs


def upsert_listing_store(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The document store after merging the whole item feed into it, written as a complete version.

    The versions lie in the folder ``state``; the next run goes on from the newest one.
    """
    t = CrawlTables(spark, root)
    state = state or state_path(spark, "listing-store", root, table_path(root, "listing_store"))
    return merge_into_versions(spark, t.listing_store, t.listing_items, state)


def latest_listing_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each posting in the item feed alone."""
    return feed_latest(CrawlTables(spark, root).listing_items)


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned listings of the merged store."""
    return model(spark, root).listings


def house_table(spark: SparkSession, root: str) -> DataFrame:
    """House dimension with dense ids H100, H101, ..."""
    return model(spark, root).house


def post_table(spark: SparkSession, root: str) -> DataFrame:
    """Eight-column post table with house ids and description text."""
    return model(spark, root).post


def post_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide post table: clean listing columns, house id and joined description."""
    return post_wide_table(model(spark, root).listings_with_house)


def description_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """Per post: filtered description tokens and their trigrams."""
    return description_tokens(model(spark, root).post)


def tag_listing_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Per post: the lexicon keywords its description mentions."""
    return model(spark, root).tags


def post_amenity_table(spark: SparkSession, root: str) -> DataFrame:
    """Bridge from posts to the amenities their description mentions."""
    return model(spark, root).post_amenity


def amenity_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many posts mention each amenity of the lexicon."""
    m = model(spark, root)
    return amenity_counts(m.amenity, m.post_amenity)


def forward_fill_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Bedroom and toilet counts of the whole feed, gaps filled in arrival order."""
    items = CrawlTables(spark, root).listing_items.select(
        "crawl_seq", "Bedrooms", "Toilets"
    ).dropDuplicates(["crawl_seq"])
    typed = items.select(
        "crawl_seq",
        tx.first_integer("Bedrooms").alias("num_bedrooms"),
        tx.first_integer("Toilets").alias("num_toilets"),
    )
    return forward_fill(typed, ["num_bedrooms", "num_toilets"], ["crawl_seq"])


def count_loaded_items(spark: SparkSession, root: str) -> DataFrame:
    """Feed items and store documents a run loads, before any filter.

    One pass over both tables: distinct item sequence numbers, and distinct
    Posting_id keys over store and feed with all NULL ids as one key.
    """
    t = CrawlTables(spark, root)
    rows = t.listing_items.select("crawl_seq", "Posting_id").unionByName(
        t.listing_store.select(F.lit(None).cast("long").alias("crawl_seq"), "Posting_id")
    )
    null_key = F.max(F.when(F.col("Posting_id").isNull(), 1).otherwise(0))
    return rows.agg(
        F.count_distinct("crawl_seq").alias("n_items"),
        (F.count_distinct("Posting_id") + null_key).cast("long").alias("n_documents"),
    )
