"""The batch job of the project: rebuild and publish the four listing tables.

From one snapshot of the merged store it builds ``house``, ``post``,
``amenity`` and ``post_amenity`` and overwrites them in the target:

1. the snapshot is written once (its row count is the number of loaded
   documents, observed before any filter) and the cleaned listings are
   built from that copy and written once, so every table derives from the
   same consistent result and nothing upstream is recomputed;
2. all four tables are staged beside that copy, children built from the
   staged parents; a NULL in any column of ``post_amenity`` fails the job
   here, with the published tables untouched;
3. primary-key, foreign-key and not-null reports over the staged tables are
   written beside them;
4. the staged tables replace the published ones, parents (``house``,
   ``amenity``) before children (``post``, ``post_amenity``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens import vocab
from rentlens.operators.quality import (
    enforce_not_null,
    foreign_key_orphans,
    null_counts,
    primary_key_violations,
)
from rentlens.plans import listing as L
from rentlens.session import state_path, work_path
from rentlens.sources.sinks import publish_tables, write_table

PRIMARY_KEYS = {
    "house": ["house_id"],
    "post": ["post_id"],
    "amenity": ["amenity_id"],
    "post_amenity": ["post_id", "amenity_id"],
}

FOREIGN_KEYS = [
    ("post_house", "post", "house_id", "house", "house_id"),
    ("post_amenity_post", "post_amenity", "post_id", "post", "post_id"),
    ("post_amenity_amenity", "post_amenity", "amenity_id", "amenity", "amenity_id"),
]

TABLE_ORDER = ["house", "post", "amenity", "post_amenity"]
PUBLISH_ORDER = ["house", "amenity", "post", "post_amenity"]


def pk_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [primary_key_violations(tables[t], t, PRIMARY_KEYS[t]) for t in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fk_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        foreign_key_orphans(tables[child], tables[parent], ck, pk, name)
        for name, child, ck, parent, pk in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [null_counts(tables[t], t) for t in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _model_tables(m: L.ListingModel) -> dict[str, DataFrame]:
    return {"house": m.house, "post": m.post, "amenity": m.amenity, "post_amenity": m.post_amenity}


def refresh(
    spark: SparkSession,
    snap: DataFrame,
    target: str,
    staging: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    lexicon=vocab.AMENITY_LEXICON,
) -> tuple[list[tuple[str, int]], int]:
    """Publish the four tables built from ``snap``; returns (counts, loaded documents).

    ``target`` is a folder for Parquet output or a JDBC URL when
    ``fmt='jdbc'``; ``staging`` is a shared folder for the job's
    intermediate copies. Reports go to ``<staging>/checks``.
    """
    loaded = Observation("loaded_documents")
    snap_path = os.path.join(staging, "snapshot")
    snap.observe(loaded, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(snap_path)
    n_loaded = int(loaded.get.get("n", 0))

    listings_path = os.path.join(staging, "listings")
    L.clean(spark.read.parquet(snap_path)).write.mode("overwrite").parquet(listings_path)
    listings = spark.read.parquet(listings_path)

    tables: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(staging, "tables")
        write_table(df, name, path)
        tables[name] = spark.read.parquet(os.path.join(path, name))
        return tables[name]

    house = stage("house", L.house_dimension(listings))
    amenity = stage("amenity", L.amenity_dimension(spark, lexicon))
    post = stage("post", L.post_facts(L.attach_house(listings, house)))
    n_keywords = sum(len(v) for v in lexicon.values())
    bridge = L.post_amenity_bridge(L.amenity_tags(post, lexicon), amenity, n_keywords)
    stage("post_amenity", enforce_not_null(bridge, ["post_id", "amenity_id", "amenity_name"], "post_amenity"))

    checks = os.path.join(staging, "checks")
    pk_report(tables).write.mode("overwrite").parquet(os.path.join(checks, "primary_keys"))
    fk_report(tables).write.mode("overwrite").parquet(os.path.join(checks, "foreign_keys"))
    not_null_summary(tables).write.mode("overwrite").parquet(os.path.join(checks, "not_null"))
    counts = dict(publish_tables([(t, tables[t]) for t in PUBLISH_ORDER], target, fmt, options))
    return [(t, counts[t]) for t in TABLE_ORDER], n_loaded


_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def refresh_listing_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the four tables from the merged store under ``root`` and replace those in the folder ``target``.

    Returns one row per published table with the number of rows written.
    """
    target = target or state_path(spark, "listing-tables", root)
    counts, _ = refresh(spark, L.snapshot(spark, root), target, work_path(spark, "refresh"))
    return spark.createDataFrame(counts, _COUNT_SCHEMA)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations (repeated or NULL keys) in the four tables."""
    return pk_report(_model_tables(L.model(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no parent, per declared foreign key."""
    return fk_report(_model_tables(L.model(spark, root)))


def not_null_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every column of the four tables."""
    return not_null_summary(_model_tables(L.model(spark, root)))
