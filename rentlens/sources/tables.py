"""Readers for the crawl's stored tables, each with a fixed schema.

Reading with an explicit schema (instead of inferring one) keeps the column
types stable when a folder holds files written by different crawler
versions, and lets Spark prune columns and push filters into the Parquet
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlens.vocab import RAW_FIELDS


def _raw_fields() -> list[T.StructField]:
    fields = []
    for name in RAW_FIELDS:
        dtype = T.ArrayType(T.StringType()) if name == "Describe" else T.StringType()
        fields.append(T.StructField(name, dtype))
    return fields


ITEM_SCHEMA = T.StructType(
    [
        T.StructField("crawl_seq", T.LongType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        *_raw_fields(),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        *_raw_fields(),
        T.StructField("crawl_seq", T.LongType()),
        T.StructField("first_seq", T.LongType()),
    ]
)

DETAIL_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

INDEX_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEEN_LINK_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "listing_items": ITEM_SCHEMA,
    "listing_store": STORE_SCHEMA,
    "detail_pages": DETAIL_PAGE_SCHEMA,
    "index_pages": INDEX_PAGE_SCHEMA,
    "seen_links": SEEN_LINK_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored crawl table under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_documents(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a whole document collection in any format Spark has a reader for.

    JSON, Parquet, ORC and CSV work out of the box; a document database is the
    same call where its connector is on the classpath. Give the stored field
    casing in ``schema``: JSON readers match names case-sensitively and fill
    unknown names with NULL.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class CrawlTables:
    """The stored tables of one crawl folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stored table read as a stream of appended Parquet files.

    ``path`` is the table's folder; a table stored as a single file is read
    through its parent folder with a file-name filter, since the file
    stream source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        return reader.parquet(os.path.dirname(local))
    return reader.parquet(path)
