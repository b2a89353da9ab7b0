"""Writers: publish tables to Parquet folders or JDBC, and versioned snapshots.

Parquet folders have no transactions and reject ``MERGE INTO``, and a job
cannot overwrite a folder it is reading. A keyed table that changes over
time is therefore kept as numbered versions, each a complete table in its
own folder, plus a small log of committed versions: a version is written
first and logged second, so readers only ever see complete versions, and
rewriting a version that was written but not logged is harmless.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.session import path_exists


def write_table(
    df: DataFrame,
    name: str,
    target: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite one table and return the number of rows written.

    ``fmt='parquet'`` writes ``<target>/<name>``; ``fmt='jdbc'`` writes table
    ``name`` at the JDBC URL ``target`` with ``options`` (user, password,
    driver, batchsize, numPartitions, ...). The row count is observed during
    the write itself, not by a second pass.
    """
    obs = Observation(f"rows_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("overwrite")
    if fmt == "jdbc":
        writer.format("jdbc").options(url=target, dbtable=name, **(options or {})).save()
    else:
        writer.format(fmt).options(**(options or {})).save(os.path.join(target, name))
    return int(obs.get.get("n", 0))


def publish_tables(
    tables: Sequence[tuple[str, DataFrame]],
    target: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> list[tuple[str, int]]:
    """Overwrite tables in the given order (parents before children).

    Returns (table_name, rows written) per table. Writes to several tables
    are not atomic as a group; give parents first so a reader never sees a
    child row whose parent table is older.
    """
    return [(name, write_table(df, name, target, fmt, options)) for name, df in tables]


_LOG_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("path", T.StringType())]
)


def _log_path(base: str) -> str:
    return os.path.join(base, "_versions")


def latest_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """(version, folder) of the newest committed version under ``base``, if any."""
    if not path_exists(spark, _log_path(base)):
        return None
    log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(base))
    row = log.orderBy(F.col("version").desc()).select("version", "path").first()
    return None if row is None else (int(row["version"]), row["path"])


def version_before(spark: SparkSession, base: str, version: int) -> tuple[int, str] | None:
    """The newest committed version older than ``version``."""
    if not path_exists(spark, _log_path(base)):
        return None
    log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(base))
    row = (
        log.filter(F.col("version") < version)
        .orderBy(F.col("version").desc())
        .select("version", "path")
        .first()
    )
    return None if row is None else (int(row["version"]), row["path"])


def _log_version(spark: SparkSession, base: str, version: int, path: str) -> str:
    entry = spark.createDataFrame([(version, path)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(base))
    return path


def _version_path(base: str, version: int) -> str:
    return os.path.join(base, f"v{version:012d}")


def commit_version(spark: SparkSession, df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as version ``version`` under ``base``, then log it."""
    path = _version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return _log_version(spark, base, version, path)


def commit_tables(spark: SparkSession, tables: Mapping[str, DataFrame], base: str, version: int) -> str:
    """Write several tables as one version, each in a folder of its name, then log them together."""
    path = _version_path(base, version)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, name))
    return _log_version(spark, base, version, path)


def all_versions(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The rows that all committed versions hold in table ``name``, for tables that only grow."""
    if not path_exists(spark, _log_path(base)):
        return None
    paths = [r["path"] for r in spark.read.schema(_LOG_SCHEMA).parquet(_log_path(base)).distinct().collect()]
    return spark.read.parquet(*[os.path.join(p, name) for p in paths]) if paths else None


_PART_SCHEMA = T.StructType([*_LOG_SCHEMA.fields, T.StructField("part", T.IntegerType())])


def _newest_parts(spark: SparkSession, base: str, before: int | None) -> dict[int, str]:
    """The folder that holds each part as of the version before ``before``, or the newest one."""
    if not path_exists(spark, _log_path(base)):
        return {}
    log = spark.read.schema(_PART_SCHEMA).parquet(_log_path(base))
    if before is not None:
        log = log.filter(F.col("version") < before)
    # One row per part leaves the cluster.
    return {r["part"]: r["path"] for r in log.groupBy("part").agg(F.max_by("path", "version").alias("path")).collect()}


def read_parts(
    spark: SparkSession, base: str, before: int | None = None, parts: Sequence[int] | None = None
) -> DataFrame | None:
    """A table kept in parts, as of the version before ``before`` (default: now); None if there is none.

    With ``parts`` only those are read.
    """
    paths = [path for part, path in _newest_parts(spark, base, before).items() if parts is None or part in parts]
    return spark.read.parquet(*paths) if paths else None


def commit_parts(spark: SparkSession, df: DataFrame, part: str, base: str, version: int) -> None:
    """Write the parts of a table that a new version changes; it shares all others with earlier versions.

    The integer column ``part`` names each row's part; every part in ``df`` is complete. One
    log file lists the new parts, so readers see all of them or none.
    """
    path = _version_path(base, version)
    # Large parts are spread over several tasks, small ones share one.
    df.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(path)
    written = spark.read.parquet(path).select(part).distinct().collect()
    rows = [(version, os.path.join(path, f"{part}={r[0]}"), int(r[0])) for r in written]
    spark.createDataFrame(rows, _PART_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(base))
