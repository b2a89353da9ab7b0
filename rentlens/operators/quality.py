"""Declared-constraint checks run as Spark jobs instead of database DDL.

Each check returns its violations as a DataFrame, so a job can publish the
report, count it, or fail on it. All of them are single aggregations or
anti-joins: no row is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or contain NULL: (table_name, key_value, n).

    ``key_value`` joins the key's parts with '|', a NULL part written NULL;
    NULL parts compare equal when counting.
    """
    counted = df.groupBy(*keys).agg(F.count("*").alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = counted.filter((F.col("n") > 1) | any_null)
    key_value = F.concat_ws(
        "|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]
    )
    return bad.select(F.lit(table).alias("table_name"), key_value.alias("key_value"), "n")


def foreign_key_orphans(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str
) -> DataFrame:
    """Child key values that are non-NULL and match no parent: (fk_name, child_key, n).

    Counts per key are aggregated before the anti-join, so the join moves one
    row per distinct key, not per child row.
    """
    keys = child.filter(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count("*").alias("n")
    )
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = keys.join(parents, keys[child_key] == parents["_pk"], "left_anti")
    return orphans.select(
        F.lit(name).alias("fk_name"), F.col(child_key).cast("string").alias("child_key"), "n"
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: (table_name, column_name, n_rows, n_null), in one pass."""
    cols = list(columns or df.columns)
    agg = df.agg(
        F.count("*").alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("_n", f"stack({len(cols)}, {pairs}) AS (column_name, n_null)")
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("_n").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
    )


def enforce_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """``df`` unchanged, but the job fails if a listed column holds NULL."""
    out = []
    for c in df.columns:
        if c in columns:
            msg = f"{table}.{c} must not be NULL"
            out.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
