"""Reference SQL (DuckDB dialect) that states what some jobs return.

The SQL files beside this module compute the same results as the Spark
jobs, written plainly with global windows and literal searches, over the
stored tables registered as views under their own names. They serve as
independent checks of the Spark jobs. A file may read the result of another
one by name; :func:`oracle` resolves those into one self-contained
statement.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

_CORE = ["clean_listings", "house_table", "post_table"]
_TAGGED = _CORE + [
    "description_trigrams",
    "tag_listing_amenities",
    "amenity_table",
    "post_amenity_table",
]

# Which other results each statement reads, in build order.
DEPENDS = {
    "store_snapshot": [],
    "feed_latest": [],
    "clean_listings": [],
    "house_table": ["clean_listings"],
    "post_table": ["clean_listings", "house_table"],
    "post_wide": ["clean_listings", "house_table"],
    "description_trigrams": ["clean_listings", "house_table", "post_table"],
    "tag_listing_amenities": [
        "clean_listings",
        "house_table",
        "post_table",
        "description_trigrams",
    ],
    "amenity_table": [],
    "post_amenity_table": [
        "clean_listings",
        "house_table",
        "post_table",
        "description_trigrams",
        "tag_listing_amenities",
        "amenity_table",
    ],
    "distinct_items": [],
    "count_loaded_items": [],
    "forward_fill_rooms": ["distinct_items"],
    "states": ["distinct_items"],
    "merge_action_counts": ["distinct_items", "states"],
    "listing_field_changes": ["distinct_items", "states"],
    "price_change_history": ["distinct_items", "states"],
    "listing_versions_history": ["distinct_items", "states"],
    "recrawl_frequency": ["distinct_items"],
    "late_arrivals": ["distinct_items"],
    "crawl_runs": ["distinct_items"],
    "daily_new_postings": [],
    "stale_listings": ["store_snapshot"],
    "field_null_profile": ["distinct_items"],
    "quarantine_bad_items": ["distinct_items"],
    "rent_stats_by_district": ["clean_listings"],
    "rent_by_district_bedrooms": ["clean_listings"],
    "price_per_m2_by_ward": ["clean_listings"],
    "monthly_new_listings": ["clean_listings"],
    "rent_outliers": ["clean_listings", "rent_stats_by_district"],
    "street_spelling_variants": ["store_snapshot"],
    "listings_by_type": _CORE,
    "poster_activity": _CORE,
    "top_viewed_per_district": _CORE,
    "posts_per_house": _CORE,
    "duplicate_posts_same_house": _CORE,
    "amenity_cooccurrence": _TAGGED,
    "amenity_counts_by_district": _TAGGED,
    "not_null_report": _TAGGED,
    "check_primary_keys": _TAGGED,
    "check_foreign_keys": _TAGGED,
    "crawl_volume_by_hour": ["distinct_items"],
    "price_drop_alerts": ["distinct_items", "states"],
    "consolidate_houses": ["clean_listings", "house_table"],
    "listing_search_index": _CORE,
    "restore_erased_fields": ["store_snapshot"],
    "listing_churn_by_district": ["store_snapshot", "posting_spans"],
    "time_on_market_by_district": ["store_snapshot", "posting_spans"],
    "rent_trend_by_district": ["distinct_items", "store_snapshot"],
    "amenity_rent_premium": _TAGGED + ["rent_stats_by_district"],
    "amenity_mention_counts": [
        "clean_listings",
        "house_table",
        "post_table",
        "description_trigrams",
        "tag_listing_amenities",
        "amenity_table",
        "post_amenity_table",
    ],
}


def sql_text(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def oracle(name: str) -> str:
    """One self-contained DuckDB statement for ``name``, its inputs inlined as CTEs."""
    deps = DEPENDS.get(name, [])
    if not deps:
        return sql_text(name)
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    return f"WITH {ctes},\n_result AS (\n{sql_text(name)}\n)\nSELECT * FROM _result"
