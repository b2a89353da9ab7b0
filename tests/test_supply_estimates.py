"""Supply reports and rent estimates: reference SQL, and made-up cases with known results."""

import datetime
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from test_pipeline import _duck, _norm

from rentlens.plans import estimates, oracles, supply

DAY = datetime.datetime(2026, 1, 1)

JOBS = [
    (supply.listing_churn_by_district, "listing_churn_by_district"),
    (supply.time_on_market_by_district, "time_on_market_by_district"),
    (supply.rent_trend_by_district, "rent_trend_by_district"),
    (estimates.amenity_rent_premium, "amenity_rent_premium"),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_matches_reference_sql(spark, sf001, job, sql):
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, sf001).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(sf001, oracles.oracle(sql))), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert a == tuple(pytest.approx(x, rel=1e-6) if isinstance(x, float) else x for x in b)


def crawls(spark, rows):
    """Made-up items: (posting, day since 2026-01-01, rent in words, sequence number)."""
    made = [(p, DAY + datetime.timedelta(days=d), price, seq, "Hà Nội", "Quận 1") for p, d, price, seq in rows]
    return spark.createDataFrame(made, "Posting_id string, crawled_at timestamp, Rental_price string, crawl_seq long, City string, District string")


def stored(spark, *postings):
    rows = [(f"{i:024x}", p, i, i, "Hà Nội", "Quận 1") for i, p in enumerate(postings)]
    return spark.createDataFrame(rows, "doc_id string, Posting_id string, crawl_seq long, first_seq long, City string, District string")


def test_churn_counts_each_posting_once(spark):
    items = crawls(
        spark,
        [
            ("old", 0, None, 10), ("old", 1, None, 11), ("old", 1, None, 11),  # In the store before: never appears.
            ("new", 5, None, 12), ("new", 3, None, 13), ("new", 95, None, 14),
            (None, 100, None, 15),  # The newest crawl counts for the cut-off, whatever its posting.
            ("edge", 70, None, 16),  # Exactly 30 days before it: still online.
        ],
    )
    found = {tuple(r) for r in supply.churn(stored(spark, "old", None), items).collect()}
    assert found == {("Hà Nội", " 1", "2026-01", 1, 1), ("Hà Nội", " 1", "2026-03", 1, 0)}


def test_time_on_market_keeps_unfinished_offers_at_risk(spark):
    items = crawls(
        spark,
        [("a", 0, None, 1), ("a", 10, None, 2), ("b", 0, None, 3), ("b", 10.9, None, 4), ("c", 0, None, 5), ("c", 20, None, 6),
         ("d", 85, None, 7), ("d", 99, None, 8), ("e", 100, None, 9)],
    )
    found = [tuple(r)[2:] for r in supply.time_on_market(stored(spark), items).orderBy("days").collect()]
    assert found == [(10, 4, 2, 0.5), (20, 1, 1, 0.0)]


def test_trend_compares_with_the_calendar_month_before(spark):
    items = crawls(
        spark,
        [
            ("a", 3, "4 Triệu", 1), ("a", 2, "9 Triệu", 2), ("a", 35, "8 Triệu", 3), ("a", 95, "16 Triệu", 4),  # No crawl in March.
            ("b", 36, "5 Triệu", 5), ("b", 65, "Thỏa thuận", 6),
        ],
    )
    found = [tuple(r)[2:] for r in supply.rent_trend(stored(spark), items).orderBy("month").collect()]
    assert found == [
        ("2026-01", 1, 1, 4_000_000, None),
        ("2026-02", 2, 2, 5_000_000, 2.0),
        ("2026-03", 1, 0, None, None),
        ("2026-04", 1, 1, 16_000_000, None),
    ]


LISTING = "post_id string, city string, district string, ward string, num_bedrooms int, room_area int, rental_price long"


def made_up_listings(n, price, seed=1):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        district = f"d{i % 8}"
        area = r.randint(10, 200)
        rows.append((str(i), "c" if i % 3 else None, district, r.choice(["w1", "w2", None]), r.choice([1, 2, None]), area, price(r, district, area)))
    return rows


def errors(rows, found):
    usual = statistics.median_low([row[6] for row in rows])
    e = statistics.mean(abs(math.log(found[row[0]] / row[6])) for row in rows)
    return e, statistics.mean(abs(math.log(usual / row[6])) for row in rows)


def estimated(spark, rows):
    return {r["post_id"]: r["estimated_price"] for r in estimates.estimate_rents(spark.createDataFrame(rows, LISTING)).collect()}


def test_own_rent_has_no_part_in_an_estimate(spark):
    rows = made_up_listings(300, lambda r, d, a: r.randint(1, 30) * 1_000_000)
    before = estimated(spark, rows)
    for i in (0, 7, 123):
        changed = list(rows)
        changed[i] = (*rows[i][:6], 900_000_000)
        after = estimated(spark, changed)
        assert after[str(i)] == before[str(i)]


def test_estimates_follow_area_and_district_where_rents_do(spark):
    rows = made_up_listings(1200, lambda r, d, a: a * (40_000 + 30_000 * int(d[1:])))
    e, constant = errors(rows, estimated(spark, rows))
    assert e <= 0.1 * constant


def test_estimates_are_no_worse_than_a_constant_on_noise(spark):
    # A tenth of these rents are thousands misread as millions.
    rows = made_up_listings(1500, lambda r, d, a: r.randint(2, 20) * 1_000_000 * (1 if r.random() > 0.1 else 100))
    e, constant = errors(rows, estimated(spark, rows))
    assert e <= 1.1 * constant + 0.01


def test_few_or_incomplete_listings_still_get_an_estimate(spark):
    rows = [("1", None, None, None, None, None, 5), (None, "c", "d", None, None, 3, 7), ("2", "c", "d", "w", 1, 0, None)]
    assert estimated(spark, rows) == {"1": 1e6}
    rows += [(str(i), "c", "d", "w", None, None, 8_000_000) for i in range(10, 40)]
    found = estimated(spark, rows)
    assert len(found) == 31 and found["1"] == pytest.approx(8e6, rel=0.01)


def test_premium_is_null_when_no_post_is_left(spark):
    listings = spark.createDataFrame(
        [("1", "c", "d", 2), ("2", "c", "d", 8), ("3", "c", "d", 4), ("4", None, "d", 0), (None, "c", "d", 4)],
        "post_id string, city string, district string, rental_price long",
    )
    tags = spark.createDataFrame([("1", ["all"]), ("2", ["all", "some"]), ("3", ["all"]), ("4", ["none"])], "post_id string, amenities array<string>")
    names = spark.createDataFrame([("all",), ("some",), ("none",)], "amenity_name string")
    found = {r[0]: tuple(r)[1:] for r in estimates.amenity_premium(listings, tags, names).collect()}
    assert found["all"] == (3, 0, pytest.approx(1.0), None, None)
    assert found["some"] == (1, 2, pytest.approx(2.0), pytest.approx(2**-0.5), pytest.approx(2**1.5))
    assert found["none"] == (0, 3, None, pytest.approx(1.0), None)
    assert estimates.amenity_premium(listings.filter(F.lit(False)), tags, names).filter("n_without = 0").count() == 3
