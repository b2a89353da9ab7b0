"""Open-output reports checked against exact brute-force answers."""

import math
from collections import defaultdict

from rentlens.plans import listing, market


def _groups(rows, key, value):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in key)].append(r[value])
    return out


def test_approx_rent_quantiles_within_rank_tolerance(spark, sf001):
    lst = listing.clean_listings(spark, sf001).collect()
    values = {k: sorted(v for v in vs if v is not None) for k, vs in _groups(lst, ["city", "district"], "rental_price").items()}
    got = market.approx_rent_quantiles(spark, sf001).collect()
    assert len(got) == sum(1 for v in values.values() if v)
    for r in got:
        vals = values[(r["city"], r["district"])]
        n = len(vals)
        assert r["n_priced"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= tol, (r, col)


def test_approx_distinct_posters_within_bound(spark, sf001):
    lst = listing.clean_listings(spark, sf001).collect()
    exact = {k[0]: len(set(v)) for k, v in _groups(lst, ["city"], "poster").items()}
    counts = {k[0]: len(v) for k, v in _groups(lst, ["city"], "poster").items()}
    for r in market.approx_distinct_posters(spark, sf001).collect():
        e = exact[r["city"]]
        assert r["n_posts"] == counts[r["city"]]
        assert abs(r["approx_posters"] - e) <= max(round(0.05 * e), 2)


def test_sample_sizes_membership_and_seed(spark, sf001):
    lst = [r for r in listing.clean_listings(spark, sf001).collect() if r["post_id"] is not None]
    groups = {k: set(v) for k, v in _groups(lst, ["city", "district"], "post_id").items()}
    first = market.sample_listings_per_district(spark, sf001, seed=7).collect()
    again = market.sample_listings_per_district(spark, sf001, seed=7).collect()
    other = market.sample_listings_per_district(spark, sf001, seed=8).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    picked = _groups(first, ["city", "district"], "post_id")
    assert set(picked) == set(groups)
    for k, ids in picked.items():
        assert len(ids) == len(set(ids)) == min(5, len(groups[k]))
        assert set(ids) <= groups[k]
    assert sorted(map(tuple, first), key=str) != sorted(map(tuple, other), key=str)
