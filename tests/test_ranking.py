"""Distributed exact ranks, bins and percentiles against brute force, and approximate variants within bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from cardscope.operators.ranking import exact_percentiles, prefix_sum, with_quantile_bins, with_quantile_bins_many


def _bin(rank, n, q):
    return 1 if n == 1 else max(1, math.ceil((rank - 1) * q / (n - 1)))


def _values(seed, n, distinct=15, nulls=0.1):
    rng = random.Random(seed)
    return [None if rng.random() < nulls else float(rng.randint(0, distinct)) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_sum_matches_brute_force_and_ignores_partitioning(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 5), rng.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, w long")
    expected = {}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    acc = 0
    for r in ordered:
        expected[r[0]] = acc
        acc += r[2]
    for parts in (1, 7):
        got = {r["id"]: r["before"] for r in prefix_sum(df.repartition(parts), ["k", "id"], "w").collect()}
        assert got == expected


@pytest.mark.parametrize("q", [4, 5])
def test_quantile_bins_keep_ties_and_skip_nulls(spark, q):
    values = _values(7, 200)
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    present = sorted(v for v in values if v is not None)
    n = len(present)
    got = {r["id"]: r["b"] for r in with_quantile_bins(df.repartition(5), "v", q, "b").collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == _bin(present.index(v) + 1, n, q)


def test_quantile_bins_match_interpolated_edges(spark):
    values = _values(11, 150, distinct=40, nulls=0.0)
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r["id"]: r["b"] for r in with_quantile_bins(df, "v", 5, "b").collect()}
    edges = np.quantile(np.array(values), [0.2, 0.4, 0.6, 0.8])
    for i, v in enumerate(values):
        assert got[i] == 1 + int(sum(v > e for e in edges))


def test_many_bins_split_ties_by_key_only_where_asked(spark):
    values = [1.0] * 10 + [2.0] * 5 + [None]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    found = with_quantile_bins_many(df, "id", [("v", 5, "split", True), ("v", 5, "together", False)])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {r["id"]: r for r in found.collect()}
    for i in range(15):
        assert got[i]["split"] == _bin(i + 1, 15, 5)
        assert got[i]["together"] == _bin(1 if i < 10 else 11, 15, 5)
    assert (got[15]["split"], got[15]["together"]) == (None, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_bins_match_brute_force(spark, seed):
    values = _values(seed, 120, distinct=12)
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    ordered = sorted((v, i) for i, v in enumerate(values) if v is not None)
    got = {r["id"]: r for r in with_quantile_bins_many(df, "id", [("v", 5, "split", True), ("v", 4, "together", False)]).collect()}
    for at, (v, i) in enumerate(ordered):
        assert got[i]["split"] == _bin(at + 1, len(ordered), 5)
        assert got[i]["together"] == _bin([x for x, _ in ordered].index(v) + 1, len(ordered), 4)


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 30))) for g in "abc" for _ in range(rng.randint(1, 40))]
    rows.append(("d", 3.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", ["g"], [0.25, 0.5, 0.75], ["q1", "med", "q3"]).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(np.percentile(vals, p * 100), abs=1e-9)


def _customers(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rec = None if rng.random() < 0.05 else rng.randint(0, 120)
        freq = None if rec is None else float(rng.choice([0.5, 1.0, 1.0, 2.0, rng.random() * 5]))
        spend = None if rec is None else round(rng.random() * 1000, 2)
        rows.append((i, rec, freq, spend))
    return spark.createDataFrame(rows, "customer_id long, recency_days int, transaction_frequency double, "
                                       "total_spend double")
