"""Churn split, folds, evaluation and model bundle properties."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from cardscope.churn import features as cf
from cardscope.plans import churn
from cardscope.plans.processing import customers_enhanced


def _labelled(spark, n, positives, seed=0):
    rng = random.Random(seed)
    ids = rng.sample(range(10_000, 99_999), n)
    return spark.createDataFrame([(i, 1 if k < positives else 0) for k, i in enumerate(ids)],
                                 "customer_id long, is_churned int")


def test_feature_matrix_has_twenty_doubles_without_nulls(spark, sf0001):
    m = churn.churn_feature_matrix(spark, sf0001)
    assert m.columns == ["customer_id", *cf.FEATURES, "is_churned"]
    assert all(t == "double" for c, t in m.dtypes if c in cf.FEATURES)
    assert m.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in cf.FEATURES)).count() == 0
    dropped = churn.churn_feature_matrix(spark, sf0001, exclude_features=["recency_days"])
    assert "recency_days" not in dropped.columns


def test_unseen_category_gets_its_own_code(spark):
    state = cf.FeatureState(labels={c: ["A", "nan"] for c in cf.CATEGORICAL}, clv_edges=[1.0, 2.0, None, 3.0, 4.0])
    df = spark.createDataFrame([("A",), ("Z",), (None,)], "customer_segment string")
    codes = [r[0] for r in df.select(cf._code("customer_segment", state.labels["customer_segment"])).collect()]
    assert codes == [0, 2, 1]
    spends = spark.createDataFrame([(0.5,), (2.0,), (2.5,), (9.0,), (None,)], "s double")
    labels = [r[0] for r in spends.select(cf.clv_segment_from_edges(state, F.col("s"))).collect()]
    assert labels == ["Low", "Medium-Low", "Medium-High", "High", None]


@pytest.fixture(scope="module")
def trained(spark, sf001):
    root = __import__("tempfile").mkdtemp(prefix="run-", dir="/tmp")
    result = churn.train_churn_model(spark, sf001, output_dir=root).collect()
    return root, result


def test_training_selects_one_model_with_valid_aucs(trained):
    _, rows = trained
    assert sorted(r["model_name"] for r in rows) == ["gbt", "logistic", "random_forest"]
    assert sum(r["selected"] for r in rows) == 1
    for r in rows:
        for k in ("test_auc", "cv_mean"):
            assert 0.0 <= r[k] <= 1.0
        assert r["test_auc"] >= 0.9
    best = max(rows, key=lambda r: r["test_auc"])
    assert [r for r in rows if r["selected"]][0]["test_auc"] == best["test_auc"]


def test_bundle_round_trip_scores_identically(spark, sf001, trained):
    root, _ = trained
    rows = churn.model_roundtrip(spark, sf001, output_dir=root).collect()
    assert rows and all(r["same"] for r in rows)


def test_feature_importance_ranks_all_features(spark, sf001, trained):
    root, _ = trained
    rows = churn.feature_importance(spark, sf001, output_dir=root).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(cf.FEATURES) + 1))
    assert all(rows[i]["importance"] >= rows[i + 1]["importance"] for i in range(len(rows) - 1))
