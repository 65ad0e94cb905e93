"""Worked examples and properties of pooling, metrics, AUC and intervals.
All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import evaluate as ev
from cohortlens.operators import leaderboard as lb


def _preds(spark, scores, truths=None, subject="S1"):
    truths = truths or [1.0] * len(scores)
    rows = [("e", i, 0, f"{subject}_{i:02d}", subject, t, s) for i, (s, t) in enumerate(zip(scores, truths))]
    return spark.createDataFrame(rows, "experiment string, fold int, pos int, image_id string, subject_id string, truth double, score double")


@pytest.mark.parametrize(
    "scores, expected",
    [([0.9, 0.4, 0.3], {"average": 0.533333, "majority": 0.35, "max_prob": 0.9}), ([0.25, 0.75], {"average": 0.5, "majority": 0.75, "max_prob": 0.25})],
)
def test_pooling_examples(spark, scores, expected):
    got = {r["method"]: r["score"] for r in ev.pool_scores(_preds(spark, scores), ["experiment"]).collect()}
    for method, value in expected.items():
        assert got[method] == pytest.approx(value, abs=1e-6)


def test_metrics_example(spark):
    df = spark.createDataFrame(
        [(1.0, 0.9), (1.0, 0.5), (1.0, 0.3), (0.0, 0.5), (0.0, 0.1)], "truth double, score double"
    ).withColumn("g", F.lit("x"))
    r = ev.binary_metrics(df, ["g"]).first()
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["precision"] == pytest.approx(2 / 3)
    assert r["sensitivity"] == pytest.approx(2 / 3)
    assert r["f1"] == pytest.approx(2 / 3)
    assert r["specificity"] == pytest.approx(0.5)
    assert r["npv"] == pytest.approx(0.5)
    assert r["balanced_accuracy"] == pytest.approx(0.583333, abs=1e-6)
    assert r["auc"] == pytest.approx(0.75)


def test_auc_one_class_is_null_and_zero_denominators_are_zero(spark):
    df = spark.createDataFrame([(1.0, 0.2), (1.0, 0.3)], "truth double, score double").withColumn("g", F.lit("x"))
    r = ev.binary_metrics(df, ["g"]).first()
    assert r["auc"] is None
    assert r["specificity"] == 0.0 and r["precision"] == 0.0


def test_auc_matches_pairwise_count_and_ignores_monotone_transforms(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "truth double, score double").withColumn("g", F.lit("x"))
    pos = [s for t, s in rows if t == 1]
    neg = [s for t, s in rows if t == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    got = ev.auc(df, ["g"], F.col("truth") == 1, n_buckets=8).first()["auc"]
    assert got == pytest.approx(brute)
    moved = df.withColumn("score", F.exp(F.col("score") * 3) + 1)
    assert ev.auc(moved, ["g"], F.col("truth") == 1).first()["auc"] == pytest.approx(brute)


def test_auc_does_not_depend_on_partitioning(spark):
    rows = [(float(i % 3 == 0), (i * 37 % 101) / 101) for i in range(300)]
    df = spark.createDataFrame(rows, "truth double, score double").withColumn("g", F.lit("x"))
    a = ev.auc(df.repartition(1), ["g"], F.col("truth") == 1).first()["auc"]
    b = ev.auc(df.repartition(13), ["g"], F.col("truth") == 1).first()["auc"]
    assert a == pytest.approx(b)

def test_roc_trapezoid_example(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    # three distinct saves, so none is dropped as a copy
    rows = [
        ("e", "average", t0, "0", "0"),
        ("e", "average", t0 + dt.timedelta(seconds=1), "0.25", "0.75"),
        ("e", "average", t0 + dt.timedelta(seconds=2), "[1.0 1.0]", "[1.0, 1.2]"),
    ]
    df = spark.createDataFrame(rows, "experiment string, method string, saved_at timestamp, roc_fpr string, roc_tpr string")
    r = lb.roc_curve_summary(df).first()
    assert r["n_points"] == 3
    assert r["auc"] == pytest.approx(0.75)


def test_leaderboard_cell_format(spark):
    df = spark.createDataFrame([("0.125 (-0.2, 1.5e0)",), ("nan (0.1, 0.2)",), (None,), ("junk",)], "v string")
    got = [r[0] for r in df.select(lb.format_cell(F.col("v"))).collect()]
    assert got == ["0.13 (0.00, 1.00)", "-", "-", "-"]
