"""Worked values for operators on tables small enough to check by hand; all rows
are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import annotations as an
from cohortlens.operators import evaluate as ev
from cohortlens.plans import agreement, annotation


def test_multiclass_metrics(spark):
    rows = [
        ("e", 0.0, 0, [0.8, 0.1, 0.1]), ("e", 0.0, 1, [0.3, 0.6, 0.1]), ("e", 1.0, 1, [0.1, 0.7, 0.2]), ("e", 2.0, 2, [0.2, 0.2, 0.6]),
        ("e", None, 2, [0.2, 0.2, 0.6]),
    ]
    preds = spark.createDataFrame(rows, "experiment string, truth double, prediction int, class_scores array<double>")
    out = {r["class"]: r for r in ev.multiclass_metrics(preds, 3).collect()}
    assert out.keys() == {"0", "1", "2", "mean", "overall"}
    assert (out["0"].sensitivity, out["0"].specificity, out["0"].accuracy, out["0"].auc) == (0.5, 1.0, 0.75, 1.0)
    assert (out["1"].precision, out["1"].npv, out["1"].auc) == (0.5, 1.0, 1.0)
    assert out["mean"].accuracy == pytest.approx((0.75 + 0.75 + 1) / 3)
    assert out["overall"].accuracy == 0.75 and out["overall"].auc is None


def test_annotation_status(spark):
    pairs = spark.createDataFrame(
        [("A", "v0", "a0", "a2", "review"), ("A", "v1", "a1", "a2", "review"), ("B", "v0", "b0", "b1", "none"), ("C", "v1", "c1", "c2", "redo")],
        "subject string, task string, candidate_path string, truth_path string, review string",
    )
    headers = spark.createDataFrame([("a0", None), ("a1", None), ("a2", None), ("b0", "damaged"), ("b1", None), ("c1", None)], "path string, error string")
    subjects = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "subject string")
    out = {(r.stat, r.review): r.n for r in an.annotation_status(pairs, headers, subjects, subjects.where("subject <> 'D'")).collect()}
    assert {k: n for k, n in out.items() if n} == {
        ("scored", "review"): 2, ("failed", "none"): 1, ("failed", "redo"): 1, ("skipped", "all"): 1, ("both_tasks", "all"): 1, ("unreviewed", "all"): 1,
    }


def test_every_scored_pair_has_metrics(spark, data_root):
    status = annotation.annotation_status(spark, f"{data_root}/sf0.001")
    scored = status.where("stat = 'scored'").agg(F.sum("n")).first()[0]
    assert scored == agreement.annotation_agreement(spark, f"{data_root}/sf0.001").count() > 0
    both = status.where("stat in ('scored', 'failed')").agg(F.sum("n")).first()[0]
    assert both == annotation.annotation_pairs(spark, f"{data_root}/sf0.001").count()
