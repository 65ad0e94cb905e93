"""Classifier operators on small made-up tables: exact neighbours against
brute force, boosting's quality law, naive Bayes posteriors, and the
cross-validated experiment's fold hygiene and signal."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

FEATS = ["a", "b", "c"]


def _table(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(1)
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [(f"s{i:03d}", int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, label int, a double, b double, c double"), x, y


def _cv_inputs(spark, flip_fold=None):
    rng = np.random.default_rng(5)
    subjects = [f"S{i:03d}" for i in range(60)]
    labels = {s: int(i % 2) for i, s in enumerate(subjects)}
    roles, feats = [], []
    for f in range(5):
        for i, s in enumerate(subjects):
            roles.append((f, "test" if i % 5 == f else "train", s))
    for s in subjects:
        for img in range(2):
            for j in range(30):
                signal = 0.8 * labels[s] if j < 3 else 0.0
                feats.append((f"{s}_{img:02d}", s, labels[s], f"x{j:02d}", float(rng.normal() + signal)))
    feats = spark.createDataFrame(feats, "image_id string, subject_id string, label int, feature string, x double")
    roles = spark.createDataFrame(roles, "fold int, role string, subject_id string")
    if flip_fold is not None:
        test_ids = roles.where((F.col("fold") == flip_fold) & (F.col("role") == "test")).select("subject_id").withColumn("_t", F.lit(1))
        feats = feats.join(test_ids, "subject_id", "left").withColumn(
            "label", F.when(F.col("_t") == 1, 1 - F.col("label")).otherwise(F.col("label"))
        ).drop("_t")
    return feats, roles


def _newton(x, y, l2):
    """Plain logistic regression on standardised columns, missing values at the mean."""
    mean = np.nanmean(x, axis=0)
    sd = np.nan_to_num(x - mean).std(axis=0)
    prepare = lambda v: np.column_stack([np.ones(len(v)), np.nan_to_num((v - mean) / sd)])
    a, w = prepare(x), np.zeros(x.shape[1] + 1)
    pull = np.diag([0.0, *[l2] * x.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + pull, a.T @ (p - y) + pull @ w)
    return lambda v: 1 / (1 + np.exp(-prepare(v) @ w))


def test_fold_logistic_equals_a_plain_fit_per_fold(spark):
    from cohortlens.operators.fold_linear import fold_logistic

    feats, roles = _cv_inputs(spark)
    feats = feats.where(F.xxhash64("image_id", "feature") % 17 != 0)
    table = feats.toPandas().pivot(index=["image_id", "subject_id", "label"], columns="feature", values="x").reset_index()
    x, subjects, y = table.iloc[:, 3:].to_numpy(float), table.subject_id, table.label.to_numpy()
    # Fold 7 trains on one class only; fold 8 has no training subject.
    extra = [(7, "train" if i % 2 else "test", f"S{i:03d}") for i in range(10)] + [(8, "test", "S001")]
    preds = {(r.fold, r.image_id): r for r in fold_logistic(feats, roles.unionByName(spark.createDataFrame(extra, roles.schema)), 3.0 / 96).collect()}
    for fold in range(5):
        test = set(roles.where((F.col("fold") == fold) & (F.col("role") == "test")).toPandas().subject_id)
        train = ~subjects.isin(test).to_numpy()
        wanted = _newton(x[train], y[train], 3.0)(x[~train])
        found = [preds[fold, i].score for i in table.image_id[~train]]
        assert np.abs(wanted - found).max() < 1e-6
    assert len([k for k in preds if k[0] < 5]) == 120
    assert all(r.score > 0.8 for k, r in preds.items() if k[0] == 7) and preds[8, "S001_00"].score == 0.5


def test_linear_models_reach_their_minimum(spark):
    from cohortlens.operators.fold_linear import LOSSES, fold_linear

    feats, roles = _cv_inputs(spark)
    out = fold_linear(feats, roles.where("fold = 1"), ["logistic", "svm"], [0.1, 10.0]).toPandas()
    assert out.groupby(["estimator", "lambda"]).size().to_dict() == {(e, w): 24 for e in LOSSES for w in (0.1, 10.0)} and out.fitted.all()
    table = feats.toPandas().pivot(index=["image_id", "label"], columns="feature", values="x").reset_index()
    tested = table.image_id.isin(set(out.image_id)).to_numpy()
    x, y = table.iloc[:, 2:].to_numpy(float), 2.0 * table.label.to_numpy() - 1
    x = (x - x[~tested].mean(axis=0)) / x[~tested].std(axis=0)
    for (name, penalty), rows in out.groupby(["estimator", "lambda"]):
        score = rows.set_index("image_id").score.loc[table.image_id[tested]].to_numpy()
        # Plain gradient descent from zero.
        w, b = np.zeros(x.shape[1]), 0.0
        for _ in range(20_000):
            slope = LOSSES[name](x[~tested] @ w + b, y[~tested])[1]
            w, b = w - 0.02 * (slope @ x[~tested] / len(slope) + penalty * w), b - 0.02 * slope.mean()
        assert np.abs(1 / (1 + np.exp(-(x[tested] @ w + b))) - score).max() < 1e-5
