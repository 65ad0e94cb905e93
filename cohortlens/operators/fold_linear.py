"""Regularised linear classifiers for many folds and penalties at once.

All models share one pass over the images: each partition adds up the loss and
gradient of every model over its fold's training images, Spark sums the
partitions, and the driver, which holds nothing but model parameters, takes the
next step of each. A pass costs the same whether one model or a hundred are still
being fitted.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Past steps that shape the next one.
MEMORY = 10


def image_rows(feats: DataFrame, roles: DataFrame, features: list[str]) -> DataFrame:
    """One row per image: places and values of its features, its label, and the
    folds that train and test on it. An image that a fold tests never trains it."""
    places = feats.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    folds = lambda role: F.collect_set(F.when(F.col("role") == role, F.col("fold")))
    of_subject = roles.groupBy("subject_id").agg(folds("train").alias("train"), folds("test").alias("test"))
    of_subject = of_subject.withColumn("train", F.array_except("train", "test"))
    images = feats.join(F.broadcast(places), "feature").groupBy("image_id", "subject_id", "label").agg(F.collect_list(F.struct("at", "x")).alias("v"))
    return images.join(of_subject, "subject_id").select("image_id", "subject_id", F.col("label").cast("int"), F.col("v.at").alias("at"), F.col("v.x").alias("x"), "train", "test")


def _dense(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    """The images' values as a matrix, NaN where an image lacks a feature."""
    at, x = batch.column("at"), batch.column("x")
    dense = np.full((batch.num_rows, n_features), np.nan)
    lengths = np.diff(at.offsets.to_numpy())
    dense[np.repeat(np.arange(batch.num_rows), lengths), at.flatten().to_numpy()] = x.flatten().to_numpy(zero_copy_only=False)
    return dense


def _fold_rows(batch: pa.RecordBatch, role: str, folds: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Per fold the batch's rows that have the role in it."""
    members = batch.column(role)
    row = np.repeat(np.arange(batch.num_rows), np.diff(members.offsets.to_numpy()))
    of = members.flatten().to_numpy()
    for i, fold in enumerate(folds):
        yield i, row[of == fold]


def fold_sums(rows: DataFrame, folds: list[int], n_features: int, kernel: Callable[[np.ndarray, np.ndarray, int], np.ndarray], size: int) -> np.ndarray:
    """``kernel(values, labels, fold)``, ``size`` numbers, summed over the training
    images of every fold in one job."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(folds), size))
        for batch in batches:
            dense, labels = _dense(batch, n_features), batch.column("label").to_numpy()
            for i, chosen in _fold_rows(batch, "train", folds):
                if len(chosen):
                    sums[i] += kernel(dense[chosen], labels[chosen], i)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(folds)), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], names=["fold", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(part.values.to_numpy() for part in table.column("sums"))
        return pa.table({"fold": table.column("fold")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    schema = "fold int, sums array<double>"
    total = np.zeros((len(folds), size))
    for fold, sums in rows.mapInArrow(work, schema).groupBy("fold").applyInArrow(add, schema).collect():
        total[fold] = sums
    return total


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where to go from past steps and the changes of the gradient along them."""
    d, shares = -gradient, []
    for s, y in reversed(steps):
        shares.append((s @ d) / (s @ y))
        d = d - shares[-1] * y
    if steps:
        s, y = steps[-1]
        d = d * (s @ y) / (y @ y)
    for (s, y), share in zip(steps, reversed(shares)):
        d = d + s * (share - (y @ d) / (s @ y))
    return d


def minimise(evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray, tolerance: float, most: int) -> np.ndarray:
    """Limited-memory quasi-Newton search for several functions side by side, a
    row each. Every evaluation moves each of them: on to its next point, or to half
    the step where the last one went too far."""
    at = start.copy()
    value, gradient = evaluate(at)
    steps = [[] for _ in at]
    towards = -gradient / np.maximum(1, np.linalg.norm(gradient, axis=1, keepdims=True))
    reach = np.ones(len(at))
    for _ in range(most):
        active = np.abs(gradient).max(axis=1) > tolerance
        if not active.any():
            break
        trial = at + np.where(active, reach, 0)[:, None] * towards
        new_value, new_gradient = evaluate(trial)
        for i in np.flatnonzero(active):
            if new_value[i] > value[i] + 1e-4 * reach[i] * (gradient[i] @ towards[i]) + 1e-14 and reach[i] > 1e-10:
                reach[i] /= 2
                continue
            s, y = trial[i] - at[i], new_gradient[i] - gradient[i]
            if s @ y > 1e-14:
                steps[i] = [*steps[i][1 - MEMORY :], (s, y)]
            at[i], value[i], gradient[i], reach[i] = trial[i], new_value[i], new_gradient[i], 1.0
            towards[i] = _direction(gradient[i], steps[i])
    return at


def logistic_loss(f: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ln(1 + exp(-sign * f))`` and its slope in ``f``."""
    return np.logaddexp(0, -sign * f), -sign * 0.5 * (1 - np.tanh(sign * f / 2))


def squared_hinge(f: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``max(0, 1 - sign * f)^2``, the loss of a linear support vector machine."""
    short = np.maximum(0, 1 - sign * f)
    return short**2, -2 * sign * short


LOSSES = {"logistic": logistic_loss, "svm": squared_hinge}


def fold_linear(feats: DataFrame, roles: DataFrame, losses: Sequence[str] = ("logistic",), penalties: Sequence[float] = (0.1,), tolerance: float = 1e-7, most: int = 300) -> DataFrame:
    """A linear model per loss, penalty and fold, fitted on the fold's training
    images and applied to its test images: ``estimator, lambda, fold, image_id,
    subject_id, label, score, fitted``.

    ``feats``: ``image_id, subject_id, label, feature, x``; ``roles``: ``fold, role,
    subject_id``. Features are standardised with the fold's training mean and
    deviation; one that an image lacks counts as the mean. A fit minimises the mean
    of the loss (see ``LOSSES``) plus ``lambda / 2`` times the squared weights, the
    intercept left out. A fold that trains on one class only scores by that class's
    share and is not ``fitted``.
    """
    folds = sorted(r[0] for r in roles.select("fold").distinct().collect())
    features = sorted(r[0] for r in feats.select("feature").distinct().collect())
    models = [(loss, float(penalty)) for loss in losses for penalty in penalties]
    p, m = len(features), len(models)
    rows = cut_lineage(image_rows(feats, roles, features))

    counts = fold_sums(rows, folds, p, lambda x, y, i: np.concatenate([[len(y), y.sum()], (~np.isnan(x)).sum(axis=0), np.nansum(x, axis=0)]), 2 + 2 * p)
    n, n_pos, n_seen = counts[:, 0], counts[:, 1], np.maximum(counts[:, 2 : 2 + p], 1)
    mean = counts[:, 2 + p :] / n_seen
    spread = np.sqrt(fold_sums(rows, folds, p, lambda x, y, i: np.nansum((x - mean[i]) ** 2, axis=0), p) / np.maximum(n, 1)[:, None])
    flat = spread <= 1e-12 * np.maximum(np.abs(mean), 1e-300)
    scale = np.where(flat, 0, 1 / np.where(flat, 1, spread))
    fitted = (n_pos > 0) & (n_pos < n)
    share = np.where(fitted, 1 / np.maximum(n, 1), 0)[:, None]
    pull = np.array([penalty for _, penalty in models])[None, :, None] * fitted[:, None, None] * np.array([0.0] + [1.0] * p)

    def scaled(x: np.ndarray, i: int) -> np.ndarray:
        return np.nan_to_num((x - mean[i]) * scale[i])

    def evaluate(flat_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = flat_weights.reshape(len(folds), m, p + 1)

        def kernel(x: np.ndarray, y: np.ndarray, i: int) -> np.ndarray:
            x, sign = scaled(x, i), 2.0 * y - 1
            f = x @ weights[i, :, 1:].T + weights[i, :, 0]
            found = [LOSSES[loss](f[:, j], sign) for j, (loss, _) in enumerate(models)]
            return np.concatenate([[value.sum(), slope.sum(), *(slope @ x)] for value, slope in found])

        sums = (fold_sums(rows, folds, p, kernel, m * (p + 2)) * share).reshape(len(folds), m, p + 2)
        value = sums[:, :, 0] + (pull * weights**2).sum(axis=2) / 2
        return value.reshape(-1), (sums[:, :, 1:] + pull * weights).reshape(-1, p + 1)

    start = np.zeros((len(folds), m, p + 1))
    start[:, :, 0] = np.log((n_pos + 0.5) / (n - n_pos + 0.5))[:, None]
    weights = minimise(evaluate, start.reshape(-1, p + 1), tolerance, most).reshape(start.shape)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense = _dense(batch, p)
            for i, chosen in _fold_rows(batch, "test", folds):
                f = scaled(dense[chosen], i) @ weights[i, :, 1:].T + weights[i, :, 0]
                taken = {c: batch.column(c).take(pa.array(chosen)) for c in ("image_id", "subject_id", "label")}
                for j, (loss, penalty) in enumerate(models):
                    same = {"estimator": pa.array([loss] * len(chosen), pa.string()), "lambda": pa.array(np.full(len(chosen), penalty)), "fold": pa.array(np.full(len(chosen), folds[i], np.int32))}
                    yield pa.RecordBatch.from_pydict(same | taken | {"score": pa.array(0.5 * (1 + np.tanh(f[:, j] / 2))), "fitted": pa.array(np.full(len(chosen), fitted[i]))})

    return rows.mapInArrow(score, "estimator string, lambda double, fold int, image_id string, subject_id string, label int, score double, fitted boolean")


def fold_logistic(feats: DataFrame, roles: DataFrame, penalty: float = 0.1) -> DataFrame:
    """One logistic model per fold: ``fold, image_id, subject_id, label, score,
    prediction`` of all test images."""
    scored = fold_linear(feats, roles, ["logistic"], [penalty]).drop("estimator", "lambda", "fitted")
    return scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
