"""Saved model predictions: fold-nested arrays to one row per prediction.

Each saved row holds one experiment's fold as aligned arrays (image ids,
truths, scores, hard predictions, optional class scores). Flattening uses
``arrays_zip`` + ``posexplode``, which pads shorter arrays with nulls and
runs inside the scan stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import nan_to_null, subject_of

# Columns that identify a saved row; a save repeated byte for byte counts once.
FOLD_ROW_COLUMNS = [
    "experiment",
    "task",
    "fold",
    "pids",
    "y_truths",
    "y_scores",
    "y_predictions",
    "y_class_scores",
    "saved_at",
]


def distinct_saves(fold_results: DataFrame, task: str | None = None) -> DataFrame:
    df = fold_results if task is None else fold_results.where(F.col("task") == task)
    return df.select(*FOLD_ROW_COLUMNS).distinct()


def flatten_predictions(fold_results: DataFrame, task: str | None = None, class_scores: bool = False) -> DataFrame:
    """One row per ``(experiment, fold, pos)`` of each distinct save:
    ``image_id, subject_id, truth, score, prediction`` (NaN score as null)."""
    saves = distinct_saves(fold_results, task)
    arrays = [
        F.col("pids").alias("image_id"),
        F.col("y_truths").alias("truth"),
        F.col("y_scores").alias("score"),
        F.col("y_predictions").alias("prediction"),
    ]
    if class_scores:
        arrays.append(F.coalesce(F.col("y_class_scores"), F.array().cast("array<array<double>>")).alias("class_scores"))
    zipped = saves.select(
        "experiment", "task", "fold", "saved_at", F.posexplode(F.arrays_zip(*arrays)).alias("pos", "e")
    )
    cols = [
        "experiment",
        "task",
        "fold",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.image_id").alias("image_id"),
        subject_of(F.col("e.image_id")).alias("subject_id"),
        F.col("e.truth").alias("truth"),
        nan_to_null(F.col("e.score")).alias("score"),
        F.col("e.prediction").alias("prediction"),
    ]
    if class_scores:
        cols.append(F.col("e.class_scores").alias("class_scores"))
    cols.append("saved_at")
    return zipped.select(*cols)


def scored_binary(fold_results: DataFrame) -> DataFrame:
    """Binary predictions with a score and a truth."""
    flat = flatten_predictions(fold_results, "binary")
    return flat.where(F.col("score").isNotNull() & F.col("truth").isNotNull())


def latest_saves(fold_results: DataFrame) -> DataFrame:
    """One save per ``(experiment, fold)``: the latest ``saved_at``; among
    different saves at that time the one with the most ids."""
    cols = [c for c in FOLD_ROW_COLUMNS if c not in ("experiment", "fold")]
    order = F.struct(F.unix_micros("saved_at").alias("t"), F.size("pids").alias("n"))
    picked = fold_results.groupBy("experiment", "fold").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return picked.select("experiment", "r.task", "fold", "r.pids", "r.y_truths", "r.y_scores", "r.y_predictions", "r.y_class_scores", "r.saved_at")


def read_prediction_documents(spark, paths: str | list[str]) -> DataFrame:
    """Saved fold-nested prediction documents (JSON lines, one fold per
    line) read with the saved-predictions schema."""
    from cohortlens.sources.tables import SCHEMAS

    return spark.read.schema(SCHEMAS["fold_results"]).json(paths)
