"""Operators on long split tables ``(sheet, row_nr, fold, role, id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import round_half_up, safe_div
from cohortlens.functions.positions import numbered

FOLDS = 20


def align_splits(splits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand listed subjects to their available images, fold by fold.

    A subject listed twice in one column gives one row per image. ``pos`` is
    the 0-based position within ``(sheet, fold, role)`` ordered by the
    subject's first row, then image id; it is numbered per row bucket so a
    long column is never numbered in one task."""
    first = splits.groupBy("sheet", "fold", "role", F.col("id").alias("subject_id")).agg(F.min("row_nr").alias("first_row"))
    images = catalog.select("subject_id", "image_id").distinct()
    expanded = first.join(images, "subject_id")
    out = numbered(expanded, ["sheet", "fold", "role"], "first_row", ["image_id"], name="pos")
    return out.select(
        "sheet", "fold", "role", (F.col("pos") - 1).cast("int").alias("pos"), "subject_id", "image_id"
    )


def subject_folds(splits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed subjects that have an image, for every modality and version of
    the catalog: ``modality, version, sheet, fold, role, subject_id, pos``, with
    0-based positions by the subject's first row, then id."""
    keys = ["modality", "version", "sheet", "fold", "role"]
    first = splits.groupBy("sheet", "fold", "role", F.col("id").alias("subject_id")).agg(F.min("row_nr").alias("first_row"))
    available = first.join(catalog.select("modality", "version", "subject_id").distinct(), "subject_id")
    out = numbered(available, keys, "first_row", ["subject_id"], name="pos")
    return out.select(*keys, "subject_id", (F.col("pos") - 1).cast("int").alias("pos"))


def missing_subjects(splits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ``(sheet, fold, role)``: listed, available and missing subjects."""
    listed = splits.select("sheet", "fold", "role", F.col("id").alias("subject_id")).distinct()
    avail = catalog.select("subject_id").distinct().withColumn("_a", F.lit(1))
    j = listed.join(avail, "subject_id", "left")
    return j.groupBy("sheet", "fold", "role").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count("_a").alias("n_available"),
        F.count_if(F.col("_a").isNull()).alias("n_missing"),
    )


def resubstitution_splits(splits: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Overfit-check splits: every fold trains on all ids of its sheet and
    keeps its own test ids (the leak is the point of the check)."""
    all_ids = splits.select("sheet", "id").distinct()
    train = all_ids.select(
        "sheet", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"), F.lit("train").alias("role"), "id"
    )
    test = splits.where(F.col("role") == "test").select("sheet", "fold", "role", "id").distinct()
    return train.select("sheet", F.col("fold").cast("int"), "role", "id").unionByName(test)


def split_label_balance(splits: DataFrame, columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``(sheet, fold, role)``: labelled subjects and the count and share
    (3 decimals) of each label; ``columns`` lists the sheet's columns so an
    empty column still gets a row."""
    ids = splits.select("sheet", "fold", "role", F.col("id").alias("subject")).distinct()
    lab = ids.join(labels.select("subject", "label"), "subject")
    counts = lab.groupBy("sheet", "fold", "role").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 0).alias("n0"),
        F.count_if(F.col("label") == 1).alias("n1"),
    )
    j = columns.join(counts, ["sheet", "fold", "role"], "left").fillna(0, ["total", "n0", "n1"])
    return j.select(
        "sheet",
        "fold",
        "role",
        "total",
        "n0",
        "n1",
        round_half_up(safe_div(F.col("n0"), F.col("total")), 3).alias("share0"),
        round_half_up(safe_div(F.col("n1"), F.col("total")), 3).alias("share1"),
    )


def label_balance_overall(balance: DataFrame) -> DataFrame:
    """Summary over all folds per sheet and role."""
    return balance.groupBy("sheet", "role").agg(
        F.sum("total").alias("total"),
        F.sum("n0").alias("n0"),
        F.sum("n1").alias("n1"),
        F.avg("share1").alias("mean_share1"),
        F.min("share1").alias("min_share1"),
        F.max("share1").alias("max_share1"),
    )
