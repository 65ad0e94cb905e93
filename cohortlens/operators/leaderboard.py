"""Leaderboards and ROC summaries from saved reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import strip_ws
from cohortlens.sources.reports import array_cell_mean, distinct_reports, latest_reports, parse_interval, parse_number

# Leaderboard columns and the statistics key each comes from.
LEADERBOARD_KEYS = {
    "auc": "AUC 95%:",
    "accuracy": "Accuracy 95%:",
    "sensitivity": "Sensitivity 95%:",
    "specificity": "Specificity 95%:",
}


def _clip(c: Column, clip: bool) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)) if clip else c


def format_cell(value: Column, digits: int = 2, clip: bool = True) -> Column:
    """``"m (lo, hi)"`` with ``digits`` decimals (half up) after clipping to
    [0, 1]; a null, unparsable or nan value gives ``-``."""
    v = parse_interval(value)
    parts = [v.getField(f) for f in ("mean", "lo", "hi")]
    fmt = f"%.{digits}f (%.{digits}f, %.{digits}f)"
    # rounding the decimal form first makes the half-up rule explicit
    rounded = [F.round(_clip(p, clip).cast("decimal(38,18)"), digits).cast("double") for p in parts]
    ok = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.when(value.isNotNull() & ok, F.format_string(fmt, *rounded)).otherwise(F.lit("-"))


def leaderboard(reports: DataFrame, digits: int = 2, clip: bool = True) -> DataFrame:
    """One row per experiment and method from the latest report, sorted."""
    latest = latest_reports(reports)
    stats = F.transform_keys("statistics", lambda k, v: strip_ws(k))
    cells = [format_cell(F.element_at(F.col("_s"), F.lit(key)), digits, clip).alias(name) for name, key in LEADERBOARD_KEYS.items()]
    cases = parse_number(F.element_at(F.col("_s"), F.lit("Number of cases")))
    out = latest.withColumn("_s", stats).select(
        "experiment",
        "method",
        *cells,
        F.when(cases == F.floor(cases), cases.cast("long")).alias("n_cases"),
    )
    return out.orderBy("experiment", "method")


def roc_curve_summary(reports: DataFrame) -> DataFrame:
    """Trapezoid area under the points of all saves of each experiment and
    method: each saved row gives one ``(fpr, tpr)`` point from the mean of
    its printed arrays, clipped to [0, 1] and sorted by fpr, then tpr."""
    pts = distinct_reports(reports).select(
        "experiment",
        "method",
        array_cell_mean(F.col("roc_fpr")).alias("fpr"),
        array_cell_mean(F.col("roc_tpr")).alias("tpr"),
    )
    pts = pts.where(F.col("fpr").isNotNull() & F.col("tpr").isNotNull()).select(
        "experiment",
        "method",
        F.least(F.greatest("fpr", F.lit(0.0)), F.lit(1.0)).alias("fpr"),
        F.least(F.greatest("tpr", F.lit(0.0)), F.lit(1.0)).alias("tpr"),
    )
    # Points per curve are the saves of one experiment and method: a short list.
    w = Window.partitionBy("experiment", "method").orderBy("fpr", "tpr")
    seg = pts.select(
        "experiment",
        "method",
        ((F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2).alias("area"),
    )
    agg = seg.groupBy("experiment", "method").agg(F.count(F.lit(1)).alias("n_points"), F.sum("area").alias("_a"))
    return agg.select("experiment", "method", "n_points", F.when(F.col("n_points") >= 2, F.col("_a")).alias("auc"))
