"""Saved evaluation reports: statistics maps and printed ROC arrays.

A report's ``statistics`` map holds ``"<metric> 95%:"`` keys with
``"m (lo, hi)"`` text. Numbers are parsed as full decimals with an optional
sign and exponent; ``nan`` and anything unparsable become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import strip_ws

NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_INTERVAL = rf"^\s*({NUMBER}|\S+)\s*\(\s*([^,\s)]+)\s*,\s*([^,\s)]+)\s*\)\s*$"


def parse_number(txt: Column) -> Column:
    """A decimal number with optional sign and exponent, else null."""
    t = strip_ws(txt)
    return F.when(t.rlike(rf"^{NUMBER}$"), t.try_cast("double"))


def parse_interval(value: Column) -> Column:
    """``"m (lo, hi)"`` as a struct of three nullable doubles."""
    ok = value.rlike(_INTERVAL)

    def part(i: int) -> Column:
        return F.when(ok, parse_number(F.regexp_extract(value, _INTERVAL, i)))

    return F.struct(part(1).alias("mean"), part(2).alias("lo"), part(3).alias("hi"))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Rows equal in experiment, method and saved_at are copies of one save."""
    return reports.dropDuplicates(["experiment", "method", "saved_at"])


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest save per experiment and method."""
    cols = [c for c in reports.columns if c not in ("experiment", "method")]
    picked = reports.groupBy("experiment", "method").agg(F.max_by(F.struct(*cols), F.col("saved_at")).alias("r"))
    return picked.select("experiment", "method", "r.*")


def report_statistics(reports: DataFrame) -> DataFrame:
    """Long statistics ``(experiment, method, saved_at, key, value)`` with
    keys trimmed."""
    return reports.select(
        "experiment", "method", "saved_at", F.explode("statistics").alias("key", "value")
    ).withColumn("key", strip_ws("key"))


def report_metrics(reports: DataFrame) -> DataFrame:
    """Interval statistics as ``(metric, mean, lo, hi)`` rows with the
    always-right and always-wrong case counts of each report."""
    reps = distinct_reports(reports)
    counts = reps.select(
        "experiment",
        "method",
        "saved_at",
        F.coalesce(F.size("always_right"), F.lit(0)).cast("long").alias("n_always_right"),
        F.coalesce(F.size("always_wrong"), F.lit(0)).cast("long").alias("n_always_wrong"),
    )
    stats = report_statistics(reps).where(F.col("key").endswith("95%:") & F.col("value").isNotNull())
    parsed = stats.select(
        "experiment",
        "method",
        "saved_at",
        strip_ws(F.regexp_replace("key", r"\s*95%:$", "")).alias("metric"),
        parse_interval(F.col("value")).alias("v"),
    )
    return parsed.join(counts, ["experiment", "method", "saved_at"]).select(
        "experiment", "method", "saved_at", "metric", "v.mean", "v.lo", "v.hi", "n_always_right", "n_always_wrong"
    )


def array_cell_mean(cell: Column) -> Column:
    """Mean of a printed number or bracketed list (split by commas and/or
    spaces); null when empty or when any element is unparsable."""
    body = F.regexp_replace(strip_ws(cell), r"^\[|\]$", "")
    toks = F.filter(F.split(strip_ws(body), r"[,\s]+"), lambda t: t != "")
    nums = F.transform(toks, lambda t: F.when(t.rlike(rf"^{NUMBER}$"), t.try_cast("double")))
    all_ok = F.forall(nums, lambda x: x.isNotNull())
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x)
    return F.when((F.size(nums) > 0) & all_ok, total / F.size(nums))


#: Names of the metrics in saved reports.
REPORT_NAMES = {
    "auc": "AUC", "accuracy": "Accuracy", "precision": "Precision", "sensitivity": "Sensitivity",
    "specificity": "Specificity", "f1": "F1-score", "npv": "NPV", "balanced_accuracy": "BCA",
}


def interval_text(mean: str, lo: str, hi: str) -> Column:
    """``"m (lo, hi)"`` with all digits, so that ``parse_interval`` gives back the
    same numbers; null is ``nan``."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("nan"))
    return F.format_string("%s (%s, %s)", text(mean), text(lo), text(hi))


def report_documents(intervals: DataFrame, sizes: DataFrame, cases: DataFrame) -> DataFrame:
    """One report per experiment and method, with maps as saved reports have them.

    ``intervals``: ``experiment, method, metric, mean, lo, hi``; ``sizes``:
    ``experiment, method, n``; ``cases``: ``experiment, image_id, truth, n_tested,
    always_right, always_wrong``. Cases without an image id are left out."""
    keys = ["experiment", "method"]
    name = F.create_map(*(F.lit(x) for k, v in REPORT_NAMES.items() for x in (k, f"{v} 95%:")))[F.col("metric")]
    texts = intervals.groupBy(*keys).agg(F.collect_list(F.struct(name.alias("k"), interval_text("mean", "lo", "hi").alias("v"))).alias("_texts"))
    number = F.array(F.struct(F.lit("Number of cases").alias("k"), F.col("n").cast("string").alias("v")))
    held = cases.where(F.col("image_id").isNotNull()).groupBy("experiment").agg(
        *(F.map_from_entries(F.collect_list(F.when(F.col(c), F.struct("image_id", F.col("truth").cast("long"))))).alias(c) for c in ("always_right", "always_wrong")),
        F.map_from_entries(F.collect_list(F.struct("image_id", F.col("n_tested").cast("long")))).alias("times_in_test"),
    )
    empty = F.create_map().cast("map<string,bigint>")
    return texts.join(sizes, keys).join(held, "experiment", "left").select(
        *keys, F.map_from_entries(F.concat("_texts", number)).alias("statistics"),
        *(F.coalesce(c, empty).alias(c) for c in ("always_right", "always_wrong", "times_in_test")),
    )


def read_report_documents(spark, paths: str | list[str]) -> DataFrame:
    """Saved evaluation reports (JSON lines) read with the report schema."""
    from cohortlens.sources.tables import SCHEMAS

    return spark.read.schema(SCHEMAS["perf_reports"]).json(paths)
