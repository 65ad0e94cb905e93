"""Model-evaluation jobs over saved fold results and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.operators import bootstrap as bs
from cohortlens.operators import clinical as clin
from cohortlens.operators import evaluate as ev
from cohortlens.operators import leaderboard as lb
from cohortlens.session import scratch_path
from cohortlens.sources import predictions as pr
from cohortlens.sources.reports import distinct_reports, report_documents
from cohortlens.sources.reports import report_metrics as parse_report_metrics
from cohortlens.sources.sinks import write_json_documents, write_single_csv, write_table
from cohortlens.sources.tables import read_table


def _folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_results")


def flatten_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = pr.flatten_predictions(_folds(spark, data_dir))
    return flat.select("experiment", "task", "fold", "pos", "image_id", "subject_id", "truth", "score", "prediction")


def scored_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.scored_binary(_folds(spark, data_dir))


def pool_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pool_scores(scored_binary(spark, data_dir), ["experiment"])


def evaluate_subject_level(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight metrics per experiment and pooling method on subject scores.
    With ``out_dir`` one report document per experiment is written."""
    res = ev.evaluate_subject_level(scored_binary(spark, data_dir))
    if out_dir:
        doc = res.groupBy("experiment").agg(
            F.map_from_entries(
                F.collect_list(F.struct("method", F.struct(*[c for c in res.columns if c not in ("experiment", "method")])))
            ).alias("methods")
        )
        write_json_documents(doc, f"{out_dir}/reports", ["experiment"])
    return res


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.fold_auc(scored_binary(spark, data_dir))


def apply_threshold(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    return ev.apply_threshold(pr.flatten_predictions(_folds(spark, data_dir), "binary"), t)


def apply_dual_thresholds(spark: SparkSession, data_dir: str, lo: float = 0.3, hi: float = 0.7) -> DataFrame:
    return ev.apply_dual_thresholds(scored_binary(spark, data_dir), lo, hi)


def case_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.case_consistency(pr.flatten_predictions(_folds(spark, data_dir), "binary"))


def bootstrap_metrics(spark: SparkSession, data_dir: str, n_rep: int = 1000, seed: int = 42) -> DataFrame:
    """Subject-level bootstrap intervals per experiment and pooling method."""
    pooled = ev.pool_scores(scored_binary(spark, data_dir), ["experiment"])
    return bs.bootstrap_metrics(pooled, ["experiment", "method"], n_rep, seed)


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_rep: int = 1000, seed: int = 42) -> DataFrame:
    """Write a report document per experiment and pooling method, as leaderboards
    read them: bootstrap intervals as texts, and the cases that were always right or
    always wrong. Documents go below ``out_dir``, by default a fresh folder on the
    shared storage; the result is what they hold."""
    pooled = ev.pool_scores(scored_binary(spark, data_dir), ["experiment"])
    cases = pr.flatten_predictions(_folds(spark, data_dir), "binary").where(F.col("truth").isNotNull())
    truths = cases.groupBy("experiment", "image_id").agg(F.max(F.struct("fold", "pos", "truth"))["truth"].alias("truth"))
    docs = report_documents(
        bs.bootstrap_metrics(pooled, ["experiment", "method"], n_rep, seed),
        pooled.groupBy("experiment", "method").agg(F.count(F.lit(1)).alias("n")),
        ev.case_consistency(cases).join(truths, ["experiment", "image_id"]),
    )
    return write_json_documents(docs, out_dir or scratch_path(spark, "reports"), ["experiment", "method"]).select(*docs.columns)


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an experiment works equally well for all patients: subject-level
    metrics by age band, sex, location, diagnosis, metastasis and tumour size."""
    pooled = ev.pool_scores(scored_binary(spark, data_dir), ["experiment"], methods=["average"])
    records = clin.subject_attributes(read_table(spark, data_dir, "clinical_raw"), read_table(spark, data_dir, "id_lookup"))
    return ev.subgroup_metrics(pooled.join(records, "subject_id", "left"), [c for c in records.columns if c != "subject_id"])


def holdout_interval(spark: SparkSession, data_dir: str, n_rep: int = 1000, seed: int = 42) -> DataFrame:
    """Image-level interval on fold 0 of each binary experiment."""
    units = scored_binary(spark, data_dir).where(F.col("fold") == 0)
    return bs.holdout_interval(units, ["experiment"], n_rep, seed)


def poisson_bootstrap_auc(spark: SparkSession, data_dir: str, n_rep: int = 1000, seed: int = 42) -> DataFrame:
    pooled = ev.pool_scores(scored_binary(spark, data_dir), ["experiment"], methods=["average"])
    return bs.poisson_bootstrap_auc(pooled, ["experiment"], n_rep, seed)


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which experiments really differ: the AUC difference of every two on the
    subjects they share."""
    return ev.compare_auc(ev.pool_scores(scored_binary(spark, data_dir), ["experiment"], methods=["average"]))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold image metrics, their mean and an interval corrected for the
    overlap of training sets (corrected resampled t)."""
    preds = scored_binary(spark, data_dir)
    per_fold = bs.to_long(ev.binary_metrics(preds, ["experiment", "fold"]), ["experiment", "fold"], ev.METRICS)
    stats = per_fold.where(F.col("value").isNotNull()).groupBy("experiment", "metric").agg(
        F.count("value").alias("k"), F.avg("value").alias("mean"), F.var_samp("value").alias("s2")
    )
    first = preds.groupBy("experiment").agg(F.min("fold").alias("_first"))
    tagged = preds.join(first, "experiment")
    sizes = tagged.groupBy("experiment").agg(
        F.count_if(F.col("fold") == F.col("_first")).alias("n_test"),
        F.count_distinct(F.when(F.col("fold") != F.col("_first"), F.col("image_id"))).alias("n_train"),
    )
    j = stats.join(sizes, "experiment", "left")
    # One fold has no quantile; a Python function runs on every row, so it gets null.
    tcrit = dist.nan_as_null(dist.t_critical(F.lit(0.975), F.when(F.col("k") >= 2, F.col("k") - 1).cast("double")))
    half = tcrit * F.sqrt((1.0 / F.col("k") + F.col("n_test") / F.nullif("n_train", F.lit(0))) * F.col("s2"))
    ok = (F.col("k") >= 2) & (F.col("n_train") > 0)
    return j.select(
        "experiment",
        "metric",
        "k",
        "mean",
        F.when(ok, F.col("mean") - half).alias("lo"),
        F.when(ok, F.col("mean") + half).alias("hi"),
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = pr.flatten_predictions(_folds(spark, data_dir), "multiclass", class_scores=True)
    return ev.multiclass_metrics(flat)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = pr.flatten_predictions(_folds(spark, data_dir), "regression")
    return ev.regression_metrics(flat.where(F.col("truth").isNotNull() & F.col("score").isNotNull()))


def leave_one_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each binary experiment over the cases of all its folds at
    once, by the saved predictions. For runs whose folds hold a case or two."""
    cases = pr.flatten_predictions(_folds(spark, data_dir), "binary").where(F.col("truth").isNotNull() & F.col("prediction").isNotNull())
    return ev.pooled_case_metrics(cases)


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether predicted and true values correlate, per fold of the regression
    experiments: Pearson and Spearman coefficients with p-values."""
    flat = pr.flatten_predictions(_folds(spark, data_dir), "regression")
    return ev.correlation_tests(flat.where(F.col("truth").isNotNull() & F.col("score").isNotNull() & ~F.isnan("truth") & ~F.isnan("score")))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_metrics(read_table(spark, data_dir, "perf_reports"))


def collect_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted leaderboard; with ``out_dir`` written as one CSV file."""
    board = lb.leaderboard(read_table(spark, data_dir, "perf_reports"))
    if out_dir:
        write_single_csv(board, f"{out_dir}/leaderboard", ["experiment", "method"])
    return board


def roc_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "perf_reports")
    curves = lb.roc_curve_summary(reports)
    keys = distinct_reports(reports).select("experiment", "method").distinct()
    return keys.join(curves, ["experiment", "method"], "left").select(
        "experiment", "method", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "auc"
    )


def dedupe_fold_results(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Latest save per experiment and fold. With ``table_dir`` the saves are
    merged into that predictions table (see the streaming module)."""
    from cohortlens.streaming.merge import merge_fold_results

    folds = _folds(spark, data_dir)
    if table_dir:
        state = merge_fold_results(spark, folds, table_dir)
    else:
        state = pr.latest_saves(folds)
    return state.select("experiment", "task", "fold", F.size("pids").cast("int").alias("n_pids"), "saved_at")


def write_predictions(preds: DataFrame, out_dir: str) -> DataFrame:
    """Persist predictions per experiment and fold, plus fold-nested
    documents (arrays in position order) per experiment."""
    written = write_table(preds, f"{out_dir}/predictions", ["experiment"])
    nested = preds.groupBy("experiment", "fold").agg(
        F.sort_array(F.collect_list(F.struct("image_id", "label", "score", "prediction"))).alias("rows")
    )
    docs = nested.select(
        "experiment",
        "fold",
        F.col("rows.image_id").alias("pids"),
        F.col("rows.label").cast("array<double>").alias("y_truths"),
        F.col("rows.score").alias("y_scores"),
        F.col("rows.prediction").cast("array<bigint>").alias("y_predictions"),
    )
    write_json_documents(docs, f"{out_dir}/fold_documents", ["experiment"])
    return written
