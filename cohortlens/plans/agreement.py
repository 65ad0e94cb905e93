"""Annotation-agreement jobs: score candidate masks against the reviewed
truth, compare metric sets and audit cases models get always right or
always wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import annotations as an
from cohortlens.operators import clinical as clin
from cohortlens.operators import evaluate as ev
from cohortlens.operators import stats as st
from cohortlens.operators import summary as sm
from cohortlens.operators import voxels as vx
from cohortlens.plans.annotation import saved_headers
from cohortlens.session import cut_lineage, path_exists
from cohortlens.sources import predictions as pr
from cohortlens.sources.tables import read_table

AGREEMENT_METRICS = ["dice", "jaccard", "precision", "recall", "fpr", "fnr", "vs", "hd", "msd", "mdsd", "hd95"]


def saved_masks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Headers and voxels of all masks that annotation saved: final ones and those
    of single prompts, which have tables of their own."""
    return saved_headers(spark, data_dir), read_table(spark, data_dir, "mask_voxels").unionByName(read_table(spark, data_dir, "prompt_voxels"))


def annotation_agreement(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Pick prompt, first-pass and reviewed masks, pair candidates with the
    truth and score each pair with the eleven overlap and distance metrics.
    With ``results_dir``, pairs scored by an earlier run are skipped and the
    new scores appended there; the return value is then all scores."""
    listing = read_table(spark, data_dir, "file_listing")
    hist = an.flatten_edit_history(read_table(spark, data_dir, "edit_logs"), listing)
    done = None
    if results_dir and path_exists(spark, f"{results_dir}/*.parquet"):
        done = spark.read.parquet(results_dir).select("subject", "task")
    pairs = an.annotation_pairs(an.last_prompt_before_final(hist), an.first_pass_final(listing), an.reviewed_final(listing), done)
    headers, voxels = saved_masks(spark, data_dir)
    scores = vx.agreement_metrics(voxels, vx.path_pairs(pairs, headers))
    out = pairs.join(scores.withColumnRenamed("candidate", "task"), ["subject", "session", "task"]).select(
        "subject", "session", "task", "review", "candidate_path", "truth_path", *AGREEMENT_METRICS
    )
    if results_dir:
        out.write.mode("append").parquet(results_dir)
        return spark.read.parquet(results_dir)
    return out


def review_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers changed in the first-pass masks: volume added and removed,
    and how far the surface moved in mm. One row per subject with both masks."""
    listing = read_table(spark, data_dir, "file_listing")
    both = an.first_pass_final(listing).join(an.reviewed_final(listing), "subject").where("v1_path is not null and v2_path is not null")
    named = both.select("subject", F.lit("").alias("session"), F.lit("v1").alias("task"), F.col("v1_path").alias("candidate_path"), F.col("v2_path").alias("truth_path"))
    changes = vx.mask_changes(read_table(spark, data_dir, "mask_voxels"), vx.path_pairs(named, read_table(spark, data_dir, "volume_headers")))
    return both.select("subject", "review").join(changes, "subject").select(
        "subject", "review", *(F.col(c).alias(f"{c}_mm3") for c in ("before", "after", "added", "removed")),
        F.col("msd").alias("moved_mean_mm"), F.col("hd95").alias("moved_p95_mm"), F.col("hd").alias("moved_max_mm"),
    )


def prompt_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast interactive annotation reaches the final mask: the overlap with
    the truth after each saved prompt. A prompt without a readable volume keeps
    its row, with a null."""
    listing = read_table(spark, data_dir, "file_listing")
    hist = an.flatten_edit_history(read_table(spark, data_dir, "edit_logs"), listing)
    pairs = an.annotation_pairs(an.last_prompt_before_final(hist), an.first_pass_final(listing), an.reviewed_final(listing))
    prompts = cut_lineage(an.first_pass_prompts(hist, pairs))
    headers, voxels = saved_masks(spark, data_dir)
    # A file named twice is measured once.
    named = prompts.select("subject", "session", F.col("path").alias("task"), F.col("path").alias("candidate_path"), "truth_path").distinct()
    overlap = vx.mask_overlap(voxels, vx.path_pairs(named, headers)).select("subject", "session", F.col("candidate").alias("path"), "dice")
    return prompts.join(overlap, ["subject", "session", "path"], "left").select("subject", "session", "step", "path", "dice")


def compare_metric_sets(spark: SparkSession, data_dir: str, set_a: str = "v0_vs_v2", set_b: str = "v1_vs_v2") -> DataFrame:
    """Compare two sets of per-pair metrics (by default prompt masks and
    first-pass masks against the truth): ``mean ± sd (n)`` of each,
    difference, percent change, and a test per metric. When both sets pass
    Shapiro-Wilk (p > 0.05) the Brown-Forsythe test picks a pooled (equal
    variances) or Welch t-test; otherwise, including sets under 3 values,
    the rank-sum test. The two sets share subjects but are tested as
    independent samples."""
    scores = annotation_agreement(spark, data_dir).where(F.col("task").isin(set_a, set_b))
    long = scores.select(
        F.when(F.col("task") == set_a, F.lit(0)).otherwise(F.lit(1)).alias("grp"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in AGREEMENT_METRICS])).alias("kv"),
    ).select("grp", "kv.metric", "kv.value")
    values = cut_lineage(long.where(F.col("value").isNotNull() & ~F.isnan("value")))
    tt = st.t_test(values, ["metric"])
    mw = st.mann_whitney(values, ["metric"]).select("metric", F.col("u"), F.col("p_value").alias("p_mw"))
    sw = st.shapiro_wilk(values.select("metric", "grp", "value"), ["metric", "grp"]).groupBy("metric").agg(
        F.min(F.coalesce("p_value", F.lit(0.0))).alias("_sw_min"), F.count(F.lit(1)).alias("_g")
    )
    lv = st.levene_median(values, ["metric"]).select("metric", F.col("p_value").alias("p_levene"))
    j = tt.join(mw, "metric", "left").join(sw, "metric", "left").join(lv, "metric", "left")
    normal = (F.col("_g") == 2) & (F.col("_sw_min") > 0.05)
    equal_var = F.coalesce(F.col("p_levene") > 0.05, F.lit(False))
    test = F.when(normal & equal_var, F.lit("t_test_pooled")).when(normal, F.lit("t_test_welch")).otherwise(F.lit("mann_whitney"))
    stat = F.when(normal & equal_var, F.col("t_pooled")).when(normal, F.col("t_welch")).otherwise(F.col("u"))
    p = F.when(normal & equal_var, F.col("p_pooled")).when(normal, F.col("p_welch")).otherwise(F.col("p_mw"))

    def summary(m: str, v: str, n: str) -> F.Column:
        return F.format_string("%.3f ± %.3f (%d)", F.col(m), F.coalesce(F.sqrt(v), F.lit(0.0)), F.col(n))

    return j.select(
        "metric",
        F.lit(set_a).alias("set_a"),
        F.lit(set_b).alias("set_b"),
        "n0",
        "n1",
        F.col("mean0").alias("mean_a"),
        F.sqrt("var0").alias("sd_a"),
        F.col("mean1").alias("mean_b"),
        F.sqrt("var1").alias("sd_b"),
        summary("mean0", "var0", "n0").alias("summary_a"),
        summary("mean1", "var1", "n1").alias("summary_b"),
        (F.col("mean1") - F.col("mean0")).alias("difference"),
        F.when(F.col("mean0") != 0, 100 * (F.col("mean1") - F.col("mean0")) / F.abs(F.col("mean0"))).alias("pct_change"),
        test.alias("test"),
        stat.alias("statistic"),
        p.alias("p_value"),
        (p < 0.05).alias("significant"),
    ).orderBy(F.col("p_value").asc_nulls_last(), "metric")


def _stars(p: F.Column) -> F.Column:
    return F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("")


def compare_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always-right (group 0) against always-wrong (group 1) cases of every
    binary experiment: age by pooled t-test with means and sds, categories by
    chi-square with counts per group; ``insufficient_data`` below two cases
    per group; significance stars at 0.05, 0.01 and 0.001."""
    cons = ev.case_consistency(pr.flatten_predictions(read_table(spark, data_dir, "fold_results"), "binary"))
    cases = cons.where(F.col("always_right") | F.col("always_wrong")).select(
        "experiment", "image_id", F.when(F.col("always_right"), F.lit(0)).otherwise(F.lit(1)).alias("grp")
    ).withColumn("subject_id", F.regexp_replace("image_id", r"_[^_]*$", ""))
    clinical = clin.model_clinical(read_table(spark, data_dir, "clinical_raw"), read_table(spark, data_dir, "id_lookup"))
    j = cases.join(clinical, "subject_id", "left")
    sizes = j.groupBy("experiment").agg(F.count_if(F.col("grp") == 0).alias("n_right"), F.count_if(F.col("grp") == 1).alias("n_wrong"))
    ages = j.where(F.col("age").isNotNull()).select("experiment", F.lit("age").alias("feature"), "grp", F.col("age").cast("double").alias("value"))
    tt = st.t_test(ages, ["experiment", "feature"]).select(
        "experiment",
        "feature",
        F.lit("t_test").alias("test"),
        F.format_string("%.2f ± %.2f", F.col("mean0"), F.coalesce(F.sqrt("var0"), F.lit(0.0))).alias("right_summary"),
        F.format_string("%.2f ± %.2f", F.col("mean1"), F.coalesce(F.sqrt("var1"), F.lit(0.0))).alias("wrong_summary"),
        F.col("t_pooled").alias("statistic"),
        F.col("p_pooled").alias("p_value"),
    )
    long = sm.stack_columns(j, ["experiment", "grp"], clin.MODEL_CATEGORIES, name="feature", value="level").where(F.col("level").isNotNull())
    counts = long.groupBy("experiment", "feature", "level", "grp").agg(F.count(F.lit(1)).alias("n"))
    chi = st.chi_square(counts, ["experiment", "feature"], "level", "grp")
    cnt = counts.groupBy("experiment", "feature").agg(
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("grp") == 0, F.concat_ws(":", "level", F.col("n").cast("string"))))), ", ").alias("right_summary"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("grp") == 1, F.concat_ws(":", "level", F.col("n").cast("string"))))), ", ").alias("wrong_summary"),
    )
    cats = chi.join(cnt, ["experiment", "feature"]).select(
        "experiment", "feature", F.lit("chi_square").alias("test"), "right_summary", "wrong_summary", F.col("chi2").alias("statistic"), "p_value"
    )
    tests = tt.unionByName(cats).join(sizes, "experiment")
    enough = (F.col("n_right") >= 2) & (F.col("n_wrong") >= 2)
    return tests.select(
        "experiment",
        "feature",
        F.when(enough, F.col("test")).otherwise(F.lit("insufficient_data")).alias("test"),
        "n_right",
        "n_wrong",
        "right_summary",
        "wrong_summary",
        F.when(enough, F.col("statistic")).alias("statistic"),
        F.when(enough, F.col("p_value")).alias("p_value"),
        F.when(enough, _stars(F.col("p_value"))).otherwise(F.lit("")).alias("stars"),
    )


def error_case_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per binary experiment: how many cases are always right or always
    wrong across folds, and what the clinical comparison of the two groups
    finds (features tested, significant ones, the strongest)."""
    tests = compare_error_groups(spark, data_dir)
    tested = tests.where(F.col("test") != "insufficient_data")
    agg = tests.groupBy("experiment").agg(F.first("n_right").alias("n_always_right"), F.first("n_wrong").alias("n_always_wrong"))
    found = tested.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_features_tested"),
        F.count_if(F.col("p_value") < 0.05).alias("n_significant"),
        F.min_by("feature", F.col("p_value")).alias("strongest_feature"),
        F.min("p_value").alias("min_p_value"),
    )
    return agg.join(found, "experiment", "left").fillna(0, ["n_features_tested", "n_significant"])
