"""Statistics jobs: cohort summaries, hypothesis tests and feature screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import subject_of
from cohortlens.operators import clinical as clin
from cohortlens.operators import harmonize as hz
from cohortlens.operators import robustness as rb
from cohortlens.operators import stats as st
from cohortlens.operators import summary as sm
from cohortlens.plans.cohort import build_model_table, cohort, merge_scan_metadata, number_scans
from cohortlens.session import cut_lineage, scratch_path
from cohortlens.sources.sinks import write_table
from cohortlens.sources.tables import read_table

CATEGORY_VARIABLES = list(clin.COHORT_CATEGORIES)


def radiomics_values(spark: SparkSession, data_dir: str, modality: str | None = "T1W", version: str | None = "v1") -> DataFrame:
    """Distinct finite radiomics values labelled with the response group of
    the image's subject: ``(modality, version, family, feature, image_id,
    grp, value)``. The per-subject labels are broadcast after a size check,
    so the hot subject's many rows stay where they are read."""
    rad = read_table(spark, data_dir, "radiomics")
    if modality is not None:
        rad = rad.where(F.col("modality") == modality)
    if version is not None:
        rad = rad.where(F.col("version") == version)
    rad = rad.where(F.col("value").isNotNull() & ~F.isnan("value")).distinct()
    labels = clin.subject_labels(cohort(spark, data_dir)).select(F.col("subject").alias("subject_id"), F.col("label").alias("grp"))
    return rad.withColumn("subject_id", subject_of("image_id")).join(labels, "subject_id")


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    r = st.t_test(radiomics_values(spark, data_dir), ["feature"])
    return r.select("feature", "n0", "n1", "t_pooled", "p_pooled", "t_welch", "df_welch", "p_welch")


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.mann_whitney(radiomics_values(spark, data_dir), ["feature"]).select("feature", "n0", "n1", "u", "p_value")


def normality_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    r = st.normality_k2(radiomics_values(spark, data_dir), ["feature", "grp"])
    return r.select("feature", F.col("grp").cast("int"), "n", "k2", "p_value")


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    r = st.shapiro_wilk(radiomics_values(spark, data_dir).select("feature", "grp", "value"), ["feature", "grp"])
    return r.select("feature", F.col("grp").cast("int"), "n", "w", "p_value")


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.levene_median(radiomics_values(spark, data_dir), ["feature"]).select("feature", "n", "w", "p_value")


def radiomics_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t and mean difference (poor minus good) per modality, version
    and feature, over all modalities and versions in one job."""
    vals = radiomics_values(spark, data_dir, None, None)
    m = st.two_sample_moments(vals, ["modality", "version", "feature"])
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    den = F.sqrt(F.col("var0") / n0 + F.col("var1") / n1)
    diff = F.col("mean1") - F.col("mean0")
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2) & (den > 0)
    return m.select(
        "modality", "version", "feature", "n0", "n1", "mean0", "mean1", diff.alias("diff"), F.when(ok, diff / den).alias("welch_t")
    )


def radiomics_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.feature_profile(read_table(spark, data_dir, "radiomics"))


def _finite_radiomics(spark: SparkSession, data_dir: str) -> DataFrame:
    rad = read_table(spark, data_dir, "radiomics")
    return rad.where(F.col("value").isNotNull() & ~F.isnan("value"))


def metric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.box_stats(_finite_radiomics(spark, data_dir), ["modality", "version", "feature"])


def metric_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.approx_quartiles(_finite_radiomics(spark, data_dir), ["modality", "version", "feature"])


def _cohort_long(spark: SparkSession, data_dir: str) -> DataFrame:
    co = cohort(spark, data_dir).withColumn("response", F.coalesce("response", F.lit("unknown")))
    return co


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort category against response (good 0, poor 1)."""
    co = cohort(spark, data_dir).where(F.col("response").isNotNull())
    co = co.withColumn("grp", clin.response_label("response"))
    long = sm.stack_columns(co, ["grp"], CATEGORY_VARIABLES)
    counts = long.groupBy("variable", "level", "grp").agg(F.count(F.lit(1)).alias("n"))
    return st.chi_square(counts, ["variable"], "level", "grp").select("variable", F.col("n").cast("long"), "df", "chi2", "p_value")


def summary_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    co = _cohort_long(spark, data_dir).withColumn("band", F.coalesce(clin.age_band("age"), F.lit("unknown")))
    long = sm.stack_columns(co, ["band"], [*CATEGORY_VARIABLES, "response"])
    return sm.level_table(long, "band")


def age_band_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable of the age summary, a chi-square test of whether its levels
    are spread differently over the age bands."""
    co = _cohort_long(spark, data_dir).withColumn("band", clin.age_band("age")).where(F.col("age").isNotNull())
    long = sm.stack_columns(co, ["band"], [*CATEGORY_VARIABLES, "response"])
    counts = long.groupBy("variable", "level", "band").agg(F.count(F.lit(1)).alias("n"))
    return st.chi_square(counts, ["variable"], "level", "band").select("variable", F.col("n").cast("long"), "df", "chi2", "p_value")


def summary_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts and percents by response group (good, poor, All), age
    mean and sd per group, a chi-square p per category and a pooled t-test p
    for age."""
    co = cohort(spark, data_dir).where(F.col("response").isNotNull())
    long = sm.stack_columns(co, ["response"], CATEGORY_VARIABLES)
    levels = sm.level_table(long, "response").withColumn("mean", F.lit(None).cast("double")).withColumn(
        "sd", F.lit(None).cast("double")
    )
    counts = long.groupBy("variable", "level", F.col("response").alias("grp")).agg(F.count(F.lit(1)).alias("n"))
    chi = st.chi_square(counts, ["variable"], "level", "grp").select("variable", F.col("p_value"), F.lit("chi_square").alias("test"))
    ages = co.where(F.col("age").isNotNull()).select(
        F.lit("age").alias("variable"), clin.response_label("response").alias("grp"), F.col("age").cast("double").alias("value")
    )
    age_grp = ages.groupBy("variable", F.when(F.col("grp") == 0, "good").otherwise("poor").alias("response")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    age_all = ages.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    ).withColumn("response", F.lit("All"))
    age_rows = age_grp.unionByName(age_all).select(
        "variable", F.lit("mean ± sd").alias("level"), "response", "n", F.lit(None).cast("double").alias("pct"), "mean", "sd"
    )
    tt = st.t_test(ages, ["variable"]).select(
        "variable", F.coalesce("p_pooled", F.lit(None).cast("double")).alias("p_value"), F.lit("t_test").alias("test")
    )
    tests = chi.unionByName(tt)
    return levels.unionByName(age_rows).join(tests, "variable", "left")


def screen_clinical_features(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every cohort variable against response, ranked by p-value.

    Numeric variables with more than two distinct values get a pooled t-test
    when both groups pass the D'Agostino-Pearson normality test (p > 0.05),
    otherwise a rank-sum test; the effect is mean(poor) - mean(good).
    Categories get a chi-square test when they have at least two levels;
    the effect is the chi-square statistic. Missing values ('unknown') are
    dropped per variable."""
    co = cohort(spark, data_dir).where(F.col("response").isNotNull()).withColumn("grp", clin.response_label("response"))
    num = co.where(F.col("age").isNotNull()).select(
        F.lit("age").alias("variable"), "grp", F.col("age").cast("double").alias("value")
    )
    norm = st.normality_k2(num, ["variable", "grp"]).groupBy("variable").agg(
        F.min(F.coalesce("p_value", F.lit(0.0))).alias("_pmin"), F.count(F.lit(1)).alias("_g")
    )
    distinct_n = num.groupBy("variable").agg(F.count_distinct("value").alias("_k"))
    tt = st.t_test(num, ["variable"])
    mw = st.mann_whitney(num, ["variable"])
    numeric = (
        tt.join(mw.select("variable", F.col("u"), F.col("p_value").alias("p_mw")), "variable")
        .join(norm, "variable", "left")
        .join(distinct_n, "variable")
        .where(F.col("_k") > 2)
    )
    use_t = (F.col("_g") == 2) & (F.col("_pmin") > 0.05)
    numeric = numeric.select(
        "variable",
        F.lit("numeric").alias("kind"),
        F.when(use_t, F.lit("t_test")).otherwise(F.lit("mann_whitney")).alias("test"),
        (F.col("n0") + F.col("n1")).alias("n"),
        F.when(use_t, F.col("t_pooled")).otherwise(F.col("u")).alias("statistic"),
        F.when(use_t, F.col("p_pooled")).otherwise(F.col("p_mw")).alias("p_value"),
        (F.col("mean1") - F.col("mean0")).alias("effect"),
    )
    long = sm.stack_columns(co, ["grp"], CATEGORY_VARIABLES).where(F.col("level") != "unknown")
    counts = long.groupBy("variable", "level", "grp").agg(F.count(F.lit(1)).alias("n"))
    chi = st.chi_square(counts, ["variable"], "level", "grp")
    cats = chi.where(F.col("df") >= 1).select(
        "variable",
        F.lit("categorical").alias("kind"),
        F.lit("chi_square").alias("test"),
        F.col("n").cast("long").alias("n"),
        F.col("chi2").alias("statistic"),
        "p_value",
        F.col("chi2").alias("effect"),
    )
    both = numeric.unionByName(cats)
    return both.select(
        "*",
        (F.col("p_value") < alpha).alias("significant"),
        F.when(F.col("p_value") > 0, -F.log10("p_value")).alias("neg_log10_p"),
    ).orderBy(F.col("p_value").asc_nulls_last(), "variable")


def acquisition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.acquisition_summary(merge_scan_metadata(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.dataset_overview(build_model_table(spark, data_dir))


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of every radiomics feature between mask versions."""
    return rb.version_agreement(read_table(spark, data_dir, "radiomics"))


def _values_by_vendor(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """One value per image and imaging feature, with the vendor of its scanner."""
    vendors = rb.vendor_of_images(number_scans(spark, data_dir), merge_scan_metadata(spark, data_dir))
    rows = read_table(spark, data_dir, "radiomics").where(F.col("version") == version)
    return rb.image_values(rows, ["modality", "family", "feature", "image_id"]).join(vendors, ["modality", "image_id"])


def scanner_effect_screen(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Every radiomics feature tested for dependence on the scanner's vendor;
    features with a small p need harmonising before hospitals are pooled."""
    values = _values_by_vendor(spark, data_dir, version)
    return st.kruskal_wallis(values, ["modality", "family", "feature"], "vendor").withColumnRenamed("n_groups", "n_vendors")


def harmonize_features(spark: SparkSession, data_dir: str, version: str = "v1", out_dir: str | None = None) -> DataFrame:
    """Radiomics features without the influence of the scanner's vendor, so that
    images of different hospitals can be pooled. The table is written to
    ``out_dir``, or else below the checkpoint folder, by modality."""
    # Read twice, to fit and to adjust, so the joins before it run once.
    values = cut_lineage(_values_by_vendor(spark, data_dir, version))
    harmonized = hz.harmonize_vendors(values)
    path = f"{out_dir}/harmonized" if out_dir else scratch_path(spark, "harmonized")
    return write_table(harmonized, path, ["modality"]).select(*harmonized.columns)


def select_feature_families(spark: SparkSession, data_dir: str, mode: int = 0) -> DataFrame:
    """Radiomics rows of the feature families of one configuration mode."""
    from cohortlens.operators.features import select_feature_families as select

    rad = read_table(spark, data_dir, "radiomics")
    return select(rad, mode).select("image_id", "modality", "version", "family", "feature", "value")
