"""Cohort and feature summaries: level counts by band or group, scanner
statistics, distribution numbers and feature profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import round_half_up
from cohortlens.functions.quantiles import exact_quantiles
from cohortlens.session import spread


def stack_columns(df: DataFrame, keep: list[str], columns: list[str], name: str = "variable", value: str = "level") -> DataFrame:
    """Unpivot string columns into ``(keep..., variable, level)``."""
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])).alias("_kv"),
    ).select(*keep, f"_kv.{name}", f"_kv.{value}")


def level_table(long: DataFrame, group: str, all_label: str = "All") -> DataFrame:
    """``(variable, level, <group>, n, pct)`` for every observed level and
    every group present plus ``all_label``; absent combinations give 0.

    One ``groupingSets``-style pass (group rows plus the overall rows) feeds
    a grid of observed levels by groups present."""
    by_group = long.groupBy("variable", "level", group).agg(F.count(F.lit(1)).alias("n"))
    overall = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n")).withColumn(group, F.lit(all_label))
    counts = by_group.unionByName(overall)
    groups = counts.select("variable", group).distinct()
    levels = counts.select("variable", "level").distinct()
    grid = levels.join(groups, "variable")
    full = grid.join(counts, ["variable", "level", group], "left").fillna(0, ["n"])
    totals = full.groupBy("variable", group).agg(F.sum("n").alias("_tot"))
    j = full.join(totals, ["variable", group])
    return j.select(
        "variable",
        "level",
        group,
        F.col("n").cast("long").alias("n"),
        F.when(F.col("_tot") > 0, round_half_up(100.0 * F.col("n") / F.col("_tot"), 1)).otherwise(F.lit(0.0)).alias("pct"),
    )


def acquisition_summary(merged: DataFrame) -> DataFrame:
    """Per modality: field strength and vendor counts with percentages, mean
    and sample variance of timing settings, image and subject counts."""
    mod_rows = merged.groupBy("modality").agg(F.count(F.lit(1)).alias("_rows"))
    cat = stack_columns(
        merged.withColumn("tesla", F.coalesce(F.col("tesla").cast("string"), F.lit("unknown"))),
        ["modality"],
        ["tesla", "vendor"],
        name="stat",
        value="level",
    )
    cats = cat.groupBy("modality", "stat", "level").agg(F.count(F.lit(1)).alias("n")).join(mod_rows, "modality")
    cats = cats.select(
        "modality",
        "stat",
        "level",
        "n",
        round_half_up(100.0 * F.col("n") / F.col("_rows"), 1).alias("pct"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("variance"),
    )
    settings = ["slice_thickness", "repetition_time_ms", "echo_time_ms"]
    longv = merged.select(
        "modality",
        F.explode(F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).alias("v")) for c in settings])).alias("kv"),
    ).select("modality", "kv.stat", "kv.v")
    nums = longv.groupBy("modality", "stat").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("variance")
    ).select(
        "modality", "stat", F.lit("").alias("level"), "n", F.lit(None).cast("double").alias("pct"), "mean", "variance"
    )
    counts = merged.groupBy("modality").agg(
        F.count_distinct("subject", "session", "scan").alias("images"), F.count_distinct("subject").alias("subjects")
    )
    cnt = counts.select(
        "modality",
        F.explode(F.array(F.struct(F.lit("images").alias("stat"), F.col("images").alias("n")), F.struct(F.lit("subjects").alias("stat"), F.col("subjects").alias("n")))).alias("kv"),
    ).select(
        "modality",
        "kv.stat",
        F.lit("").alias("level"),
        F.col("kv.n").cast("long").alias("n"),
        F.lit(None).cast("double").alias("pct"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("variance"),
    )
    return cats.unionByName(nums).unionByName(cnt)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def feature_profile(radiomics: DataFrame) -> DataFrame:
    """Per modality, version, family and feature: row, image, null and NaN
    counts and moments of the finite values."""
    v = F.col("value")
    fv = F.when(finite(v), v)
    keys = ["modality", "version", "family", "feature"]
    # Hardly any image repeats within a feature. So rows are spread by image before
    # images are counted, and no reading task holds all that its files name.
    return spread(radiomics, *keys, "image_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("image_id").alias("n_images"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("n_nan"),
        F.avg(fv).alias("mean"),
        F.stddev_samp(fv).alias("sd"),
        F.min(fv).alias("min_value"),
        F.max(fv).alias("max_value"),
    )


def box_stats(values: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot numbers: n, mean, quartiles by linear interpolation, Tukey
    whiskers at 1.5 IQR and the outlier count."""
    q = exact_quantiles(values, keys, [0.25, 0.5, 0.75]).select(
        *keys, "n", *(F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3")))
    )
    fences = q.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    j = values.join(fences, keys)
    w = j.groupBy(*keys).agg(
        F.avg("value").alias("mean"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("n_outliers"),
    )
    out = q.join(w, keys)
    return out.select(
        *keys, "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def approx_quartiles(values: DataFrame, keys: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and mean with quartiles from a mergeable quantile sketch
    (rank error about 1/accuracy of n), for groups too large for exact
    percentiles."""
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(*keys, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def dataset_overview(model: DataFrame, id_col: str = "subject_id", label: str = "label") -> DataFrame:
    """Rows, subjects, images per subject (min, lower median, max), class
    counts and positive rate of a labelled table, from one per-subject
    aggregation followed by one global aggregation."""
    lab = F.col(label)
    per = model.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(lab == 0).alias("l0"),
        F.count_if(lab == 1).alias("l1"),
        F.count_if(lab.isNull()).alias("lu"),
    )
    agg = per.agg(
        F.sum("k").cast("long").alias("n_rows"),
        F.count(id_col).alias("n_subjects"),
        F.min("k").cast("long").alias("min_per_subject"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY k)").cast("long").alias("median_per_subject"),
        F.max("k").cast("long").alias("max_per_subject"),
        F.sum("l0").cast("long").alias("n_label0"),
        F.sum("l1").cast("long").alias("n_label1"),
        F.sum("lu").cast("long").alias("n_unlabelled"),
    )
    known = F.col("n_label0") + F.col("n_label1")
    return agg.select("*", F.when(known > 0, F.col("n_label1") / known).alias("positive_rate"))
