"""Removing a scanner vendor's influence from features measured on its images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps towards each vendor's shift and scale; they settle after a few.
STEPS = 200
#: A relative variance of the scales below this is rounding, not spread.
NO_SPREAD = 1e-20


def _settled(c) -> Column:
    """Posterior shift and scale (``g``, ``d``) of a vendor in one feature, each
    computed from the other until both settle."""
    n, start = c("n").cast("double"), F.struct(c("shift").alias("g"), c("scale").alias("d"))

    def step(now: Column, _: Column) -> Column:
        g = (c("shift_var") * n * c("shift") + now["d"] * c("shift_mean")) / (c("shift_var") * n + now["d"])
        # Squares around the new shift, from those around the vendor's own mean
        squares = lambda shift: (n - 1) * c("scale") + n * (c("shift") - shift) ** 2
        return F.struct(g.alias("g"), ((squares(g) / 2 + c("prior_b")) / (n / 2 + c("prior_a") - 1)).alias("d"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def harmonize_vendors(values: DataFrame) -> DataFrame:
    """``values`` with ``harmonized``: parametric empirical-Bayes ComBat (Johnson,
    Li and Rabinovic, 2007) with vendors as batches and no covariates, for each
    modality by itself.

    ``values``: ``modality, image_id, family, feature, vendor, value``, one row per
    image and feature. A vendor takes part in a feature if it has two different
    values of it; a feature is adjusted if two vendors take part. A vendor's priors
    come from all features it is adjusted in, and are undefined for a single one or
    if the scales don't differ. Values that can't be adjusted stay as they are.

    Fitting needs three moments per vendor and feature, so the images are
    aggregated once and joined to the result once."""
    c = F.col
    feature = ["modality", "family", "feature"]
    moments = values.groupBy(*feature, "vendor").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    moments = moments.where("_lo < _hi").drop("_lo", "_hi")
    pooled = moments.groupBy(*feature).agg(
        F.count("*").alias("_vendors"),
        (F.sum(c("n") * c("mean")) / F.sum("n")).alias("centre"),
        F.sqrt(F.sum((c("n") - 1) * c("var")) / F.sum("n")).alias("unit"),
    )
    # Infinite values leave a feature without a unit (NaN sorts above all numbers).
    pooled = pooled.where((c("_vendors") >= 2) & (c("unit") > 0) & (c("unit") < float("inf"))).drop("_vendors")
    fitted = moments.join(pooled, feature).select(
        *feature, "vendor", "n", "centre", "unit", ((c("mean") - c("centre")) / c("unit")).alias("shift"), (c("var") / c("unit") ** 2).alias("scale")
    )
    priors = fitted.groupBy("modality", "vendor").agg(
        F.avg("shift").alias("shift_mean"), F.var_samp("shift").alias("shift_var"), F.avg("scale").alias("_m"), F.var_samp("scale").alias("_v")
    ).where(c("_v") > NO_SPREAD * c("_m") ** 2)
    priors = priors.select(
        "modality", "vendor", "shift_mean", "shift_var", (2 + c("_m") ** 2 / c("_v")).alias("prior_a"), (c("_m") + c("_m") ** 3 / c("_v")).alias("prior_b")
    )
    changes = fitted.join(priors, ["modality", "vendor"]).select(*feature, "vendor", "centre", "unit", _settled(c).alias("_s"))
    standard = (c("value") - c("centre")) / c("unit")
    adjusted = (standard - c("_s.g")) / F.sqrt("_s.d") * c("unit") + c("centre")
    return values.join(changes, [*feature, "vendor"], "left").select(
        "modality", "image_id", "family", "feature", "vendor", "value", F.coalesce(adjusted, "value").alias("harmonized")
    )
