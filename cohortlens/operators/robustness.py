"""Which radiomics features hold up when the mask or the scanner changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def image_values(radiomics: DataFrame, by: list[str]) -> DataFrame:
    """``by, value``: the mean of the finite values of all imaging features;
    ``by`` names the image, the feature and what else sets values apart."""
    rows = radiomics.where((F.col("family") != "clinical") & F.col("value").isNotNull() & ~F.isnan("value"))
    low, high = F.min("value"), F.max("value")
    # The mean of equal values can be off in the last digit, which would break ties.
    return rows.groupBy(*by).agg(F.when(low == high, low).otherwise(F.avg("value")).alias("value"))


def version_agreement(radiomics: DataFrame) -> DataFrame:
    """``modality, family, feature, version_a, version_b, n, mean_diff, icc``:
    per feature and two mask versions, over the ``n`` images with a value in
    both, the mean of b minus a and the intraclass correlation ICC(2,1) (two-way
    random effects, absolute agreement, single measure). It is null for one
    image, or when nothing varies."""
    keys = ["modality", "family", "feature"]
    # Partitioned by less than the first grouping needs, so the second one needs no shuffle.
    values = image_values(radiomics.select(*keys, "image_id", "version", "value").repartition("image_id", *keys), [*keys, "image_id", "version"])
    versions = values.groupBy(*keys, "image_id").agg(F.sort_array(F.collect_list(F.struct("version", "value"))).alias("s")).where(F.size("s") > 1)
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(
        F.slice("s", i + 2, F.size("s")),
        lambda b: F.struct(a["version"].alias("version_a"), b["version"].alias("version_b"), a["value"].alias("a"), b["value"].alias("b")),
    )))
    both = versions.select(*keys, F.inline(pairs))
    a, b = F.col("a"), F.col("b")
    sums = both.groupBy(*keys, "version_a", "version_b").agg(
        F.count("*").alias("n"), F.avg(b - a).alias("mean_diff"),
        (2 * F.var_samp((a + b) / 2)).alias("r"), (F.var_samp(b - a) / 2).alias("e"), F.max(F.greatest(F.abs(a), F.abs(b))).alias("largest"),
    )
    r, e, n = F.col("r"), F.col("e"), F.col("n")
    spread = r + e + 2 * (n * F.col("mean_diff") ** 2 / 2 - e) / n
    # A spread below what rounding alone makes counts as none.
    varies = spread > 1e-28 * F.col("largest") ** 2
    return sums.select(*keys, "version_a", "version_b", "n", "mean_diff", F.when((n >= 2) & varies, (r - e) / spread).alias("icc"))


def vendor_of_images(numbered: DataFrame, metadata: DataFrame) -> DataFrame:
    """``modality, image_id, vendor`` of the images whose scan names exactly one
    vendor. ``numbered``: scans with their image ids; ``metadata``: scans with
    ``vendor``, which may be ``Unknown``."""
    named = metadata.where("vendor <> 'Unknown'").select("subject", "session", "scan", "modality", "vendor")
    found = numbered.join(named, ["subject", "session", "scan", "modality"]).groupBy("modality", "image_id")
    return found.agg(F.min("vendor").alias("vendor"), F.max("vendor").alias("_other")).where("vendor = _other").drop("_other")
