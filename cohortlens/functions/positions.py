"""Order-dependent numbering and prefix sums that scale past one task.

A plain ``Window.partitionBy(group).orderBy(x)`` sends a whole group to one
task. When one group holds a large share of the rows (a hot subject, one big
experiment) that task becomes the bottleneck. The helpers here split each
group into ordered buckets, compute per-bucket totals on the small bucket
table, and add those offsets back, so the heavy window runs per
``(group, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], bucket: str, order: list[str | Column], name: str = "pos") -> DataFrame:
    """Add a 1-based row number within ``keys`` in the order
    ``(bucket, *order)``; ``bucket`` must be the leading sort column."""
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = df.withColumn("_rn", F.row_number().over(w_in))
    return (
        inner.join(offsets, [*keys, bucket])
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_off", "_rn")
    )


def value_buckets(df: DataFrame, keys: list[str], value: str, n_buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Attach ``_bucket``: the number of approximate quantile boundaries of
    the group below the value. It is monotone in the value, so equal values
    share a bucket and buckets are ordered like values."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    if not keys:
        return value_buckets(df.withColumn("_all", F.lit(0)), ["_all"], value, n_buckets, accuracy).drop("_all")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    joined = df.join(bounds, keys)
    return joined.withColumn(
        "_bucket", F.size(F.filter(F.array_distinct("_bounds"), lambda b: b < F.col(value)))
    ).drop("_bounds")


def cumulative_before(
    df: DataFrame,
    keys: list[str],
    value: str,
    weights: list[str],
    n_buckets: int = 64,
) -> DataFrame:
    """For rows holding one distinct ``value`` per group, add
    ``<w>_below``: the sum of ``w`` over rows of the same group with a
    strictly smaller value. This is the core of exact rank statistics (AUC,
    rank sums, Spearman) without a whole-group window."""
    b = value_buckets(df, keys, value, n_buckets)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_t_{w}").over(w_off), F.lit(0)).alias(f"_o_{w}") for w in weights]
    )
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(w).over(w_in), F.lit(0)).alias(f"_i_{w}") for w in weights])
    out = inner.join(offsets, [*keys, "_bucket"])
    for w in weights:
        out = out.withColumn(f"{w}_below", F.col(f"_o_{w}") + F.col(f"_i_{w}"))
    return out.drop("_bucket", *[f"_o_{w}" for w in weights], *[f"_i_{w}" for w in weights])
