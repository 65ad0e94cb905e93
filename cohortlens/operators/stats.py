"""Hypothesis tests over long ``(keys..., grp, value)`` tables.

Each test aggregates per key in Spark (counts, means, variances, moments,
rank sums), so one job tests any number of features; only the final p-value
of each result row goes through a small Arrow UDF. Groups are ``grp`` 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.functions import special
from cohortlens.functions.positions import cumulative_before
from cohortlens.functions.quantiles import exact_quantiles


def _g(c: str, g: int) -> Column:
    return F.when(F.col("grp") == g, F.col(c))


def two_sample_moments(values: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean and sample variance of each group per key."""
    return values.groupBy(*keys).agg(
        F.count(_g("value", 0)).alias("n0"),
        F.count(_g("value", 1)).alias("n1"),
        F.avg(_g("value", 0)).alias("mean0"),
        F.avg(_g("value", 1)).alias("mean1"),
        F.var_samp(_g("value", 0)).alias("var0"),
        F.var_samp(_g("value", 1)).alias("var1"),
    )


def t_test(values: DataFrame, keys: list[str]) -> DataFrame:
    """Two-sided two-sample t-test, pooled and Welch: t = (mean0 - mean1)/se."""
    m = two_sample_moments(values, keys)
    n0, n1, v0, v1 = (F.col(c).cast("double") for c in ("n0", "n1", "var0", "var1"))
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2)
    diff = F.col("mean0") - F.col("mean1")
    sp2 = ((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2)
    se_p = F.sqrt(sp2 * (1 / n0 + 1 / n1))
    se_w = F.sqrt(v0 / n0 + v1 / n1)
    df_w = (v0 / n0 + v1 / n1) ** 2 / ((v0 / n0) ** 2 / (n0 - 1) + (v1 / n1) ** 2 / (n1 - 1))
    r = m.select(
        *keys,
        "n0",
        "n1",
        "mean0",
        "mean1",
        "var0",
        "var1",
        F.when(ok & (se_p > 0), diff / se_p).alias("t_pooled"),
        F.when(ok, n0 + n1 - 2).alias("df_pooled"),
        F.when(ok & (se_w > 0), diff / se_w).alias("t_welch"),
        F.when(ok & (se_w > 0), df_w).alias("df_welch"),
    )
    return r.withColumn("p_pooled", dist.t_pvalue("t_pooled", "df_pooled")).withColumn(
        "p_welch", dist.t_pvalue("t_welch", "df_welch")
    )


def mann_whitney(values: DataFrame, keys: list[str], exact_max: int = 8) -> DataFrame:
    """Two-sided rank-sum test. ``u`` is U of group 0 from average ranks of
    the pooled values. p: normal approximation with tie and continuity
    corrections, or the exact null distribution when both groups have at most
    ``exact_max`` values and there are no ties."""
    per_value = values.groupBy(*keys, "value").agg(
        F.count(_g("value", 0)).alias("c0"), F.count(_g("value", 1)).alias("c1")
    ).withColumn("c", F.col("c0") + F.col("c1"))
    ranked = cumulative_before(per_value, keys, "value", ["c"])
    avg_rank = F.col("c_below") + (F.col("c") + 1) / 2.0
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("c0") * avg_rank).alias("r0"),
        F.sum("c0").alias("n0"),
        F.sum("c1").alias("n1"),
        F.sum(F.col("c") ** 3 - F.col("c")).alias("ties"),
    )
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    u0 = F.col("r0") - n0 * (n0 + 1) / 2
    umax = F.greatest(u0, n0 * n1 - u0)
    sigma = F.sqrt(n0 * n1 / 12 * ((n + 1) - F.col("ties") / F.nullif(n * (n - 1), F.lit(0.0))))
    z = (umax - n0 * n1 / 2 - 0.5) / F.when(sigma > 0, sigma)
    exact = (F.col("n0") <= exact_max) & (F.col("n1") <= exact_max) & (F.col("ties") == 0)
    ok = (F.col("n0") > 0) & (F.col("n1") > 0)
    # A Python function runs on every row, so rows that need no exact
    # distribution pass it nulls.
    out = agg.select(*keys, "n0", "n1", F.when(ok, u0).alias("u"), F.when(ok & exact, umax).alias("_umax"), F.when(ok & ~exact, z).alias("_z"), ok.alias("_ok"))
    p = F.coalesce(
        dist.nan_as_null(dist.mann_whitney_exact(F.col("_umax"), F.col("n0").cast("double"), F.col("n1").cast("double"))),
        dist.nan_as_null(dist.normal_two_sided(F.col("_z"))),
        F.lit(1.0),  # All values are equal.
    )
    return out.withColumn("p_value", F.when(F.col("_ok"), p)).drop("_umax", "_z", "_ok")


def kruskal_wallis(values: DataFrame, keys: list[str], group: str) -> DataFrame:
    """``keys, n, n_groups, h, p_value``: the Kruskal-Wallis test over any number
    of groups, with average ranks and tie correction; p from the chi-square
    distribution. ``h`` and p are null for a single group or equal values."""
    c = F.col
    # Most values are distinct, so rows are spread by value before they are counted.
    cells = values.repartition(*keys, "value").groupBy(*keys, "value", group).agg(F.count(F.lit(1)).alias("c"))
    # A value holds one entry per group at most, so the list stays short.
    per_value = cells.groupBy(*keys, "value").agg(F.sum("c").alias("t"), F.collect_list(F.struct(group, "c")).alias("_groups"))
    ranked = cumulative_before(per_value, keys, "value", ["t"])
    t = c("t").cast("double")
    each = ranked.select(*keys, (c("t_below") + (t + 1) / 2).alias("rank"), (t * t * t - t).alias("ties"), F.posexplode("_groups").alias("_at", "_g"))
    sums = each.groupBy(*keys, c(f"_g.{group}").alias("_group")).agg(
        F.sum("_g.c").alias("n"), F.sum(c("_g.c") * c("rank")).alias("r"), F.sum(F.when(c("_at") == 0, c("ties")).otherwise(0.0)).alias("ties")
    )
    total = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_groups"), F.sum(c("r") * c("r") / c("n")).alias("_s"), F.sum("ties").alias("ties"))
    n = c("n").cast("double")
    most = n * n * n - n
    h = (12 * c("_s") / (n * (n + 1)) - 3 * (n + 1)) / (1 - c("ties") / most)
    out = total.select(*keys, "n", "n_groups", F.when((c("n_groups") > 1) & (c("ties") < most), F.greatest(h, F.lit(0.0))).alias("h"))
    return out.withColumn("p_value", dist.nan_as_null(dist.chi2_pvalue("h", (c("n_groups") - 1).cast("double"))))


def central_moments(values: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean and biased central moments m2, m3, m4 per key (two passes:
    means first, joined back, then sums of powered deviations)."""
    means = values.groupBy(*keys).agg(F.avg("value").alias("_mu"))
    d = values.join(means, keys).withColumn("_d", F.col("value") - F.col("_mu"))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_mu").alias("mean"),
        F.avg(F.col("_d") ** 2).alias("m2"),
        F.avg(F.col("_d") ** 3).alias("m3"),
        F.avg(F.col("_d") ** 4).alias("m4"),
    )


def normality_k2(values: DataFrame, keys: list[str], min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson K2 from the skewness (D'Agostino 1970) and kurtosis
    (Anscombe-Glynn 1983) z-scores of biased moments; p = exp(-K2/2).

    The transform is computed in stages of named columns, which keeps each
    generated expression small."""
    c = F.col
    # Null for groups that are too small or constant, and so is all that follows.
    m = central_moments(values, keys).withColumn("_n", F.when(c("n") >= max(min_n, 4), c("n").cast("double"))).withColumn("m2", F.when(c("m2") > 0, c("m2")))
    n = c("_n")
    s1 = m.select(
        "*",
        (c("m3") / c("m2") ** 1.5 * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))).alias("_y"),
        (3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))).alias("_beta2"),
        ((c("m4") / c("m2") ** 2 - 3 * (n - 1) / (n + 1)) / F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))).alias("_x"),
        (6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))).alias("_sb1"),
    )
    s2 = s1.select("*", (-1 + F.sqrt(2 * (c("_beta2") - 1))).alias("_w2"), (6 + 8 / c("_sb1") * (2 / c("_sb1") + F.sqrt(1 + 4 / (c("_sb1") * c("_sb1"))))).alias("_a"))
    s3 = s2.select(
        "*",
        (1 / F.sqrt(F.log(F.sqrt(c("_w2"))))).alias("_delta"),
        (c("_y") / F.sqrt(2 / (c("_w2") - 1))).alias("_ya"),
        (1 + c("_x") * F.sqrt(2 / (c("_a") - 4))).alias("_den"),
    )
    s4 = s3.select(
        "*",
        (c("_delta") * F.log(c("_ya") + F.sqrt(c("_ya") * c("_ya") + 1))).alias("_zs"),
        (
            ((1 - 2 / (9 * c("_a"))) - F.signum(c("_den")) * F.pow((1 - 2 / c("_a")) / F.abs(c("_den")), F.lit(1.0 / 3.0)))
            / F.sqrt(2 / (9 * c("_a")))
        ).alias("_zk"),
    )
    k2 = c("_zs") * c("_zs") + c("_zk") * c("_zk")
    ok = (c("n") >= min_n) & (c("m2") > 0)
    out = s4.select(*keys, "n", F.when(ok, k2).alias("k2"))
    return out.withColumn("p_value", F.exp(-c("k2") / 2))


def levene_median(values: DataFrame, keys: list[str]) -> DataFrame:
    """Brown-Forsythe test: one-way ANOVA of absolute deviations from each
    group's median, F(1, n - 2) for two groups."""
    med = exact_quantiles(values, [*keys, "grp"], [0.5]).select(*keys, "grp", F.col("quantiles")[0].alias("_med"))
    z = values.join(med, [*keys, "grp"]).withColumn("z", F.abs(F.col("value") - F.col("_med")))
    per_g = z.groupBy(*keys, "grp").agg(
        F.count(F.lit(1)).alias("ng"), F.avg("z").alias("zg"), F.sum((F.col("z")) ** 2).alias("szz")
    )
    tot = per_g.groupBy(*keys).agg(
        F.sum("ng").alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.min("ng").alias("nmin"),
        (F.sum(F.col("ng") * F.col("zg")) / F.sum("ng")).alias("zbar"),
        F.sum(F.col("ng") * F.col("zg") * F.col("zg")).alias("_s1"),
        F.sum("szz").alias("_s2"),
    )
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    between = F.col("_s1") - n * F.col("zbar") ** 2
    within = F.col("_s2") - F.col("_s1")
    w = (n - k) / (k - 1) * between / within
    ok = (F.col("k") == 2) & (F.col("nmin") >= 2) & (within > 1e-300)
    r = tot.select(*keys, "n", F.when(ok, w).alias("w"), (k - 1).alias("_d1"), (n - k).alias("_d2"))
    return r.withColumn("p_value", dist.f_pvalue("w", "_d1", "_d2")).drop("_d1", "_d2")


def shapiro_wilk(values: DataFrame, keys: list[str], max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p (Royston 1995) per key. Each group holds at most
    ``max_n`` values by definition of the test, so a group is evaluated in one
    Arrow batch; larger groups are never sent to Python (p reported as 0.05)."""
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    small = values.join(sizes.where((F.col("n") >= 3) & (F.col("n") <= max_n)), keys, "left_semi")
    schema = ", ".join([f"{k} {values.schema[k].dataType.simpleString()}" for k in keys]) + ", n long, w double, p_value double"
    key_list = list(keys)

    def run(pdf):
        return special.shapiro_frame(pdf, key_list)

    tested = small.select(*keys, "value").groupBy(*keys).applyInPandas(run, schema)
    out = sizes.join(tested.drop("n"), keys, "left")
    return out.select(
        *keys,
        "n",
        "w",
        F.when(F.col("n") > max_n, F.lit(0.05)).otherwise(F.col("p_value")).alias("p_value"),
    )


def chi_square(counts: DataFrame, keys: list[str], row: str, col: str, yates: bool = True) -> DataFrame:
    """Independence test on contingency counts ``(keys, row, col, n)``.

    ``keys`` must name at least one column (the variable tested). Missing
    cells of the observed row-by-column grid count as zero. With one
    degree of freedom each |O - E| is shrunk by at most 0.5 (Yates)."""
    rows = counts.select(*keys, row).distinct()
    cols = counts.select(*keys, col).distinct()
    grid = rows.join(cols, keys)
    full = grid.join(counts, [*keys, row, col], "left").fillna(0, ["n"])
    rt = full.groupBy(*keys, row).agg(F.sum("n").alias("_rt"))
    ct = full.groupBy(*keys, col).agg(F.sum("n").alias("_ct"))
    tt = full.groupBy(*keys).agg(
        F.sum("n").alias("_t"), F.count_distinct(row).alias("_r"), F.count_distinct(col).alias("_c")
    )
    j = full.join(rt, [*keys, row]).join(ct, [*keys, col]).join(tt, keys)
    df_ = (F.col("_r") - 1) * (F.col("_c") - 1)
    e = F.col("_rt") * F.col("_ct") / F.col("_t")
    dev = F.abs(F.col("n") - e)
    corr = F.least(F.lit(0.5), dev) if yates else F.lit(0.0)
    cell = (dev - F.when(df_ == 1, corr).otherwise(0.0)) ** 2 / e
    stat = j.groupBy(*keys).agg(
        F.first("_t").alias("n"), F.first(df_).cast("int").alias("df"), F.sum(F.when(e > 0, cell).otherwise(0.0)).alias("chi2")
    )
    p = F.when(F.col("df") <= 0, F.lit(1.0)).otherwise(dist.chi2_pvalue(F.col("chi2"), F.col("df").cast("double")))
    return stat.withColumn("p_value", p)
