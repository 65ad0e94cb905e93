"""Model evaluation: pooling, threshold metrics, exact AUC and related tables.

Everything here is expressed as grouped aggregations keyed by ``by``
columns, so one job evaluates any number of experiments, folds and pooling
methods. AUC uses counts per distinct score and prefix sums over ordered
score buckets (see :mod:`cohortlens.functions.positions`), never a window
over all rows of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.functions.columns import safe_div
from cohortlens.functions.positions import cumulative_before
from cohortlens.session import cut_lineage

METRICS = ["auc", "accuracy", "precision", "sensitivity", "specificity", "f1", "npv", "balanced_accuracy"]
THRESHOLD_METRICS = METRICS[1:]
POOLING_METHODS = ["average", "majority", "max_prob"]
#: Units of an experiment, and of a block of experiments, that a task holds.
HELD_UNITS = BLOCK_UNITS = 2_000_000


def correlation(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation as an aggregate; null if either side is constant,
    where the built-in one fails with a division by zero."""
    return F.covar_pop(a, b) / F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))


def pool_scores(preds: DataFrame, by: list[str], unit: str = "subject_id", methods: list[str] = POOLING_METHODS) -> DataFrame:
    """One score per ``by + unit`` for each pooling method.

    average: mean score. majority: mean of the scores on the winning side of
    0.5 (a tie goes to the high side). max_prob: the score farthest from 0.5,
    ties to the smallest ``(fold, pos)``. truth: the truth at the largest
    ``(fold, pos)``. One aggregation computes all three."""
    hi = F.col("score") >= 0.5
    order = F.struct("fold", "pos")
    agg = preds.groupBy(*by, unit).agg(
        F.avg("score").alias("average"),
        F.count("score").alias("n_scores"),
        F.count_if(hi).alias("_n_hi"),
        F.avg(F.when(hi, F.col("score"))).alias("_avg_hi"),
        F.avg(F.when(~hi, F.col("score"))).alias("_avg_lo"),
        F.min_by("score", F.struct((-F.abs(F.col("score") - 0.5)).alias("d"), F.col("fold"), F.col("pos"))).alias("max_prob"),
        F.max_by("truth", order).alias("truth"),
    )
    agg = agg.withColumn(
        "majority", F.when(F.col("_n_hi") * 2 >= F.col("n_scores"), F.col("_avg_hi")).otherwise(F.col("_avg_lo"))
    )
    stacked = agg.select(
        *by,
        unit,
        "truth",
        "n_scores",
        F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("score")) for m in methods])).alias("m"),
    )
    return stacked.select(*by, F.col("m.method").alias("method"), unit, F.col("m.score").alias("score"), "truth", "n_scores")


def confusion_counts(df: DataFrame, by: list[str], positive: Column, predicted: Column, weight: Column | None = None) -> DataFrame:
    """Weighted TP, FP, TN, FN per group (weights default to 1)."""
    w = weight if weight is not None else F.lit(1)
    pos, prd = positive, predicted
    return df.groupBy(*by).agg(
        F.sum(F.when(pos & prd, w).otherwise(0)).alias("tp"),
        F.sum(F.when(~pos & prd, w).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos & ~prd, w).otherwise(0)).alias("tn"),
        F.sum(F.when(pos & ~prd, w).otherwise(0)).alias("fn"),
        F.sum(w).alias("n"),
    )


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """The seven threshold metrics from confusion counts; a zero
    denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    sens = safe_div(tp, tp + fn)
    spec = safe_div(tn, tn + fp)
    return counts.select(
        "*",
        safe_div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        safe_div(tp, tp + fp).alias("precision"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_div(tn, tn + fn).alias("npv"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
    )


def auc(df: DataFrame, by: list[str], positive: Column, score: str = "score", weight: Column | None = None, n_buckets: int = 64) -> DataFrame:
    """Exact area under the ROC curve per group: the probability that a
    positive outscores a negative, ties counting one half; null when a class
    is absent. Positives are rows where ``positive`` is true; negatives the
    rows where it is false (null rows are ignored)."""
    w = weight if weight is not None else F.lit(1)
    per_score = (
        df.where(positive.isNotNull() & F.col(score).isNotNull())
        .groupBy(*by, score)
        .agg(
            F.sum(F.when(positive, w).otherwise(0)).cast("double").alias("_p"),
            F.sum(F.when(~positive, w).otherwise(0)).cast("double").alias("_q"),
        )
    )
    ranked = cumulative_before(per_score, by, score, ["_q"], n_buckets=n_buckets)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("_p") * (F.col("_q_below") + 0.5 * F.col("_q"))).alias("_num"),
        F.sum("_p").alias("n_pos"),
        F.sum("_q").alias("n_neg"),
    )
    return agg.select(
        *by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        "n_pos",
        "n_neg",
    )


def binary_metrics(
    df: DataFrame,
    by: list[str],
    truth: str = "truth",
    score: str = "score",
    threshold: float = 0.5,
    weight: Column | None = None,
    n_buckets: int = 64,
) -> DataFrame:
    """All eight metrics per group at ``score >= threshold``."""
    if not by:
        out = binary_metrics(df.withColumn("_all", F.lit(0)), ["_all"], truth, score, threshold, weight, n_buckets)
        return out.drop("_all")
    pos = F.col(truth) == 1
    counts = threshold_metrics(confusion_counts(df, by, pos, F.col(score) >= threshold, weight))
    a = auc(df, by, pos, score, weight, n_buckets).select(*by, "auc")
    return counts.join(a, by, "left")


def evaluate_subject_level(preds: DataFrame, by: list[str] = ["experiment"]) -> DataFrame:
    """Pool image scores to subjects, then score each pooling method."""
    pooled = pool_scores(preds, by)
    m = binary_metrics(pooled, [*by, "method"])
    return m.select(*by, "method", F.col("n").cast("long").alias("n_subjects"), *METRICS)


def fold_auc(preds: DataFrame) -> DataFrame:
    """Image-level AUC and class counts per experiment and fold."""
    a = auc(preds, ["experiment", "fold"], F.col("truth") == 1)
    counts = preds.groupBy("experiment", "fold").agg(
        F.count_if(F.col("truth") == 1).alias("n_pos"), F.count_if(F.col("truth") == 0).alias("n_neg")
    )
    return counts.join(a.select("experiment", "fold", "auc"), ["experiment", "fold"], "left")


def apply_threshold(preds: DataFrame, t: float = 0.5) -> DataFrame:
    """Hard predictions at ``score >= t``; folds without any score fall back
    to the saved predictions."""
    scored = preds.groupBy("experiment", "fold").agg((F.count("score") > 0).alias("_has_score"))
    j = preds.join(scored, ["experiment", "fold"])
    predicted = (
        F.when(~F.col("_has_score"), F.col("prediction").cast("int"))
        .when(F.col("score").isNull(), F.lit(None).cast("int"))
        .when(F.col("score") >= t, F.lit(1))
        .otherwise(F.lit(0))
    )
    return j.select("experiment", "fold", "pos", "image_id", "score", predicted.alias("predicted"))


def apply_dual_thresholds(preds: DataFrame, lo: float = 0.3, hi: float = 0.7) -> DataFrame:
    """Keep confident predictions (``score <= lo`` or ``score > hi``) and
    report the share kept and the accuracy on them per experiment and fold."""
    kept = (F.col("score") <= lo) | (F.col("score") > hi)
    pred = F.when(F.col("score") > hi, F.lit(1.0)).otherwise(F.lit(0.0))
    agg = preds.groupBy("experiment", "fold").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(kept & (pred == F.col("truth"))).alias("_right"),
    )
    return agg.select(
        "experiment",
        "fold",
        "n_total",
        "n_kept",
        (F.col("n_kept") / F.col("n_total")).alias("share_kept"),
        F.when(F.col("n_kept") > 0, F.col("_right") / F.col("n_kept")).alias("accuracy"),
    )


def case_consistency(preds: DataFrame, unit: str = "image_id") -> DataFrame:
    """Per experiment and case: times tested, right and wrong."""
    predicted = F.when(F.col("score").isNotNull(), (F.col("score") >= 0.5).cast("double")).otherwise(
        F.col("prediction").cast("double")
    )
    right = F.coalesce(predicted == F.col("truth"), F.lit(False))
    agg = preds.where(F.col("truth").isNotNull()).groupBy("experiment", unit).agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if(right).alias("n_right")
    )
    return agg.select(
        "experiment",
        unit,
        "n_tested",
        "n_right",
        (F.col("n_tested") - F.col("n_right")).alias("n_wrong"),
        (F.col("n_right") / F.col("n_tested")).alias("share_right"),
        (F.col("n_tested") == F.col("n_right")).alias("always_right"),
        (F.col("n_right") == 0).alias("always_wrong"),
    )


def multiclass_metrics(preds: DataFrame, n_classes: int = 10) -> DataFrame:
    """One-vs-rest metrics per class, their unweighted class mean and the
    exact-match accuracy. ``preds`` holds ``truth``, ``prediction`` and
    ``class_scores`` per element."""
    base = preds.where(F.col("truth").isNotNull())
    per_class = base.select(
        "experiment",
        "truth",
        "prediction",
        "class_scores",
        F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("cls"),
    ).select(
        "experiment",
        F.col("cls").cast("string").alias("class"),
        (F.col("truth") == F.col("cls")).cast("int").alias("is_pos"),
        (F.col("prediction") == F.col("cls")).alias("pred_pos"),
        F.try_element_at("class_scores", F.col("cls") + 1).alias("cscore"),
    ).withColumn("cscore", F.when(~F.isnan("cscore"), F.col("cscore")))
    keys = ["experiment", "class"]
    counts = threshold_metrics(confusion_counts(per_class, keys, F.col("is_pos") == 1, F.coalesce(F.col("pred_pos"), F.lit(False))))
    a = auc(per_class, keys, F.col("is_pos") == 1, "cscore").select(*keys, "auc")
    cls = counts.join(a, keys, "left").select(*keys, *METRICS)
    mean = cls.groupBy("experiment").agg(*[F.avg(m).alias(m) for m in METRICS]).select(
        "experiment", F.lit("mean").alias("class"), *METRICS
    )
    overall = base.groupBy("experiment").agg(
        F.avg(F.coalesce((F.col("prediction") == F.col("truth")).cast("double"), F.lit(0.0))).alias("accuracy")
    )
    overall = overall.select(
        "experiment",
        F.lit("overall").alias("class"),
        *[F.col(m) if m == "accuracy" else F.lit(None).cast("double").alias(m) for m in METRICS],
    )
    return cls.unionByName(mean).unionByName(overall)


def regression_metrics(preds: DataFrame) -> DataFrame:
    """Per experiment and fold (n >= 2): R squared, MSE, ICC(2,1) of truth
    and prediction, Pearson and Spearman correlation."""
    keys = ["experiment", "fold"]
    x, y = F.col("truth"), F.col("score")
    mom = preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg((x - y) * (x - y)).alias("mse"),
        correlation(x, y).alias("pearson"),
    )
    n = F.col("n").cast("double")
    ss_tot = F.col("vx") * n
    ss_res = F.col("mse") * n
    # Two-way random effects, absolute agreement, single rater (k = 2).
    k = 2.0
    grand = (F.col("mx") + F.col("my")) / 2
    ss_rows = k * n * (F.col("vx") + F.col("vy") + 2 * F.col("cxy")) / 4
    ss_cols = n * ((F.col("mx") - grand) ** 2 + (F.col("my") - grand) ** 2)
    ss_total = n * (F.col("vx") + F.col("vy")) + n * ((F.col("mx") - grand) ** 2 + (F.col("my") - grand) ** 2)
    spare = F.nullif(n - 1, F.lit(0.0))
    ms_r = ss_rows / spare
    ms_c = ss_cols / (k - 1)
    ms_e = (ss_total - ss_rows - ss_cols) / (spare * (k - 1))
    icc = (ms_r - ms_e) / F.nullif(ms_r + (k - 1) * ms_e + k * (ms_c - ms_e) / n, F.lit(0.0))
    out = mom.where(F.col("n") >= 2).select(
        *keys,
        "n",
        (1 - ss_res / F.nullif(ss_tot, F.lit(0.0))).alias("r2"),
        "mse",
        icc.alias("icc"),
        "pearson",
    )
    sp = spearman(preds, keys, "truth", "score")
    j = out.join(sp, keys, "left")
    # a constant rating has no correlation: report null, not NaN
    clean = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("r2", "mse", "icc", "pearson", "spearman")]
    return j.select(*keys, "n", *clean)


def average_ranks(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Average rank (ties share the mean rank) of each distinct ``value``
    within ``keys``: ``(keys, value, name)``, one row per distinct value."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    below = cumulative_before(counts, keys, value, ["_c"])
    return below.select(*keys, value, (F.col("_c_below") + (F.col("_c") + 1) / 2.0).alias(name))


def spearman(preds: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks. Ranks are
    attached by joining on the value itself, so no row id is needed."""
    base = preds.select(*keys, a, b)
    ra = average_ranks(base, keys, a, "_ra")
    rb = average_ranks(base, keys, b, "_rb")
    j = base.join(ra, [*keys, a]).join(rb, [*keys, b])
    return j.groupBy(*keys).agg(correlation("_ra", "_rb").alias("spearman"))


def correlation_tests(pairs: DataFrame, keys: tuple[str, ...] = ("experiment", "fold")) -> DataFrame:
    """Pearson and Spearman correlation of ``truth`` and ``score`` with
    two-sided p-values of Student's t. Null for constant values, and p also for
    fewer than three pairs; p is 0 for a perfect correlation."""
    keys = list(keys)
    base = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), correlation("truth", "score").alias("pearson"),
        ((F.min("truth") == F.max("truth")) | (F.min("score") == F.max("score"))).alias("_flat"),
    ).where("n >= 2")
    out = base.join(spearman(pairs, keys, "truth", "score"), keys, "left")
    n = F.col("n").cast("double")
    for r in ("pearson", "spearman"):
        out = out.withColumn(r, F.when(~F.col("_flat") & ~F.isnan(r), F.greatest(F.least(F.col(r), F.lit(1.0)), F.lit(-1.0))))
        perfect = F.round(F.abs(r), 12) == 1
        t = F.when((F.col("n") >= 3) & ~perfect, F.col(r) * F.sqrt((n - 2) / F.nullif(1 - F.col(r) * F.col(r), F.lit(0.0))))
        p = dist.nan_as_null(dist.t_pvalue(t, n - 2))
        out = out.withColumn(f"{r}_p", F.when(F.col("n") >= 3, F.when(perfect, F.lit(0.0)).otherwise(p)))
    return out.select(*keys, "n", "pearson", "pearson_p", "spearman", "spearman_p")


def pooled_case_metrics(cases: DataFrame) -> DataFrame:
    """Per experiment, metrics of the saved ``prediction`` over all cases, and
    AUC over those with a score."""
    counts = threshold_metrics(confusion_counts(cases, ["experiment"], F.col("truth") == 1, F.col("prediction") == 1))
    folds = cases.groupBy("experiment").agg(F.count_distinct("fold").alias("n_folds"), F.count(F.lit(1)).alias("n_cases"))
    scored = cases.where(F.col("score").isNotNull() & ~F.isnan("score"))
    area = auc(scored, ["experiment"], F.col("truth") == 1).select("experiment", "auc")
    return folds.join(counts, "experiment").join(area, "experiment", "left").select("experiment", "n_folds", "n_cases", *METRICS)


def compare_auc(scores: DataFrame, by: str = "experiment", unit: str = "subject_id") -> DataFrame:
    """Every two experiments on the units they share with the same truth: both
    areas under the ROC curve, the standard error of their difference for
    correlated curves (DeLong, DeLong and Clarke-Pearson, 1988) and a two-sided
    p-value. ``scores``: ``by, unit, truth, score``. A pair needs two shared
    units of each class; p is null where the error is 0.

    Experiments are compared block by block in tasks; those with over ``HELD_UNITS``
    units are too large for that and are joined with the others instead."""
    c = F.col
    own = scores.where(c("truth").isin(0, 1) & c("score").isNotNull() & ~F.isnan("score") & c(by).isNotNull() & c(unit).isNotNull())
    own = cut_lineage(own.groupBy(by, unit, "truth").agg(F.max("score").alias("score")))
    sizes = own.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    large = cut_lineage(sizes.where(c("_n") > HELD_UNITS).select(by))
    pair = [f"{by}_a", f"{by}_b"]
    if large.isEmpty():
        sums = _compared_in_blocks(own, sizes, by, unit)
    else:
        held = _compared_in_blocks(own.join(large, by, "left_anti"), sizes.join(large, by, "left_anti"), by, unit)
        sums = held.unionByName(_compared_by_joins(own.join(large.withColumn("_large", F.lit(True)), by, "left"), by, unit))
    n1, n0 = c("n_pos").cast("double"), c("n_neg").cast("double")
    sums = sums.where("n_pos >= 2 and n_neg >= 2")
    out = sums.select(*pair, "n_pos", "n_neg", (c("a") / n0).alias("auc_a"), (c("b") / n0).alias("auc_b"), F.sqrt(c("_v1") / (n0 * n0 * n1) + c("_v0") / (n1 * n1 * n0)).alias("se"))
    z = (c("auc_a") - c("auc_b")) / F.nullif("se", F.lit(0.0))
    return out.withColumn("p_value", dist.nan_as_null(dist.normal_two_sided(z)))


def _compared_in_blocks(own: DataFrame, sizes: DataFrame, by: str, unit: str) -> DataFrame:
    """Per pair of experiments with shared units: their number by class, the mean
    count of negative units below a positive one in both, and the variances of the
    difference of such counts.

    Experiments are dealt into blocks of about ``BLOCK_UNITS`` units. Every two blocks
    meet in one task, which goes through each pair's units in the order of their scores."""
    c = F.col
    ordered = Window.orderBy(by)
    # An experiment costs a little of its own, so a block never holds very many.
    upto = F.sum(c("_n") + BLOCK_UNITS // 256).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = cut_lineage(sizes.select(by, F.row_number().over(ordered).alias("_no"), F.floor(upto / BLOCK_UNITS).cast("int").alias("_block")))
    last = blocks.agg(F.max("_block")).first()[0] or 0
    units = cut_lineage(own.select(unit).distinct().withColumn("_unit", F.monotonically_increasing_id()))
    rows = own.join(blocks, by).join(units, unit).select("_no", "_block", (c("_unit") * 2 + c("truth").cast("long")).alias("_key"), "score")
    met = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(last))))
    met = met.select(F.least("_block", "_other").alias("_p"), F.greatest("_block", "_other").alias("_q"), "_no", "_block", "_key", "score")
    names = ["_a", "_b", "n_pos", "n_neg", "a", "b", "_v1", "_v0"]
    types = [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.float64()] * 4

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        no, block, key, score = (table[x].to_numpy() for x in ("_no", "_block", "_key", "score"))
        order = np.lexsort((score, no))
        no, block, score, positive = no[order], block[order], score[order], key[order] % 2 == 1
        found, key = np.unique(key[order], return_inverse=True)
        curves = []
        starts = np.flatnonzero(np.diff(no, prepend=no[0] - 1))
        for at, to in zip(starts, [*starts[1:], len(no)]):
            # Where the run of scores equal to a unit's own begins and ends.
            new = np.diff(score[at:to], prepend=np.nan) != 0
            runs, run = np.flatnonzero(new), np.cumsum(new) - 1
            curves.append((no[at], block[at], key[at:to], positive[at:to], runs[run], np.append(runs[1:], to - at)[run]))

        def below(curve: tuple, shared: np.ndarray) -> np.ndarray:
            """Shared units of the other class below each shared unit, ties counting half."""
            _, _, _, positive, first, end = curve
            pos, neg = (np.concatenate(([0], np.cumsum(shared & x))) for x in (positive, ~positive))
            first, end = first[shared], end[shared]
            return np.where(positive[shared], neg[first] + neg[end], pos[first] + pos[end]) / 2

        in_a, in_b, of_a = np.zeros(len(found), bool), np.zeros(len(found), bool), np.zeros(len(found))
        low, high = (x.as_py() for x in group)
        out = []
        for a in (x for x in curves if x[1] == low):
            in_a[a[2]] = True
            for b in (x for x in curves if x[1] == high and x[0] > a[0]):
                shared_b = in_a[b[2]]
                is_pos = b[3][shared_b]
                n_pos = int(np.count_nonzero(is_pos))
                n_neg = len(is_pos) - n_pos
                if n_pos < 2 or n_neg < 2:
                    continue
                in_b[b[2]] = True
                shared_a = in_b[a[2]]
                in_b[b[2]] = False
                of_a[a[2][shared_a]] = below(a, shared_a)
                in_order, of_b = of_a[b[2][shared_b]], below(b, shared_b)
                apart = in_order - of_b
                out.append((a[0], b[0], n_pos, n_neg, in_order[is_pos].mean(), of_b[is_pos].mean(), apart[is_pos].var(ddof=1), apart[~is_pos].var(ddof=1)))
            in_a[a[2]] = False
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * len(types), types)], names=names)

    found = met.groupBy("_p", "_q").applyInArrow(compare, "_a int, _b int, n_pos long, n_neg long, a double, b double, _v1 double, _v0 double")
    named = lambda x: blocks.select(c("_no").alias(f"_{x}"), c(by).alias(f"{by}_{x}"))
    return found.join(named("a"), "_a").join(named("b"), "_b").select(f"{by}_a", f"{by}_b", *names[2:])


def _compared_by_joins(own: DataFrame, by: str, unit: str) -> DataFrame:
    """What ``_compared_in_blocks`` returns, for pairs with an experiment marked
    ``_large``, without holding an experiment in a task."""
    c = F.col
    side = lambda x: own.select(unit, "truth", c(by).alias(f"{by}_{x}"), c("score").alias(f"score_{x}"), c("_large").alias(f"_large_{x}"))
    pair = [f"{by}_a", f"{by}_b"]
    shared = side("a").join(side("b"), [unit, "truth"]).where((c(pair[0]) < c(pair[1])) & F.coalesce("_large_a", "_large_b", F.lit(False)))
    long = shared.select(*pair, unit, "truth", F.explode(F.array(*(F.struct(F.lit(x).alias("side"), c(f"score_{x}").alias("score")) for x in "ab"))).alias("s"))
    long = long.select(*pair, unit, "truth", "s.side", "s.score")
    cells = long.groupBy(*pair, "side", "score").agg(F.count_if(c("truth") == 1).alias("pos"), F.count_if(c("truth") == 0).alias("neg"))
    ranked = cumulative_before(cells, [*pair, "side"], "score", ["pos", "neg"])
    # How many units of the other class lie below a unit, ties counting half.
    below = F.when(c("truth") == 1, c("neg_below") + c("neg") / 2).otherwise(c("pos_below") + c("pos") / 2)
    placed = long.join(ranked, [*pair, "side", "score"]).groupBy(*pair, unit, "truth").agg(*(F.max(F.when(c("side") == x, below)).alias(x) for x in "ab"))
    positive, negative = c("truth") == 1, c("truth") == 0
    return placed.groupBy(*pair).agg(
        F.count_if(positive).alias("n_pos"), F.count_if(negative).alias("n_neg"), *(F.avg(F.when(positive, c(x))).alias(x) for x in "ab"),
        F.var_samp(F.when(positive, c("a") - c("b"))).alias("_v1"), F.var_samp(F.when(negative, c("a") - c("b"))).alias("_v0"),
    )


def subgroup_metrics(subjects: DataFrame, attributes: list[str]) -> DataFrame:
    """Metrics of the subjects with each level of each attribute, and the AUC of
    all others, per experiment. ``subjects``: ``experiment, subject_id, truth, score``
    and the attributes; a null level is ``unknown``.

    The others' AUC comes from counts, not from a second pass for every level: pairs
    won in the whole experiment, less those that involve the level's subjects."""
    c, keys = F.col, ["experiment", "attribute", "level"]
    positive = c("truth") == 1
    each = F.array(*(F.struct(F.lit(a).alias("attribute"), F.coalesce(c(a).cast("string"), F.lit("unknown")).alias("level")) for a in attributes))
    per_score = subjects.groupBy("experiment", "score").agg(F.count_if(positive).alias("p"), F.count_if(~positive).alias("q"))
    below = cumulative_before(per_score, ["experiment"], "score", ["p", "q"])
    whole = per_score.groupBy("experiment").agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    # Pairs between a subject and all of the other class that the positive one wins.
    won = F.when(positive, c("q_below") + c("q") / 2).otherwise(c("all_p") - c("p_below") - c("p") / 2)
    ranked = subjects.join(below, ["experiment", "score"]).join(whole, "experiment").withColumn("won", won)
    long = ranked.select("experiment", "truth", "score", "all_p", "all_q", "won", F.explode(each).alias("a")).select("*", "a.attribute", "a.level")
    involved = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_subjects"), F.count_if(positive).alias("n_pos"), F.sum("won").alias("won"),
        F.first("all_p").alias("all_p"), F.first("all_q").alias("all_q"),
    )
    total = ranked.where(positive).groupBy("experiment").agg(F.sum("won").alias("all_won"))
    inside = binary_metrics(long, keys).select(*keys, "auc", "accuracy", "sensitivity", "specificity")
    own = c("n_pos") * (c("n_subjects") - c("n_pos"))
    pairs = (c("all_p") - c("n_pos")) * (c("all_q") - c("n_subjects") + c("n_pos"))
    # Pairs within the level were taken off twice; they are whole or half ones.
    rest = c("all_won") - c("won") + F.coalesce(F.round(2 * c("auc") * own) / 2, F.lit(0.0))
    joined = involved.join(inside, keys).join(total, "experiment", "left")
    return joined.select(*keys, "n_subjects", "n_pos", "auc", F.when(pairs > 0, rest / pairs).alias("auc_rest"), "accuracy", "sensitivity", "specificity")
