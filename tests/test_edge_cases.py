"""Small and odd groups, and results that must not depend on a limit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import evaluate, stats
from cohortlens.plans import evaluation
from cohortlens.session import spread
from cohortlens.streaming.merge import merge_listing


def _values(spark, groups: dict[str, tuple[list, list]]):
    rows = [(k, g, float(v)) for k, pair in groups.items() for g, values in enumerate(pair) for v in values]
    return spark.createDataFrame(rows, "feature string, grp int, value double")


def test_rank_sum_of_small_and_constant_groups(spark):
    big = list(range(300))
    table = _values(spark, {"tied": ([1, 2, 3], [2, 4, 6]), "empty": ([1, 2], []), "flat": ([5, 5], [5, 5, 5]), "one": ([1], [2]), "big": (big, [v + 0.5 for v in big])})
    out = {r.feature: r for r in stats.mann_whitney(table, ["feature"]).collect()}
    assert out["tied"].u == 1.5
    assert out["empty"].u is None and out["empty"].p_value is None
    assert out["flat"].u == 3 and out["flat"].p_value == 1
    assert out["one"].p_value == 1 and 0.8 < out["big"].p_value < 1


def test_normality_of_small_and_constant_groups(spark):
    rng = np.random.default_rng(1)
    groups = {str(n): (list(rng.normal(size=n)), []) for n in (1, 2, 3, 7, 50)} | {"flat": ([2] * 20, [])}
    out = {r.feature: r.k2 for r in stats.normality_k2(_values(spark, groups), ["feature"]).collect()}
    assert out["50"] > 0 and all(v is None for k, v in out.items() if k != "50")


def test_correlations_of_constant_and_perfect_folds(spark):
    folds = {0: ([1, 2, 3, 4], [2, 4, 6, 8]), 1: ([1, 1, 1], [1, 1, 1]), 2: ([1, 2, 3, 4, 5], [2, 1, 4, 3, 5]), 3: ([1, 2], [5, 3])}
    rows = [("e", f, float(a), float(b)) for f, (x, y) in folds.items() for a, b in zip(x, y)]
    pairs = spark.createDataFrame(rows, "experiment string, fold int, truth double, score double")
    out = {r.fold: r for r in evaluate.correlation_tests(pairs).collect()}
    assert out[0].pearson == pytest.approx(1) and out[0].pearson_p == 0 and out[0].spearman_p == 0
    assert out[1].pearson is None and out[1].spearman is None and out[1].pearson_p is None
    # r = 0.8 with three degrees of freedom: t = 2.309, p = 0.104.
    assert out[2].pearson == pytest.approx(0.8) and out[2].pearson_p == pytest.approx(0.1041, abs=1e-3)
    assert out[3].pearson == pytest.approx(-1) and out[3].pearson_p is None
    assert evaluate.regression_metrics(pairs).where("fold = 1").first().icc is None


def test_pooled_cases(spark, data_root):
    out = evaluation.leave_one_out_metrics(spark, f"{data_root}/sf0.001").collect()
    assert out and all(0 <= r.accuracy <= 1 and r.n_folds <= r.n_cases for r in out)


def test_file_listed_again_after_its_removal(spark, tmp_path):
    path = "images/T1W/v1/OS_000001_01/image.nii.gz"
    listed = lambda at: spark.sql(f"select '{path}' path, 1L size_bytes, timestamp'{at}' modified_at")
    merge_listing(spark, listed("2020-01-01"), str(tmp_path), 1)
    gone = spark.sql(f"select '{path}' path, timestamp'2021-01-01' removed_at")
    assert merge_listing(spark, listed("2020-01-01").limit(0), str(tmp_path), 2, removed=gone).count() == 0
    assert merge_listing(spark, listed("2022-01-01"), str(tmp_path), 3).count() == 1


def test_spread_bounds_the_rows_of_a_partition(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 3).alias("kind"))
    parts = spread(rows, "kind", "id", most=1_000).groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.sum("count"), F.max("count") < 1_300, F.count(F.lit(1))).first()[:] == (20_000, True, 20)
