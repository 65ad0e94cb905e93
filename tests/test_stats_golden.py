"""Worked examples of the hypothesis tests; rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import stats as st


def _two_groups(spark, a, b, key="f"):
    rows = [(key, 0, float(x)) for x in a] + [(key, 1, float(x)) for x in b]
    return spark.createDataFrame(rows, "feature string, grp int, value double")


def test_chi_square_with_yates(spark):
    rows = [("v", "a", 0, 10), ("v", "a", 1, 20), ("v", "b", 0, 20), ("v", "b", 1, 10)]
    counts = spark.createDataFrame(rows, "variable string, level string, grp int, n long")
    r = st.chi_square(counts, ["variable"], "level", "grp").first()
    assert r["chi2"] == pytest.approx(5.4)
    assert r["p_value"] == pytest.approx(0.020137, abs=1e-6)
    assert r["df"] == 1


def test_chi_square_single_level_has_p_one(spark):
    counts = spark.createDataFrame([("v", "a", 0, 3), ("v", "a", 1, 4)], "variable string, level string, grp int, n long")
    r = st.chi_square(counts, ["variable"], "level", "grp").first()
    assert r["df"] == 0 and r["p_value"] == 1.0


def test_t_tests_example(spark):
    r = st.t_test(_two_groups(spark, [1, 2, 3], [2, 4, 6]), ["feature"]).first()
    assert r["t_pooled"] == pytest.approx(-1.549193, abs=1e-6)
    assert r["p_pooled"] == pytest.approx(0.196261, abs=1e-6)
    assert r["df_welch"] == pytest.approx(2.941176, abs=1e-6)


def test_mann_whitney_example_and_symmetry(spark):
    r = st.mann_whitney(_two_groups(spark, [1, 2, 3], [2, 4, 6]), ["feature"]).first()
    assert r["u"] == pytest.approx(1.5)
    flipped = st.mann_whitney(_two_groups(spark, [2, 4, 6], [1, 2, 3]), ["feature"]).first()
    assert r["u"] + flipped["u"] == pytest.approx(9.0)
    assert r["p_value"] == pytest.approx(flipped["p_value"])


def test_mann_whitney_exact_small_sample(spark):
    r = st.mann_whitney(_two_groups(spark, [1, 2, 3], [4, 5, 6]), ["feature"]).first()
    assert r["u"] == 0.0
    assert r["p_value"] == pytest.approx(0.1)


def test_normality_k2_needs_eight_values(spark):
    r = {x["grp"]: x for x in st.normality_k2(_two_groups(spark, range(10), range(5)), ["feature", "grp"]).collect()}
    assert r[0]["k2"] is not None and 0 < r[0]["p_value"] <= 1
    assert r[1]["k2"] is None


def test_levene_equal_spread_has_large_p(spark):
    r = st.levene_median(_two_groups(spark, [1, 2, 3, 4, 5], [11, 12, 13, 14, 15]), ["feature"]).first()
    assert r["w"] == pytest.approx(0.0, abs=1e-12)
    assert r["p_value"] == pytest.approx(1.0)


def test_levene_with_unequal_spread(spark):
    # Deviations from the medians 3 and 30: (2, 1, 0, 1, 2) and (20, 10, 0, 10, 20).
    r = st.levene_median(_two_groups(spark, [1, 2, 3, 4, 5], [10, 20, 30, 40, 50]), ["feature"]).first()
    between = 5 * (1.2 - 6.6) ** 2 + 5 * (12 - 6.6) ** 2
    within = (2 * 0.8**2 + 2 * 0.2**2 + 1.2**2) * 101
    assert r["w"] == pytest.approx(8 * between / within)
    assert 0 < r["p_value"] < 0.05
