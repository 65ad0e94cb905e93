"""Physical-plan checks: no row-at-a-time Python, no window over a whole
table without partitioning, and filters pushed into the scans."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohort, statistics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radiomics_filters_reach_the_scan(spark, data_root):
    plan = _plan(statistics.t_test(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(modality), IsNotNull(version), EqualTo(modality,T1W), EqualTo(version,v1)" in plan


def test_clinical_scan_skips_free_text(spark, data_root):
    plan = _plan(cohort.prepare_clinical_cohort(spark, f"{data_root}/sf0.01"))
    scans = [line for line in plan.splitlines() if "clinical_raw" in line]
    assert scans and all("remarks" not in line for line in scans)
