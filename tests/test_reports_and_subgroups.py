"""Published reports, subgroups of patients and mask corrections."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import evaluate as ev
from cohortlens.plans import agreement, evaluation
from cohortlens.sources import reports


def test_published_reports_give_back_their_numbers(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    docs = evaluation.publish_reports(spark, folder, str(tmp_path / "reports"), n_rep=50)
    boot = {(r.experiment, r.method, r.metric): (r["mean"], r.lo, r.hi) for r in evaluation.bootstrap_metrics(spark, folder, n_rep=50).collect()}
    saved = docs.withColumn("saved_at", F.current_timestamp())
    names = {v: k for k, v in reports.REPORT_NAMES.items()}
    found = {(r.experiment, r.method, names[r.metric]): (r["mean"], r.lo, r.hi) for r in reports.report_metrics(saved).collect()}
    assert found == boot
    cases = evaluation.case_consistency(spark, folder).where("image_id is not null").collect()
    for r in docs.collect():
        own = [c for c in cases if c.experiment == r.experiment]
        assert r.times_in_test == {c.image_id: c.n_tested for c in own}
        assert r.always_right.keys() == {c.image_id for c in own if c.always_right}
        assert int(r.statistics["Number of cases"]) > 0 and set(r.always_wrong.values()) <= {0, 1}
    assert (tmp_path / "reports").is_dir()


def test_subgroups_and_all_others(spark):
    rng = np.random.default_rng(12)
    rows = [("e", f"s{i}", float(rng.integers(0, 2)), float(rng.integers(0, 12)) / 11, ["a", "b", None][i % 3], "x" if i else "y") for i in range(90)]
    out = ev.subgroup_metrics(spark.createDataFrame(rows, "experiment string, subject_id string, truth double, score double, site string, rare string"), ["site", "rare"]).collect()

    def auc(group):
        won = [(a > b) + (a == b) / 2 for *_, t, a, _, _ in group if t == 1 for *_, u, b, _, _ in group if u == 0]
        return pytest.approx(np.mean(won)) if won else None

    assert {(r.attribute, r.level) for r in out} == {("site", "a"), ("site", "b"), ("site", "unknown"), ("rare", "x"), ("rare", "y")}
    for r in out:
        own = [x for x in rows if (x[4 if r.attribute == "site" else 5] or "unknown") == r.level]
        others = [x for x in rows if x not in own]
        assert (r.n_subjects, r.n_pos) == (len(own), sum(x[2] for x in own))
        assert r.auc == auc(own) and r.auc_rest == auc(others)
        assert r.accuracy == pytest.approx(np.mean([(x[3] >= 0.5) == x[2] for x in own]))


def test_subgroups_cover_every_subject(spark, data_root):
    for folder in ("sf0.001", "odd"):
        out = evaluation.subgroup_performance(spark, f"{data_root}/{folder}")
        sizes = {r.experiment: r.n for r in evaluation.pool_scores(spark, f"{data_root}/{folder}").where("method = 'average'").groupBy("experiment").agg(F.count("*").alias("n")).collect()}
        for r in out.groupBy("experiment", "attribute").agg(F.sum("n_subjects").alias("n")).collect():
            assert r.n == sizes[r.experiment]


def test_corrections_balance(spark, data_root):
    rows = agreement.review_corrections(spark, f"{data_root}/sf0.001").collect()
    assert rows and len({r.subject for r in rows}) == len(rows)
    for r in rows:
        assert r.after_mm3 == pytest.approx(r.before_mm3 + r.added_mm3 - r.removed_mm3)
        assert (r.moved_max_mm is None) == (not r.before_mm3 or not r.after_mm3)
        if r.moved_max_mm is not None:
            assert 0 <= r.moved_mean_mm <= r.moved_max_mm and r.moved_p95_mm <= r.moved_max_mm
