"""Comparisons of experiments, scanners and prompts against plain computations
on made-up rows, and written tables read back."""

from __future__ import annotations

import random

import pytest

from cohortlens.operators import evaluate
from cohortlens.operators.evaluate import compare_auc
from cohortlens.operators.stats import kruskal_wallis
from cohortlens.plans import agreement, cohort, splits


def test_kruskal_wallis_with_ties(spark):
    rng = random.Random(4)
    rows = [("f", rng.choice("abc"), float(rng.randint(0, 9))) for _ in range(60)] + [("same", "a", 1.0), ("same", "b", 1.0), ("one", "a", 1.0), ("one", "a", 2.0)]
    got = {r.feature: r for r in kruskal_wallis(spark.createDataFrame(rows, "feature string, g string, value double"), ["feature"], "g").collect()}
    own = [(g, x) for f, g, x in rows if f == "f"]
    rank = {x: sum(y < x for _, y in own) + (sum(y == x for _, y in own) + 1) / 2 for _, x in own}
    n, groups = len(own), {g: [rank[x] for h, x in own if h == g] for g in "abc"}
    h = 12 / (n * (n + 1)) * sum(len(r) * (sum(r) / len(r) - (n + 1) / 2) ** 2 for r in groups.values())
    ties = sum(sum(y == x for _, y in own) ** 3 - sum(y == x for _, y in own) for x in rank)
    assert got["f"].n == n and got["f"].n_groups == 3
    assert got["f"].h == pytest.approx(h / (1 - ties / (n**3 - n)))
    # With two degrees of freedom the chi-square tail is exp(-h / 2).
    assert got["f"].p_value == pytest.approx(2.718281828459045 ** (-got["f"].h / 2))
    assert got["same"].h is None and got["same"].p_value is None and got["one"].h is None


def test_auc_difference_matches_placements_by_hand(spark):
    rng = random.Random(9)
    truth = {f"s{i}": float(i % 3 == 0) for i in range(40)}
    score = {e: {s: round(rng.random() + t * w, 1) for s, t in truth.items()} for e, w in (("x", 0.3), ("y", 0.8))}
    rows = [(e, s, truth[s], v) for e in score for s, v in score[e].items()]
    rows += [("z", s, truth[s], 2 * v + 1) for s, v in score["y"].items()] + [("y", "alone", 1.0, 0.1), ("x", "torn", 1.0, 0.1), ("y", "torn", 0.0, 0.1)]
    found = compare_auc(spark.createDataFrame(rows, "experiment string, subject_id string, truth double, score double")).collect()
    got = {(r.experiment_a, r.experiment_b): r for r in found}
    assert set(got) == {("x", "y"), ("x", "z"), ("y", "z")}
    pos, neg = ([s for s, t in truth.items() if t == k] for k in (1, 0))
    wins = lambda e, p, n: (score[e][p] > score[e][n]) + (score[e][p] == score[e][n]) / 2
    by_pos = {e: [sum(wins(e, p, n) for n in neg) / len(neg) for p in pos] for e in score}
    by_neg = {e: [sum(wins(e, p, n) for p in pos) / len(pos) for n in neg] for e in score}

    def spread(a, b):
        d = [x - y for x, y in zip(a, b)]
        return sum((x - sum(d) / len(d)) ** 2 for x in d) / (len(d) - 1) / len(d)

    r = got["x", "y"]
    assert (r.n_pos, r.n_neg) == (len(pos), len(neg))
    assert r.auc_a == pytest.approx(sum(by_pos["x"]) / len(pos)) and r.auc_b == pytest.approx(sum(by_pos["y"]) / len(pos))
    assert r.se == pytest.approx((spread(by_pos["x"], by_pos["y"]) + spread(by_neg["x"], by_neg["y"])) ** 0.5)
    assert 0 < r.p_value < 1
    assert got["y", "z"].se == 0 and got["y", "z"].p_value is None
    assert got["x", "z"].p_value == pytest.approx(r.p_value)


def test_auc_differences_are_alike_for_any_size_of_block(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(f"e{e}", f"s{s}", float(s % 3 == 0), round(rng.random(), 1)) for e in range(7) for s in range(60) if rng.random() < (0.9 if e == 4 else 0.5)]
    scores = spark.createDataFrame(rows, "experiment string, subject_id string, truth double, score double")
    compared = lambda: {(r.experiment_a, r.experiment_b): tuple(r)[2:] for r in compare_auc(scores).collect()}
    one_block = compared()
    assert len(one_block) == 21
    monkeypatch.setattr(evaluate, "BLOCK_UNITS", 25)
    several = compared()
    # Now one experiment is too large for a task.
    monkeypatch.setattr(evaluate, "HELD_UNITS", 45)
    joined = compared()
    for other in (several, joined):
        assert set(other) == set(one_block) and all(other[k] == pytest.approx(v) for k, v in one_block.items())


def test_last_prompt_agrees_with_the_scored_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = agreement.prompt_convergence(spark, folder).collect()
    steps = {}
    for r in rows:
        steps.setdefault(r.subject, []).append(r.step)
    assert rows and all(sorted(s) == list(range(1, len(s) + 1)) for s in steps.values())
    assert all(r.dice is None or 0 <= r.dice <= 1 for r in rows) and any(r.dice for r in rows)


def test_written_experiment_inputs_read_back(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path)
    folds = splits.build_subject_experiments(spark, folder, out)
    report = spark.read.parquet(f"{out}/available_subjects")
    assert report.agg({"n_available": "sum"}).first()[0] == folds.count()
    assert report.where("n_missing < 0").isEmpty()
    assert "label" not in spark.read.parquet(f"{out}/features").columns
    wide = spark.read.parquet(f"{out}/splits_wide")
    assert wide.where("train_0 <> ''").count() == folds.where("role = 'train' and fold = 0").count()
    images = cohort.build_perfusion_dataset(spark, folder, out)
    missing = spark.read.parquet(f"{out}/perfusion_without_images")
    assert missing.join(images, ["modality", "version", "subject_id"]).isEmpty()
