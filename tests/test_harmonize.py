"""Vendor harmonisation against the published procedure in plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators.harmonize import harmonize_vendors
from cohortlens.plans import statistics

SCHEMA = "modality string, image_id string, family string, feature string, vendor string, value double"


def _combat(x: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """ComBat without covariates on features x images, all values present."""
    names = sorted(set(batch))
    means = {b: x[:, batch == b].mean(1) for b in names}
    centre = x.mean(1)
    unit = np.sqrt(sum(((x[:, batch == b] - means[b][:, None]) ** 2).sum(1) for b in names) / x.shape[1])
    z = (x - centre[:, None]) / unit[:, None]
    out = z.copy()
    for b in names:
        s = z[:, batch == b]
        n, shift, scale = s.shape[1], s.mean(1), s.var(1, ddof=1)
        mean, spread, m, v = shift.mean(), shift.var(ddof=1), scale.mean(), scale.var(ddof=1)
        a, rate = (2 * v + m**2) / v, (m * v + m**3) / v
        g, d = shift, scale
        for _ in range(500):
            g = (spread * n * shift + d * mean) / (spread * n + d)
            d = (((s - g[:, None]) ** 2).sum(1) / 2 + rate) / (n / 2 + a - 1)
        out[:, batch == b] = (s - g[:, None]) / np.sqrt(d)[:, None]
    return out * unit[:, None] + centre[:, None]


def _rows(x, batch, modality="T1W"):
    return [(modality, f"i{j:02d}", "shape", f"f{i}", str(batch[j]), float(x[i, j])) for i in range(x.shape[0]) for j in range(x.shape[1])]


def _found(spark, rows):
    return {(r.modality, r.feature, r.image_id): r.harmonized for r in harmonize_vendors(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_values_equal_the_published_procedure(spark):
    rng = np.random.default_rng(5)
    batch = np.array(list("aaaaabbbbbbbcccc"))
    x = rng.normal(size=(6, 16)) * rng.uniform(0.5, 30, (6, 1)) + (batch == "b") * 2.0 + 100
    rows = _rows(x, batch)
    # None of these takes part: one value, equal values, and a feature of one vendor.
    lone = [("T1W", "i90", "shape", "f0", "d", 5.0), ("T1W", "i91", "shape", "f1", "e", 7.0), ("T1W", "i92", "shape", "f1", "e", 7.0)]
    lone += [("T1W", "i93", "shape", "own", "a", 1.0), ("T1W", "i94", "shape", "own", "a", 2.0)]
    # A vendor's only feature leaves its priors undefined.
    lone += [("T2W", f"i{j}", "shape", "f0", "ab"[j % 2], float(j)) for j in range(6)]
    got, want = _found(spark, rows + lone), _combat(x, batch)
    for i in range(6):
        for j in range(16):
            assert got["T1W", f"f{i}", f"i{j:02d}"] == pytest.approx(want[i, j], rel=1e-9)
    assert all(got[m, f, i] == v for m, i, _, f, _, v in lone)
    assert len(got) == len(rows) + len(lone)


def test_units_carry_over(spark):
    rng = np.random.default_rng(6)
    batch = np.array(list("aaaabbbbb"))
    x = rng.normal(size=(4, 9))
    one, other = _found(spark, _rows(x, batch)), _found(spark, _rows(x * 1000 + 7, batch))
    assert all(other[k] == pytest.approx(v * 1000 + 7) for k, v in one.items())


def test_infinite_values_disturb_no_other_feature(spark):
    rng = np.random.default_rng(7)
    batch = np.array(list("aaaabbbbb"))
    rows = _rows(rng.normal(size=(3, 9)), batch)
    odd = [("T1W", f"i{j:02d}", "shape", "odd", str(batch[j]), float("inf") if j == 2 else float(j)) for j in range(9)]
    got, clean = _found(spark, rows + odd), _found(spark, rows)
    assert all(got[k] == pytest.approx(v) for k, v in clean.items())
    assert all(got[m, f, i] == v for m, i, _, f, _, v in odd)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_has_every_screened_value(spark, data_root, tmp_path, scale):
    folder = f"{data_root}/{scale}"
    table = statistics.harmonize_features(spark, folder, out_dir=str(tmp_path))
    screened = statistics.scanner_effect_screen(spark, folder).agg({"n": "sum"}).first()[0]
    assert table.count() == screened == spark.read.parquet(f"{tmp_path}/harmonized").count()
    assert table.where("harmonized is null").isEmpty() and not table.where("harmonized <> value").isEmpty()
