"""Round trips: merged tables, streams restarted mid-way, NIfTI files.
Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import catalog as cat
from cohortlens.sources import volumes
from cohortlens.sources.volumes import decode_nifti, encode_nifti
from cohortlens.streaming.merge import merge_listing


def _listing(spark, paths):
    t = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(p, 1, t + dt.timedelta(hours=i)) for i, p in enumerate(paths)], "path string, size_bytes long, modified_at timestamp")


def test_empty_blocks_of_a_mask_are_not_compressed_one_by_one(monkeypatch):
    mask = np.zeros((256, 256, 40), dtype=np.uint8)
    mask[3, 200, 17], mask[255, 255, 39] = 1, 255
    packed, real = [], volumes.gzip.compress
    monkeypatch.setattr(volumes.gzip, "compress", lambda raw, **how: packed.append(len(raw)) or real(raw, **how))
    out, _, _ = decode_nifti(encode_nifti(mask, np.eye(4), np.ones(3)))
    assert np.array_equal(out, mask)
    # The header and the two blocks that hold a voxel.
    assert len(packed) == 3 and sum(packed) < mask.size / 4


def test_written_volumes_keep_large_values_and_skip_voxels_outside(spark, tmp_path):
    header = [(v, f"a/{v}.nii.gz", [4, 3, 2], [1.0] * 3, [float(x) for x in np.eye(4).ravel()], None) for v in (1, 2)]
    headers = spark.createDataFrame(header, "volume_id long, path string, shape array<int>, spacing array<double>, affine array<double>, error string")
    voxels = spark.createDataFrame([(1, 3, 2, 1, 70000), (1, 3, 2, 1, 70000), (1, 0, 1, 0, -2), (1, 4, 0, 0, 1), (1, -1, 0, 0, 1), (3, 0, 0, 0, 1)], "volume_id long, i int, j int, k int, value int")
    assert volumes.write_volume_files(headers, voxels, str(tmp_path)).count() == 2
    read, found = volumes.read_volume_files(spark, headers.select("path"), str(tmp_path))
    assert {tuple(r.shape) for r in read.collect()} == {(4, 3, 2)} and read.where("error is null").count() == 2
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(0, 1, 0, -2.0), (3, 2, 1, 70000.0)]


def test_nifti_encode_decode_is_exact():
    data = np.zeros((5, 4, 3), dtype=np.int16)
    data[1, 2, 0] = 1
    data[4, 3, 2] = 2
    aff = np.array([[0.5, 0, 0, -10], [0, 0.5, 0, 3], [0, 0, 4, 1.5], [0, 0, 0, 1]])
    out, aff2, sp = decode_nifti(encode_nifti(data, aff, np.array([0.5, 0.5, 4.0])))
    assert np.array_equal(out, data) and np.allclose(aff2, aff) and np.allclose(sp, [0.5, 0.5, 4.0])
    with pytest.raises(ValueError):
        decode_nifti(b"not a volume")


def test_catalog_merge_is_idempotent_and_order_free(spark, tmp_path):
    paths = [
        "images/T1W/v1/S1_01/image.nii.gz",
        "images/T1W/v1/S1_01/mask.nii.gz",
        "images/T1W/v1/S1_02/image.nii.gz",
        "images/T1W/v9/S2_01/mask.nii.gz",
        "images/T1W/v9/S2_01/._image.nii.gz",
    ]
    full = _listing(spark, paths)
    want = sorted(tuple(r) for r in cat.build_image_catalog(full).collect())
    a = full.where(F.col("path").contains("S1_01"))
    b = full.where(~F.col("path").contains("S1_01"))
    forward = merge_listing(spark, a, str(tmp_path / "f"), 0)
    forward = merge_listing(spark, b, str(tmp_path / "f"), 1)
    again = merge_listing(spark, b, str(tmp_path / "f"), 1)
    backward = merge_listing(spark, b, str(tmp_path / "b"), 0)
    backward = merge_listing(spark, a, str(tmp_path / "b"), 1)
    cols = ["modality", "version", "image_id", "subject_id", "image_path", "mask_path"]
    for state in (forward, again, backward):
        assert sorted(tuple(r) for r in state.select(*cols).collect()) == want
    gone = merge_listing(spark, full.limit(0), str(tmp_path / "f"), 2, removed=spark.createDataFrame([(paths[2],)], "path string"))
    assert {r["image_id"] for r in gone.collect()} == {"S1_01"}


def test_stream_restart_counts_nothing_twice(spark, data_root, tmp_path):
    from cohortlens.plans.evaluation import evaluate_subject_level
    from cohortlens.streaming.jobs import stream_subject_metrics

    data_dir = f"{data_root}/sf0.001"
    work = str(tmp_path / "stream")
    first = sorted(tuple(r) for r in stream_subject_metrics(spark, data_dir, work).collect())
    again = sorted(tuple(r) for r in stream_subject_metrics(spark, data_dir, work).collect())
    assert first == again
    batch = evaluate_subject_level(spark, data_dir).where("method = 'average'")
    want = {r["experiment"]: (r["n_subjects"], r["auc"]) for r in batch.collect()}
    for exp, n, auc, _ in first:
        assert want[exp][0] == n and want[exp][1] == pytest.approx(auc)


def test_fold_results_merge_keeps_latest_save_and_is_idempotent(spark, tmp_path):
    from cohortlens.streaming.merge import merge_fold_results

    t0 = dt.datetime(2023, 1, 1)
    schema = (
        "experiment string, task string, fold int, pids array<string>, y_truths array<double>, y_scores array<double>, "
        "y_predictions array<bigint>, y_class_scores array<array<double>>, saved_at timestamp"
    )
    # made-up saves: fold 0 saved twice, the later save has one more id; fold 1 saved as two equal-time rows
    rows = [
        ("e", "binary", 0, ["A_01"], [1.0], [0.9], [1], None, t0),
        ("e", "binary", 0, ["A_01", "B_01"], [1.0, 0.0], [0.9, 0.2], [1, 0], None, t0 + dt.timedelta(hours=1)),
        ("e", "binary", 1, ["C_01"], [0.0], [0.4], [0], None, t0),
        ("e", "binary", 1, ["C_01", "D_01"], [0.0, 1.0], [0.4, 0.7], [0, 1], None, t0),
    ]
    folds = spark.createDataFrame(rows, schema)
    first = {r["fold"]: len(r["pids"]) for r in merge_fold_results(spark, folds, str(tmp_path / "p"), 0).collect()}
    again = {r["fold"]: len(r["pids"]) for r in merge_fold_results(spark, folds, str(tmp_path / "p"), 1).collect()}
    assert first == again == {0: 2, 1: 2}


def test_pairs_follow_reviews_that_arrive_late(spark, data_root, tmp_path):
    from cohortlens.plans.annotation import annotation_pairs
    from cohortlens.sources.tables import read_table
    from cohortlens.streaming.jobs import annotation_pairs_batch, current_annotation_pairs, pair_events

    data_dir, work = f"{data_root}/sf0.001", str(tmp_path)
    logs, files = read_table(spark, data_dir, "edit_logs"), read_table(spark, data_dir, "file_listing")
    review = F.col("path").contains("/review_")
    batches = [pair_events(logs.limit(0), files.where(~review)), pair_events(logs, files.limit(0)), pair_events(logs.limit(0), files.where(review))]
    for epoch, batch in enumerate([*batches, batches[0].limit(0)]):
        annotation_pairs_batch(spark, batch, epoch, work)
    want = sorted(map(tuple, annotation_pairs(spark, data_dir).collect()))
    assert want and sorted(map(tuple, current_annotation_pairs(spark, work).collect())) == want
    assert any(w[5] != "none" for w in want)
    assert spark.read.parquet(f"{work}/pairs/epoch=3").isEmpty()


def test_affine_from_a_rotation():
    import gzip
    import struct

    raw = bytearray(gzip.decompress(encode_nifti(np.ones((2, 2, 2), np.int16), np.eye(4), np.array([1.0, 2.0, 3.0]))))
    struct.pack_into("<2h", raw, 252, 1, 0)
    # A quarter turn about the third axis, which is flipped.
    struct.pack_into("<f", raw, 76, -1.0)
    struct.pack_into("<6f", raw, 256, 0.0, 0.0, 0.5**0.5, 7.0, 8.0, 9.0)
    _, affine, _ = decode_nifti(bytes(raw))
    assert np.allclose(affine, [[0, -2, 0, 7], [1, 0, 0, 8], [0, 0, -3, 9], [0, 0, 0, 1]], atol=1e-6)


def test_counts_are_written_beside_the_tables(spark, data_root, tmp_path):
    from cohortlens.plans import cohort

    data_dir, out = f"{data_root}/sf0.001", str(tmp_path)
    catalog = cohort.build_image_catalog(spark, data_dir, out)
    total = lambda name, column: spark.read.parquet(f"{out}/{name}").agg(F.sum(column)).first()[0]
    assert total("images_without_mask", "n_without_mask") == catalog.where("mask_path is null").count()
    manifest = cohort.staging_manifest(spark, data_dir, out)
    assert total("manifest_counts", "n_ready") == manifest.where("status = 'ready'").count()
    merged = cohort.merge_scan_metadata(spark, data_dir, out)
    assert total("metadata_coverage", "n_rows") == merged.count()
