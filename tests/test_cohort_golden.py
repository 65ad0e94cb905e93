"""Worked examples of cohort cleaning, bands, splits and annotation picks.
All subjects, paths and logs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions.columns import decimal_comma, response_text, study_subject, truncated_int, vendor_name
from cohortlens.operators import annotations as an
from cohortlens.operators import clinical as clin
from cohortlens.operators import splits as sp


def test_ages_and_bands(spark):
    df = spark.createDataFrame([("15,9",), ("16,0",), ("39,9",), ("40,0",), (" 7 ",), ("\t",), ("word",), (None,)], "age_start string")
    rows = df.select(decimal_comma("age_start").alias("age")).withColumn("band", clin.age_band("age")).withColumn(
        "whole", truncated_int(F.col("age"))
    ).collect()
    assert [r["band"] for r in rows] == ["Children", "AYA", "AYA", "Older Adults", "Children", None, None, None]
    assert [r["whole"] for r in rows[:5]] == [15, 16, 39, 40, 7]


def test_response_text(spark):
    df = spark.createDataFrame([("Good",), ("good",), ("POOR",), ("",), ("Poor responder",), (None,)], "h string")
    assert [r[0] for r in df.select(response_text("h")).collect()] == ["good", None, "poor", None, "poor", None]


def test_study_ids_pad_without_truncating(spark):
    df = spark.createDataFrame([(7,), (1234567,)], "t long")
    assert [r[0] for r in df.select(study_subject("t")).collect()] == ["OS_000007", "OS_1234567"]


def test_vendor_names(spark):
    df = spark.createDataFrame([("Siemens Healthineers",), ("GE MEDICAL",), (" philips ",), ("acme  imaging",), ("  ",), (None,)], "m string")
    got = [r[0] for r in df.select(vendor_name("m")).collect()]
    assert got == ["Siemens", "Ge", "Philips", "Acme  Imaging", "Unknown", "Unknown"]


def test_latest_export_wins(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("P1", "12", None, t), ("P1", "13", "Good", t + dt.timedelta(days=1)), ("P1", "14", "Poor", t + dt.timedelta(days=1))]
    cols = ["pat_nr", "age_start", "huvos", "exported_at"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'exported_at' else 'string'}" for c in cols))
    r = clin.latest_exports(raw).first()
    assert (r["age_start"], r["huvos"]) == ("13", "Good")


def test_align_splits_example(spark):
    splits = spark.createDataFrame([("s", 0, 0, "train", "B"), ("s", 1, 0, "train", "A"), ("s", 2, 0, "train", "C")], "sheet string, row_nr long, fold int, role string, id string")
    catalog = spark.createDataFrame([("A", "A_01"), ("A", "A_02"), ("B", "B_01")], "subject_id string, image_id string")
    got = [r["image_id"] for r in sp.align_splits(splits, catalog).orderBy("pos").collect()]
    assert got == ["B_01", "A_01", "A_02"]
    miss = sp.missing_subjects(splits, catalog).first()
    assert (miss["n_listed"], miss["n_available"], miss["n_missing"]) == (3, 2, 1)


def _history(spark, entries, files):
    log = "annotations/S1/M1/segmentation_history/history.json"
    logs = spark.createDataFrame(
        [(log, "S1", "M1", dt.datetime(2021, 1, 1), entries)],
        "log_path string, subject string, session string, saved_at timestamp, entries array<struct<action:string,filename:string,is_final:boolean>>",
    )
    listing = spark.createDataFrame([(f"annotations/S1/M1/segmentation_history/{f}", 1, dt.datetime(2021, 1, 1)) for f in files], "path string, size_bytes long, modified_at timestamp")
    return an.flatten_edit_history(logs, listing)


def test_last_prompt_before_final_example(spark):
    entries = [("prompt", "a", None), ("prompt", "b", None), ("undo", "c", None), ("final", None, None), ("prompt", "d", None)]
    hist = _history(spark, entries, ["a", "c", "d"])
    plain = an.last_prompt_before_final(hist).first()["v0_path"]
    undo = an.last_prompt_before_final(hist, allow_undo=True).first()["v0_path"]
    assert plain.endswith("/a") and undo.endswith("/c")


def test_no_final_gives_no_prompt_mask(spark):
    hist = _history(spark, [("prompt", "a", None), ("save", "b", False)], ["a", "b"])
    assert an.last_prompt_before_final(hist).count() == 0


def test_mask_versions_and_pairs(spark):
    paths = [
        "annotations/S1/M1/segmentation_history/FINAL_a.nii.gz",
        "annotations/S1/M2/segmentation_history/FINAL_b.nii.gz",
        "annotations/S1/M2/review_redo/FINAL_r.nii.gz",
        "annotations/S1/M2/review_correction/FINAL_c.nii.gz",
        "annotations/S2/M1/segmentation_history/FINAL_x.nii.gz",
        "annotations/S3/M1/segmentation_history/notes.txt",
    ]
    listing = spark.createDataFrame([(p, 1, dt.datetime(2021, 1, 1)) for p in paths], "path string, size_bytes long, modified_at timestamp")
    v1 = {r["subject"]: r for r in an.first_pass_final(listing).collect()}
    assert v1["S1"]["v1_path"].endswith("FINAL_b.nii.gz") and v1["S1"]["reviewed_session"]
    v2 = {r["subject"]: r for r in an.reviewed_final(listing).collect()}
    assert v2["S1"]["review"] == "review" and v2["S2"]["review"] == "none" and v2["S3"]["v2_path"] is None
    empty_v0 = spark.createDataFrame([], "subject string, session string, v0_path string")
    pairs = {r["subject"]: r for r in an.annotation_pairs(empty_v0, an.first_pass_final(listing), an.reviewed_final(listing)).collect()}
    assert pairs["S2"]["truth_path"] == pairs["S2"]["candidate_path"]
    assert "S3" not in pairs
