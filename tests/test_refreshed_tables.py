"""Tables brought up to date by partition: what is reported, and what is written."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cohortlens.plans import cohort
from cohortlens.sources.sinks import refresh_table, write_table

SCHEMA = "part string, id string, a int, b string"


def _files(folder) -> dict[str, set[str]]:
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in Path(folder).glob("part=*")}


def test_only_partitions_with_changes_are_written(spark, tmp_path):
    path = str(tmp_path / "table")
    old = [("x", "1", 1, None), ("x", "2", 2, "b"), ("y", "1", 1, "b"), ("7", "1", None, None)]
    write_table(spark.createDataFrame(old, SCHEMA), path, ["part"])
    before = _files(path)
    rows = [("x", "1", None, "c"), ("x", "2", 2, "b"), ("y", "1", 1, "b"), ("7", "1", None, None), ("z", "1", None, "n")]
    new = spark.createDataFrame(rows, SCHEMA)
    got = {(r.part, r.id): r for r in refresh_table(new, path, ["part", "id"], ["part"]).collect()}
    assert set(got) == {("x", "1"), ("z", "1")}
    assert got["x", "1"].change == "changed" and got["x", "1"].changed_columns == ["a", "b"] and got["x", "1"].b == "c"
    assert got["z", "1"].change == "added" and got["z", "1"].changed_columns is None
    after = _files(path)
    assert after["part=y"] == before["part=y"] and after["part=7"] == before["part=7"] and not after["part=x"] & before["part=x"]
    assert sorted(map(str, map(tuple, spark.read.schema(SCHEMA).parquet(path).select("part", "id", "a", "b").collect()))) == sorted(map(str, rows))
    assert refresh_table(new, path, ["part", "id"], ["part"]).isEmpty()
    assert _files(path) == after


def test_table_without_rows_is_filled(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.createDataFrame([], SCHEMA), path, ["part"])
    new = spark.createDataFrame([("x", "1", 1, None)], SCHEMA)
    assert [r.change for r in refresh_table(new, path, ["part", "id"], ["part"]).collect()] == ["added"]
    assert spark.read.parquet(path).count() == 1


def test_model_tables_end_as_a_full_build(spark, data_root, tmp_path):
    folder, tables = f"{data_root}/sf0.01", str(tmp_path / "tables")
    changes = cohort.refresh_model_tables(spark, folder, tables_dir=tables)
    kinds = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    assert kinds["added"] > 0 and kinds["changed"] > 0
    whole = cohort.build_model_table(spark, folder, "T1W", "v1")
    stored = spark.read.parquet(tables).where("modality = 'T1W' and version = 'v1'").select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    listing = spark.read.parquet(f"{folder}/file_listing.parquet").where(F.col("path").rlike("^images/.*/image.nii.gz$"))
    late = listing.where("modified_at >= timestamp'2025-07-01 00:00:00Z'").count()
    assert kinds["added"] == late
    assert cohort.refresh_model_tables(spark, folder, tables_dir=tables).isEmpty()
