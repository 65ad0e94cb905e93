"""Writing tables out in their file formats and reading them back gives the
same tables; the files are written from the test data itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.sources import predictions as pr
from cohortlens.sources import reports as rp
from cohortlens.sources.records import MissingColumnsError, read_records
from cohortlens.sources.tables import SCHEMAS, read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_semicolon_records_round_trip(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/sf0.01", "clinical_raw").drop("remarks", "exported_at")
    raw = raw.select([F.regexp_replace(c, "[;\\n\\r\"]", " ").alias(c) for c in raw.columns])
    out = str(tmp_path / "exports")
    raw.repartition(3).write.option("header", True).option("sep", ";").option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(out)
    schema = SCHEMAS["clinical_raw"]
    schema = type(schema)([f for f in schema.fields if f.name not in ("remarks", "exported_at")])
    back = read_records(spark, out, schema, sep=";", required=["pat_nr", "huvos"])
    assert back.select("source_path").distinct().count() == 3
    def norm(df):
        return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])

    assert _rows(norm(back), raw.columns) == _rows(norm(raw), raw.columns)
    with pytest.raises(MissingColumnsError):
        read_records(spark, out, schema, sep=";", required=["pat_nr", "no_such_column"])


def test_prediction_and_report_documents_round_trip(spark, data_root, tmp_path):
    folds = read_table(spark, f"{data_root}/sf0.01", "fold_results")
    folds.write.json(str(tmp_path / "folds"))
    back = pr.read_prediction_documents(spark, str(tmp_path / "folds"))
    cols = ["experiment", "task", "fold", "pos", "image_id", "truth", "score", "prediction"]
    assert _rows(pr.flatten_predictions(back), cols) == _rows(pr.flatten_predictions(folds), cols)
    reports = read_table(spark, f"{data_root}/sf0.01", "perf_reports")
    reports.write.json(str(tmp_path / "reports"))
    rb = rp.read_report_documents(spark, str(tmp_path / "reports"))
    mcols = ["experiment", "method", "metric", "mean", "lo", "hi"]
    assert _rows(rp.report_metrics(rb), mcols) == _rows(rp.report_metrics(reports), mcols)


def test_exports_with_columns_in_any_order(spark, tmp_path):
    from cohortlens.plans.cohort import ingest_clinical_exports

    # Made-up exports: two orders of columns, and one file without an export time.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('pat_nr;exported_at;remarks;extra\n1;2020-01-02 03:04:05.000006;" a ""b"";\\c\r\nd ";x\n', newline="")
    (tmp_path / "in" / "b.csv").write_text("huvos;exported_at;pat_nr\nGood;2021-01-01 00:00:00;2\n;2021-01-01 00:00:00;3\n")
    (tmp_path / "in" / "c.csv").write_text("pat_nr;huvos\n4;Good\n")
    out = str(tmp_path / "out")
    rows = {r.pat_nr: r for r in ingest_clinical_exports(spark, str(tmp_path / "in"), out).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].remarks == ' a "b";\\c\r\nd ' and rows["1"].exported_at.microsecond == 6 and rows["1"].huvos is None
    assert rows["2"].huvos == "Good" and rows["3"].huvos is None and rows["2"].source_file.endswith("b.csv")
    assert [(r.file[-5:], r.missing) for r in spark.read.parquet(f"{out}/rejected_files").collect()] == [("c.csv", ["exported_at"])]
