"""Split-sheet jobs: align folds to available images, overfit-check splits and
label balance per fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import catalog as cat
from cohortlens.operators import clinical as clin
from cohortlens.operators import splits as sp
from cohortlens.plans.cohort import cohort
from cohortlens.sources.sinks import write_table
from cohortlens.sources.splits import long_splits, split_columns, splits_to_wide
from cohortlens.sources.tables import read_table


def align_experiment_splits(
    spark: SparkSession, data_dir: str, modality: str = "T1W", version: str = "v1", out_dir: str | None = None
) -> DataFrame:
    """Long image-level splits for one modality and mask version. With
    ``out_dir`` it also writes missing-subject counts and the wide sheet."""
    splits = long_splits(read_table(spark, data_dir, "split_sheet"))
    catalog = cat.build_image_catalog(read_table(spark, data_dir, "file_listing"), [modality], [version])
    aligned = sp.align_splits(splits, catalog)
    if out_dir:
        written = write_table(aligned, f"{out_dir}/splits_long", ["sheet"])
        write_table(sp.missing_subjects(splits, catalog), f"{out_dir}/missing_subjects")
        write_table(splits_to_wide(written, id_col="image_id"), f"{out_dir}/splits_wide")
        return written.select(*aligned.columns)
    return aligned


def build_subject_experiments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subject-level experiment input for every modality and mask version: the
    folds of available subjects with clinical features and response label. With
    ``out_dir`` it also writes the features with and without label, the padded
    wide sheets, and how many subjects of each fold are available or missing."""
    splits = long_splits(read_table(spark, data_dir, "split_sheet"))
    catalog = cat.build_image_catalog(read_table(spark, data_dir, "file_listing"), cat.MODALITIES, cat.VERSIONS)
    clinical = clin.model_clinical(read_table(spark, data_dir, "clinical_raw"), read_table(spark, data_dir, "id_lookup"))
    folds = sp.subject_folds(splits, catalog)
    out = folds.join(clinical, "subject_id", "left").select(*folds.columns, "age", *clin.MODEL_CATEGORIES, "label")
    if out_dir:
        place, column = ["modality", "version"], ["sheet", "fold", "role"]
        features = catalog.select(*place, "subject_id").distinct().join(clinical, "subject_id", "left")
        write_table(features, f"{out_dir}/features_labelled", place)
        write_table(features.drop("label"), f"{out_dir}/features", place)
        written = write_table(out, f"{out_dir}/subject_folds", place).select(*out.columns)
        write_table(splits_to_wide(written, "subject_id", keys=(*place, "sheet")), f"{out_dir}/splits_wide", place)
        listed = cat.modality_versions(splits.groupBy(*column).agg(F.count_distinct("id").alias("n_listed")))
        found = written.groupBy(*place, *column).agg(F.count("*").alias("n_available"))
        report = listed.join(found, [*place, *column], "left").fillna(0, ["n_available"])
        write_table(report.withColumn("n_missing", F.col("n_listed") - F.col("n_available")), f"{out_dir}/available_subjects")
        return written
    return out


def resubstitution_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.resubstitution_splits(long_splits(read_table(spark, data_dir, "split_sheet")))


def split_label_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    sheet = read_table(spark, data_dir, "split_sheet")
    labels = clin.subject_labels(cohort(spark, data_dir))
    bal = sp.split_label_balance(long_splits(sheet), split_columns(sheet), labels)
    if out_dir:
        write_table(sp.label_balance_overall(bal), f"{out_dir}/label_balance_summary")
        return write_table(bal, f"{out_dir}/label_balance")
    return bal
