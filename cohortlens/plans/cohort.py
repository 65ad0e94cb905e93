"""Cohort-building jobs: read the raw tables under ``data_dir`` and return the
cohort, catalog and split tables. Where an ``out_dir`` is given the job also
writes its tables there and returns the written result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import response_text, strip_ws, subject_of, vendor_name
from cohortlens.operators import attrition
from cohortlens.operators import catalog as cat
from cohortlens.operators import clinical as clin
from cohortlens.session import path_exists, scratch_path
from cohortlens.sources.records import read_accepted
from cohortlens.sources.sinks import refresh_table, write_table
from cohortlens.sources.tables import CLINICAL_CATEGORIES, SCHEMAS, read_table


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return clin.prepare_clinical_cohort(
        read_table(spark, data_dir, "clinical_raw"),
        read_table(spark, data_dir, "id_lookup"),
        read_table(spark, data_dir, "scan_inclusion"),
    )


def prepare_clinical_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned cohort table, one row per (subject, pat_nr). With ``out_dir``
    it writes the cohort and its category-to-code mapping."""
    df = cohort(spark, data_dir)
    if out_dir:
        mapping = clin.encode_categories(df, list(clin.COHORT_CATEGORIES), trim=False)
        write_table(mapping, f"{out_dir}/category_codes")
        return write_table(df, f"{out_dir}/cohort")
    return df


def ingest_clinical_exports(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Clinical export files (fields parted by ``;``, columns in any order) as
    one typed table with ``source_file``. Files without patient number or export
    time are left out. With ``out_dir`` the table is written, and beside it the
    rejected files with the columns they lack."""
    rows, rejected = read_accepted(spark, paths, SCHEMAS["clinical_raw"], ";", ["pat_nr", "exported_at"], multi_line=True)
    rows = rows.withColumnRenamed("source_path", "source_file")
    if out_dir:
        write_table(spark.createDataFrame(rejected, "file string, missing array<string>"), f"{out_dir}/rejected_files")
        return write_table(rows, f"{out_dir}/clinical_exports")
    return rows


def assign_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return clin.assign_age_bands(read_table(spark, data_dir, "clinical_raw"))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "clinical_raw")
    return clin.encode_categories(raw, [*CLINICAL_CATEGORIES, "huvos"], trim=False)


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.build_image_catalog(read_table(spark, data_dir, "file_listing"))


def build_image_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog of image folders; with ``out_dir`` it is written partitioned by
    modality and version, with the count of images without a mask."""
    df = image_catalog(spark, data_dir)
    if out_dir:
        write_table(images_without_mask(df), f"{out_dir}/images_without_mask")
        return write_table(df, f"{out_dir}/catalog", partition_by=["modality", "version"])
    return df


def images_without_mask(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("modality", "version").agg(F.count_if(F.col("mask_path").isNull()).alias("n_without_mask"))


def merge_scan_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Included scans left-joined to scanner settings with normalised vendor.
    With ``out_dir`` the table is written, with how many rows found settings."""
    scans = clin.included_scans(read_table(spark, data_dir, "scan_inclusion"))
    acq = read_table(spark, data_dir, "acquisition").withColumnRenamed("experiment", "session")
    merged = scans.join(acq, ["subject", "session", "scan"], "left").select(
        "subject",
        "session",
        "scan",
        "modality",
        vendor_name("manufacturer").alias("vendor"),
        "manufacturer",
        "tesla",
        "slice_thickness",
        "repetition_time_ms",
        "echo_time_ms",
    )
    if out_dir:
        written = write_table(merged, f"{out_dir}/merged_metadata")
        write_table(join_coverage(written), f"{out_dir}/metadata_coverage")
        return written
    return merged


def join_coverage(merged: DataFrame) -> DataFrame:
    """Rows with a non-null manufacturer out of all merged rows."""
    return merged.agg(
        F.count_if(F.col("manufacturer").isNotNull()).alias("n_matched"), F.count(F.lit(1)).alias("n_rows")
    )


def staging_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Image and mask pairs to transfer, ready or failed. With ``out_dir`` the
    manifest and its counts per modality and version are written."""
    df = cat.staging_manifest(read_table(spark, data_dir, "file_listing"))
    if out_dir:
        write_table(cat.manifest_counts(df), f"{out_dir}/manifest_counts")
        return write_table(df, f"{out_dir}/manifest", partition_by=["modality", "version"])
    return df


def complete_modality_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.complete_modality_cohort(read_table(spark, data_dir, "file_listing"))


def number_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.number_scans(read_table(spark, data_dir, "scan_inclusion"))


def reconcile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.reconcile_ids(read_table(spark, data_dir, "scan_inclusion"), image_catalog(spark, data_dir))


def cohort_labels_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = clin.subject_labels(cohort(spark, data_dir))
    return cat.cohort_labels_by_image(image_catalog(spark, data_dir), labels)


def build_model_table(
    spark: SparkSession, data_dir: str, modality: str = "T1W", version: str = "v1", out_dir: str | None = None
) -> DataFrame:
    """Per-image model table of one modality and mask version: clinical
    features and the response label; images without a record keep nulls."""
    listing = read_table(spark, data_dir, "file_listing")
    images = cat.build_image_catalog(listing, [modality], [version]).select("image_id", "subject_id")
    clinical = clin.model_clinical(read_table(spark, data_dir, "clinical_raw"), read_table(spark, data_dir, "id_lookup"))
    df = images.join(clinical, "subject_id", "left").select(
        "image_id", "subject_id", "age", *clin.MODEL_CATEGORIES, "label"
    )
    if out_dir:
        return write_table(df, f"{out_dir}/model_table/modality={modality}/version={version}")
    return df


def refresh_model_tables(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01 00:00:00+00:00", tables_dir: str | None = None) -> DataFrame:
    """Bring the model tables of all modalities and mask versions up to date with
    newly arrived exports and files; returns every row added or changed.

    The tables lie in ``tables_dir``, partitioned by modality and version. Where
    there are none yet (or no folder is named), they are first written as they
    stood before ``cutoff``. Refreshing again without new data changes nothing."""
    listing, raw, lookup = (read_table(spark, data_dir, t) for t in ("file_listing", "clinical_raw", "id_lookup"))
    tables_dir = tables_dir or scratch_path(spark, "model-tables")
    places = ["modality", "version"]

    def state(listing: DataFrame, raw: DataFrame, lookup: DataFrame) -> DataFrame:
        images = cat.build_image_catalog(listing).select(*places, "image_id", "subject_id")
        return images.join(clin.model_clinical(raw, lookup), "subject_id", "left").select(
            *places, "image_id", "subject_id", "age", *clin.MODEL_CATEGORIES, "label"
        )

    if not path_exists(spark, f"{tables_dir}/_SUCCESS"):
        before = F.lit(cutoff).cast("timestamp")
        old = state(listing.where(F.col("modified_at") < before), raw.where(F.col("exported_at") < before), lookup.where(F.col("assigned_at") < before))
        write_table(old, tables_dir, places)
    return refresh_table(state(listing, raw, lookup), tables_dir, [*places, "image_id"], places)


def cohort_attrition(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Patients left after each selection step, from the clinical export to a
    labelled image with a mask, per modality: the numbers of a flow diagram."""
    patients = clin.latest_exports(clin.used_columns(read_table(spark, data_dir, "clinical_raw"))).select("pat_nr", response_text("huvos").alias("response"))
    catalog = cat.build_image_catalog(read_table(spark, data_dir, "file_listing"), cat.MODALITIES, [version])
    subjects = clin.subject_map(read_table(spark, data_dir, "id_lookup"))
    return attrition.cohort_attrition(patients, subjects, read_table(spark, data_dir, "scan_inclusion"), catalog, cat.MODALITIES)


def build_perfusion_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All images of the subjects on the perfusion list with clinical features
    and the perfusion label (0, 1 or null) of the subject's first row there.
    With ``out_dir`` the dataset is written by modality and version, and beside
    it the listed subjects that have no image."""
    first = read_table(spark, data_dir, "perfusion_labels").groupBy(F.col("subject").alias("subject_id")).agg(F.min_by(F.struct("perfusion_label"), "row_nr").alias("r"))
    text = strip_ws("r.perfusion_label")
    listed = first.select("subject_id", F.when(text.isin("0", "1"), text.cast("int")).alias("perfusion_label"))
    images = cat.build_image_catalog(read_table(spark, data_dir, "file_listing"), cat.MODALITIES, cat.VERSIONS).select("modality", "version", "image_id", "subject_id")
    clinical = clin.model_clinical(read_table(spark, data_dir, "clinical_raw"), read_table(spark, data_dir, "id_lookup")).drop("label")
    out = images.join(listed, "subject_id").join(clinical, "subject_id", "left").select(
        "modality", "version", "image_id", "subject_id", "age", *clin.MODEL_CATEGORIES, "perfusion_label"
    )
    if out_dir:
        places = cat.modality_versions(listed.select("subject_id"))
        write_table(places.join(images, ["modality", "version", "subject_id"], "left_anti"), f"{out_dir}/perfusion_without_images")
        return write_table(out, f"{out_dir}/perfusion", ["modality", "version"]).select(*out.columns)
    return out


def subset_by_age(spark: SparkSession, data_dir: str, band: str = "AYA", out_dir: str | None = None) -> DataFrame:
    """Catalog restricted to cohort subjects of one age band; with
    ``out_dir`` the restricted splits, labels and features are written."""
    co = cohort(spark, data_dir).withColumn("band", clin.age_band("age"))
    subjects = co.where(F.col("band") == band).select(F.col("subject").alias("subject_id")).distinct()
    return _restrict(spark, data_dir, subjects, out_dir)


def subset_by_subtype(
    spark: SparkSession, data_dir: str, column: str = "diagnosis", code: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Catalog restricted to subjects whose cleaned ``column`` value has the
    given code (rank among the cohort's sorted distinct values)."""
    if code is None:
        code = 1 if column == "diagnosis" else 2
    co = cohort(spark, data_dir)
    mapping = clin.encode_categories(co, [column], trim=False).where(F.col("code") == code)
    subjects = (
        co.join(mapping.select(F.col("value").alias(column)), column, "left_semi")
        .select(F.col("subject").alias("subject_id"))
        .distinct()
    )
    return _restrict(spark, data_dir, subjects, out_dir)


def _restrict(spark: SparkSession, data_dir: str, subjects: DataFrame, out_dir: str | None) -> DataFrame:
    catalog = cat.catalog_with_mask_flag(image_catalog(spark, data_dir))
    images = catalog.join(subjects, "subject_id", "left_semi").select(*catalog.columns)
    if out_dir:
        from cohortlens.sources.splits import long_splits

        splits = long_splits(read_table(spark, data_dir, "split_sheet"))
        write_table(splits.join(subjects.withColumnRenamed("subject_id", "id"), "id", "left_semi"), f"{out_dir}/splits")
        labels = clin.subject_labels(cohort(spark, data_dir)).withColumnRenamed("subject", "subject_id")
        write_table(labels.join(subjects, "subject_id", "left_semi"), f"{out_dir}/labels")
        feats = read_table(spark, data_dir, "radiomics").withColumn("subject_id", subject_of("image_id"))
        write_table(feats.join(subjects, "subject_id", "left_semi"), f"{out_dir}/features", ["modality", "version"])
        return write_table(images, f"{out_dir}/catalog", ["modality", "version"])
    return images

