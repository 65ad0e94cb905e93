"""Cohort building from raw clinical exports.

Raw exports hold one row per export of a patient; a patient may be exported
again later with changed values, and exact copies occur. These operators
collapse that history with aggregations (partial per partition, so a
patient with many exports never sits in one task alone), pseudonymise
patients through the id lookup and keep subjects with an included scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    category,
    decimal_comma,
    is_yes,
    response_label,
    response_text,
    study_subject,
    truncated_int,
)

# Output name of each cohort category and the raw export column it comes from.
COHORT_CATEGORIES = {
    "sex": "geslacht",
    "pres_sympt": "pres_sympt",
    "location": "location_extremity_no_extremity",
    "site": "loc_prim_code",
    "diagnosis": "diagnosis_high",
    "metastasis": "distant_meta_pres",
    "tumor_size": "size_primary_tumor",
    "chemo": "ctx_pre_op_new",
}

# Features of the per-image model table (a subset of the cohort categories).
MODEL_CATEGORIES = ["sex", "pres_sympt", "location", "diagnosis", "metastasis", "tumor_size"]

# Age bands: upper edges (exclusive) and names; the last band is open.
AGE_EDGES = [16.0, 40.0]
AGE_BANDS = ["Children", "AYA", "Older Adults"]


def latest_exports(raw: DataFrame) -> DataFrame:
    """One row per ``pat_nr``: the latest export; among different rows saved
    at that time the smallest ``huvos``, then ``age_start`` (nulls first).

    Implemented as ``min_by`` over an ordering struct, which Spark aggregates
    partially before the shuffle.
    """
    cols = [c for c in raw.columns if c != "pat_nr"]
    order = F.struct(
        (-F.unix_micros("exported_at")).alias("t"),
        F.col("huvos").alias("h"),
        F.col("age_start").alias("a"),
        # remaining columns only make the pick deterministic
        *[F.col(c).alias(f"r{i}") for i, c in enumerate(cols) if c not in ("exported_at", "huvos", "age_start")],
    )
    picked = raw.groupBy("pat_nr").agg(F.min_by(F.struct(*cols), order).alias("r"))
    return picked.select("pat_nr", "r.*")


def subject_map(lookup: DataFrame) -> DataFrame:
    """Distinct ``(pat_nr, subject)`` pairs from the id lookup."""
    return (
        lookup.select(
            F.col("original_patientid").alias("pat_nr"),
            study_subject("trial_patientid").alias("subject"),
        )
        .where(F.col("pat_nr").isNotNull() & F.col("subject").isNotNull())
        .distinct()
    )


def included_subjects(inclusion: DataFrame) -> DataFrame:
    """Subjects with at least one scan marked included."""
    return inclusion.where(is_yes("included")).select("subject").distinct()


def included_scans(inclusion: DataFrame) -> DataFrame:
    """Distinct included ``(subject, session, scan, modality)``."""
    return inclusion.where(is_yes("included")).select("subject", "session", "scan", "modality").distinct()


# Raw export columns the cohort uses; free-text remarks are never read.
USED_RAW_COLUMNS = ["pat_nr", "age_start", *COHORT_CATEGORIES.values(), "huvos", "exported_at"]


def used_columns(raw: DataFrame) -> DataFrame:
    """Project the raw export to the columns the cohort needs before any
    aggregation, so the scan never reads the long free-text columns."""
    return raw.select(*USED_RAW_COLUMNS)


def clean_clinical(latest: DataFrame, blank_as: str | None = "unknown") -> DataFrame:
    """Typed clinical record: integer age, cleaned categories, response."""
    return latest.select(
        "pat_nr",
        truncated_int(decimal_comma("age_start")).alias("age"),
        *[category(raw, blank_as).alias(name) for name, raw in COHORT_CATEGORIES.items()],
        response_text("huvos").alias("response"),
    )


def prepare_clinical_cohort(raw: DataFrame, lookup: DataFrame, inclusion: DataFrame) -> DataFrame:
    """Cohort table: one row per ``(subject, pat_nr)`` of included subjects."""
    clean = clean_clinical(latest_exports(used_columns(raw)))
    mapped = clean.join(subject_map(lookup), "pat_nr")
    kept = mapped.join(included_subjects(inclusion), "subject", "left_semi")
    return kept.select("subject", "pat_nr", "age", *COHORT_CATEGORIES, "response")


def subject_labels(cohort: DataFrame) -> DataFrame:
    """One label per subject (1 poor, 0 good). Subjects whose patients carry
    conflicting labels, or no label, are dropped."""
    lab = cohort.select("subject", response_label("response").alias("label")).where(F.col("label").isNotNull())
    return (
        lab.groupBy("subject")
        .agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("subject", F.col("lo").alias("label"))
    )


def response_labels(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The label of every subject with a response, whether or not any of its
    scans is included."""
    return subject_labels(clean_clinical(latest_exports(used_columns(raw))).join(subject_map(lookup), "pat_nr"))


def age_band(age: str, edges: list[float] = AGE_EDGES, names: list[str] = AGE_BANDS):
    """Band of a numeric age; null age gives null."""
    a = F.col(age)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, name in zip(edges, names):
        expr = expr.when(a < edge, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def assign_age_bands(raw: DataFrame) -> DataFrame:
    """Every raw export row with its unrounded age and age band."""
    aged = raw.select("pat_nr", "exported_at", decimal_comma("age_start").alias("age"))
    return aged.withColumn("band", age_band("age"))


def encode_categories(df: DataFrame, columns: list[str], blank_as: str = "unknown", trim: bool = False) -> DataFrame:
    """Mapping ``(column_name, value, code)``: each column's distinct values
    in binary string order get codes 0, 1, 2, ...

    The distinct values are tiny next to the rows, so the window over each
    column's values runs on the deduplicated set only.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), category(c, blank_as, trim).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    distinct = stacked.distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, mapping: DataFrame, columns: list[str], suffix: str = "_num") -> DataFrame:
    """Add ``<col><suffix>`` integer codes by joining the (small) mapping."""
    out = df
    for c in columns:
        m = mapping.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(m, c, "left")
    return out


def model_clinical(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-subject clinical values for the model table: latest export per
    patient, blank categories as null, label 0 good / 1 poor; when several
    patients map to one subject the smallest ``pat_nr`` wins."""
    clean = clean_clinical(latest_exports(used_columns(raw)), blank_as=None)
    mapped = clean.join(subject_map(lookup), "pat_nr")
    vals = ["age", *MODEL_CATEGORIES, "response"]
    picked = mapped.groupBy("subject").agg(F.min_by(F.struct(*vals), F.col("pat_nr")).alias("r"))
    return picked.select(
        F.col("subject").alias("subject_id"),
        *[F.col(f"r.{c}").alias(c) for c in ["age", *MODEL_CATEGORIES]],
        response_label(F.col("r.response")).alias("label"),
    )


SUBGROUPS = ["sex", "location", "diagnosis", "metastasis", "tumor_size"]


def subject_attributes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per subject the categories by which patients differ and the band of the
    unrounded age, from the clinical record that the model table uses."""
    latest = latest_exports(used_columns(raw))
    ages = latest.select("pat_nr", decimal_comma("age_start").alias("_age")).join(subject_map(lookup), "pat_nr")
    first = ages.groupBy(F.col("subject").alias("subject_id")).agg(F.min_by("_age", "pat_nr").alias("_age"))
    banded = first.select("subject_id", age_band("_age").alias("age_band"))
    return model_clinical(raw, lookup).select("subject_id", *SUBGROUPS).join(banded, "subject_id")
