"""Explicit schemas of the study's raw tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over every
file and pins column types, so a dirty export cannot silently change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLINICAL_CATEGORIES = [
    "geslacht",
    "pres_sympt",
    "path_fract",
    "location_extremity_no_extremity",
    "loc_prim_code",
    "diagnosis_high",
    "distant_meta_pres",
    "size_primary_tumor",
    "ctx_pre_op_new",
]

SPLIT_FOLDS = 20

SCHEMAS: dict[str, T.StructType] = {
    "clinical_raw": _struct(
        ("pat_nr", S),
        ("age_start", S),
        *[(c, S) for c in CLINICAL_CATEGORIES],
        ("huvos", S),
        ("remarks", S),
        ("exported_at", TS),
    ),
    "id_lookup": _struct(("original_patientid", S), ("trial_patientid", L), ("assigned_at", TS)),
    "scan_inclusion": _struct(
        ("subject", S), ("session", S), ("scan", S), ("modality", S), ("included", S), ("listed_at", TS)
    ),
    "acquisition": _struct(
        ("subject", S),
        ("experiment", S),
        ("scan", S),
        ("manufacturer", S),
        ("model_name", S),
        ("slice_thickness", D),
        ("repetition_time_ms", D),
        ("echo_time_ms", D),
        ("inversion_time_ms", D),
        ("tesla", D),
    ),
    "file_listing": _struct(("path", S), ("size_bytes", L), ("modified_at", TS)),
    "edit_logs": _struct(
        ("log_path", S),
        ("subject", S),
        ("session", S),
        ("saved_at", TS),
        ("entries", T.ArrayType(_struct(("action", S), ("filename", S), ("is_final", B)))),
    ),
    "split_sheet": _struct(
        ("sheet", S),
        ("row_nr", L),
        *[(f"{role}_{f}", S) for f in range(SPLIT_FOLDS) for role in ("train", "test")],
    ),
    "radiomics": _struct(
        ("image_id", S), ("modality", S), ("version", S), ("family", S), ("feature", S), ("value", D)
    ),
    "fold_results": _struct(
        ("experiment", S),
        ("task", S),
        ("fold", I),
        ("pids", T.ArrayType(S)),
        ("y_truths", T.ArrayType(D)),
        ("y_scores", T.ArrayType(D)),
        ("y_predictions", T.ArrayType(L)),
        ("y_class_scores", T.ArrayType(T.ArrayType(D))),
        ("saved_at", TS),
    ),
    "perf_reports": _struct(
        ("experiment", S),
        ("method", S),
        ("saved_at", TS),
        ("statistics", T.MapType(S, S)),
        ("always_right", T.MapType(S, L)),
        ("always_wrong", T.MapType(S, L)),
        ("percentages", T.MapType(S, S)),
        ("times_in_test", T.MapType(S, L)),
        ("roc_fpr", S),
        ("roc_tpr", S),
    ),
    "volume_headers": _struct(
        ("volume_id", L),
        ("subject", S),
        ("session", S),
        ("version", S),
        ("path", S),
        ("shape", T.ArrayType(I)),
        ("spacing", T.ArrayType(D)),
        ("affine", T.ArrayType(D)),
        ("error", S),
    ),
    "mask_voxels": _struct(("volume_id", L), ("i", I), ("j", I), ("k", I), ("value", I)),
    "prompt_headers": _struct(
        ("volume_id", L), ("subject", S), ("session", S), ("path", S), ("shape", T.ArrayType(I)), ("spacing", T.ArrayType(D)), ("affine", T.ArrayType(D)), ("error", S)
    ),
    "prompt_voxels": _struct(("volume_id", L), ("i", I), ("j", I), ("k", I), ("value", I)),
    "perfusion_labels": _struct(("row_nr", L), ("subject", S), ("perfusion_label", S), ("measured_at", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<data_dir>/<name>.parquet`` with its schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
