"""Image catalog operators over the file listing.

The listing names every file of the image tree
(``images/<modality>/<version>/<image_id>/<file>``) and of the annotation
tree (``annotations/<subject>/<session>/<stage>/<file>``). Paths are parsed
once with regular expressions; each image folder then collapses to one row
with a single aggregation, which Spark combines partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_yes, subject_of
from cohortlens.functions.positions import numbered

IMAGE_FILE = "image.nii.gz"
MASK_FILE = "mask.nii.gz"
MODALITIES = ["T1W", "T1W_FS_C", "T2W_FS"]
VERSIONS = ["v0", "v1", "v9"]

_IMAGE_RE = r"^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"


def image_files(listing: DataFrame) -> DataFrame:
    """Files of the image tree as ``(modality, version, image_id, file,
    path, modified_at)``; other layouts are dropped."""
    p = F.col("path")
    parsed = listing.where(p.rlike(_IMAGE_RE)).select(
        F.regexp_extract(p, _IMAGE_RE, 1).alias("modality"),
        F.regexp_extract(p, _IMAGE_RE, 2).alias("version"),
        F.regexp_extract(p, _IMAGE_RE, 3).alias("image_id"),
        F.regexp_extract(p, _IMAGE_RE, 4).alias("file"),
        p.alias("path"),
        F.col("modified_at"),
    )
    return parsed


def image_folders(listing: DataFrame, modalities: list[str] | None = None, versions: list[str] | None = None) -> DataFrame:
    """One row per image folder with its image and mask paths (either may be
    null) and the latest modification time of those two files."""
    files = image_files(listing)
    if modalities is not None:
        files = files.where(F.col("modality").isin(modalities))
    if versions is not None:
        files = files.where(F.col("version").isin(versions))
    is_img = F.col("file") == IMAGE_FILE
    is_mask = F.col("file") == MASK_FILE
    return files.groupBy("modality", "version", "image_id").agg(
        F.max(F.when(is_img, F.col("path"))).alias("image_path"),
        F.max(F.when(is_mask, F.col("path"))).alias("mask_path"),
        F.max(F.when(is_img | is_mask, F.col("modified_at"))).alias("modified_at"),
    )


def build_image_catalog(listing: DataFrame, modalities: list[str] | None = None, versions: list[str] | None = None) -> DataFrame:
    """Catalog rows ``(modality, version, image_id, subject_id, image_path,
    mask_path)`` for folders holding ``image.nii.gz``."""
    f = image_folders(listing, modalities, versions).where(F.col("image_path").isNotNull())
    return f.select(
        "modality", "version", "image_id", subject_of("image_id").alias("subject_id"), "image_path", "mask_path"
    )


def catalog_with_mask_flag(catalog: DataFrame) -> DataFrame:
    return catalog.select("modality", "version", "image_id", "subject_id", F.col("mask_path").isNotNull().alias("has_mask"))


def staging_manifest(listing: DataFrame, modalities: list[str] = MODALITIES, versions: list[str] = VERSIONS) -> DataFrame:
    """Transfer manifest: every image folder of the requested modalities and
    versions, ready when both image and mask exist."""
    f = image_folders(listing, modalities, versions)
    ready = F.col("image_path").isNotNull() & F.col("mask_path").isNotNull()
    return f.select(
        "modality",
        "version",
        "image_id",
        F.col("image_path").alias("image_src"),
        F.col("mask_path").alias("mask_src"),
        F.when(ready, F.lit("ready")).otherwise(F.lit("failed")).alias("status"),
        F.when(ready, F.concat_ws("/", "modality", "version", "image_id", F.lit(""))).alias("target"),
    )


def manifest_counts(manifest: DataFrame) -> DataFrame:
    """Ready and failed counts per modality and version."""
    return manifest.groupBy("modality", "version").agg(
        F.count_if(F.col("status") == "ready").alias("n_ready"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
    )


def modality_versions(df: DataFrame, modalities: list[str] = MODALITIES, versions: list[str] = VERSIONS) -> DataFrame:
    """Every row of ``df`` once for each modality and version."""
    return df.withColumn("modality", F.explode(F.lit(modalities))).withColumn("version", F.explode(F.lit(versions)))


def extract_roster(
    catalog: DataFrame,
    roster: DataFrame,
    existing: DataFrame,
    modalities: list[str] = MODALITIES,
    versions: list[str] = VERSIONS,
) -> DataFrame:
    """Images of roster subjects per modality and version, marked ``new`` or
    ``present`` (already in ``existing``), plus a ``missing`` row for each
    roster subject, modality and version without an image.

    The modality-version grid is a short parameter list, expanded per
    roster subject with ``explode`` rather than a join."""
    grid = F.array(*[F.struct(F.lit(m).alias("modality"), F.lit(v).alias("version")) for m in modalities for v in versions])
    wanted = roster.select("subject").distinct().select("subject", F.explode(grid).alias("g")).select(
        "subject", "g.modality", "g.version"
    )
    cat = catalog.select(F.col("subject_id").alias("subject"), "modality", "version", "image_id")
    have = existing.select("image_id").distinct().withColumn("_present", F.lit(True))
    found = (
        cat.join(wanted, ["subject", "modality", "version"], "left_semi")
        .join(have, "image_id", "left")
        .select(
            "subject",
            "modality",
            "version",
            "image_id",
            F.when(F.col("_present"), F.lit("present")).otherwise(F.lit("new")).alias("status"),
        )
    )
    missing = wanted.join(cat, ["subject", "modality", "version"], "left_anti").select(
        "subject", "modality", "version", F.lit(None).cast("string").alias("image_id"), F.lit("missing").alias("status")
    )
    return found.unionByName(missing)


def complete_modality_cohort(listing: DataFrame, modalities: list[str] = MODALITIES, version: str = "v1") -> DataFrame:
    """Relational division: subjects with an image and a mask in every
    requested modality, with their qualifying images keyed per modality."""
    q = (
        image_folders(listing, modalities, [version])
        .where(F.col("image_path").isNotNull() & F.col("mask_path").isNotNull())
        .select("modality", "image_id", subject_of("image_id").alias("subject_id"))
    )
    full = (
        q.groupBy("subject_id")
        .agg(F.count_distinct("modality").alias("_k"))
        .where(F.col("_k") == len(set(modalities)))
        .select("subject_id")
    )
    kept = q.join(full, "subject_id", "left_semi").withColumn("_key", F.concat_ws("_", "image_id", "modality"))
    w = Window.partitionBy("_key").orderBy("image_id", "modality")
    rn = F.row_number().over(w)
    return kept.select(
        "subject_id",
        "modality",
        "image_id",
        F.when(rn == 1, F.col("_key")).otherwise(F.concat(F.col("_key"), F.lit("_"), (rn - 1).cast("string"))).alias("row_key"),
    )


def number_scans(inclusion: DataFrame) -> DataFrame:
    """Number each subject's included scans per modality by session and scan.

    The numbering is split by session first, so a subject with a very large
    number of scans is numbered across many tasks."""
    scans = inclusion.where(is_yes("included")).select("subject", "session", "scan", "modality").distinct()
    out = numbered(scans, ["subject", "modality"], "session", ["scan"], name="n")
    return out.select(
        "subject",
        "session",
        "scan",
        "modality",
        F.col("n").cast("int").alias("n"),
        F.concat(F.col("subject"), F.lit("_"), F.format_string("%02d", F.col("n"))).alias("image_id"),
    )


def reconcile_ids(inclusion: DataFrame, catalog: DataFrame) -> DataFrame:
    """Subjects expected (an included scan) or present in the catalog, per
    modality and version of the catalog, found on one side only."""
    expected = inclusion.where(is_yes("included")).select("subject").distinct()
    present = catalog.select("modality", "version", F.col("subject_id").alias("subject")).distinct()
    # The catalog's modality-version pairs (a handful, fixed by the folder
    # layout) as one array row attached to every expected subject.
    pairs = catalog.agg(F.collect_set(F.struct("modality", "version")).alias("_pairs")).withColumn("_one", F.lit(1))
    exp_grid = (
        expected.withColumn("_one", F.lit(1))
        .join(F.broadcast(pairs), "_one")
        .select("subject", F.explode("_pairs").alias("p"))
        .select("subject", "p.modality", "p.version")
    )
    exp_only = exp_grid.join(present, ["modality", "version", "subject"], "left_anti").withColumn(
        "side", F.lit("expected_only")
    )
    pres_only = present.join(expected, "subject", "left_anti").withColumn("side", F.lit("present_only"))
    return exp_only.select("modality", "version", "subject", "side").unionByName(
        pres_only.select("modality", "version", "subject", "side")
    )


def cohort_labels_by_image(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Images and distinct subjects per modality, version and label
    (``0``, ``1`` or ``unlabelled``)."""
    lab = labels.select(F.col("subject").alias("subject_id"), F.col("label").cast("string").alias("label"))
    j = catalog.join(lab, "subject_id", "left").withColumn("label", F.coalesce("label", F.lit("unlabelled")))
    return j.groupBy("modality", "version", "label").agg(
        F.count(F.lit(1)).alias("n_images"), F.count_distinct("subject_id").alias("n_subjects")
    )
