"""How many patients remain after each step of selecting a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_yes

STEPS = ["exported", "mapped", "scanned", "included", "imaged", "masked", "labelled"]


def cohort_attrition(patients: DataFrame, subjects: DataFrame, inclusion: DataFrame, catalog: DataFrame, modalities: list[str]) -> DataFrame:
    """``modality, step, name, n_patients, n_lost``, one row per modality and
    step, also where no patient is left.

    ``patients``: ``pat_nr, response``, one row each; ``subjects``: ``pat_nr,
    subject``. A patient who maps to several subjects is followed along each of
    them and counts up to the farthest step that one of them reaches."""
    scans = inclusion.groupBy("subject", "modality").agg(F.max(is_yes("included")).alias("included"), F.lit(True).alias("scanned"))
    images = catalog.groupBy(F.col("subject_id").alias("subject"), "modality").agg(F.max(F.col("mask_path").isNotNull()).alias("masked"), F.lit(True).alias("imaged"))
    paths = patients.join(subjects, "pat_nr", "left").withColumn("modality", F.explode(F.lit(modalities)))
    paths = paths.join(scans, ["subject", "modality"], "left").join(images, ["subject", "modality"], "left")
    passed = [F.lit(True), F.col("subject").isNotNull(), F.col("scanned"), F.col("included"), F.col("imaged"), F.col("masked"), F.col("response").isNotNull()]
    # Steps passed in a row from the first one on.
    reached, so_far = F.lit(0), F.lit(True)
    for step in passed:
        so_far = so_far & F.coalesce(step, F.lit(False))
        reached = reached + so_far.cast("int")
    farthest = paths.groupBy("pat_nr", "modality").agg(F.max(reached).alias("reached"))
    cells = [(m, n) for m in modalities for n in range(1, len(STEPS) + 1)]
    counts = farthest.agg(*(F.count_if((F.col("modality") == m) & (F.col("reached") >= n)).alias(f"{m} {n}") for m, n in cells))
    rows = F.array(*(
        F.struct(
            F.lit(m).alias("modality"), F.lit(n).alias("step"), F.lit(STEPS[n - 1]).alias("name"), F.col(f"{m} {n}").alias("n_patients"),
            ((F.col(f"{m} {n - 1}") if n > 1 else F.col(f"{m} {n}")) - F.col(f"{m} {n}")).alias("n_lost"),
        )
        for m, n in cells
    ))
    return counts.select(F.inline(rows))
