"""Annotation jobs: mask-version picking, pairs, progress and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import annotations as an
from cohortlens.sources.tables import read_table


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def saved_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers of final masks and of the masks of single prompts."""
    return read_table(spark, data_dir, "volume_headers").drop("version").unionByName(read_table(spark, data_dir, "prompt_headers"))


def flatten_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    h = an.flatten_edit_history(read_table(spark, data_dir, "edit_logs"), _listing(spark, data_dir))
    return h.drop("file_path")


def last_prompt_before_final(spark: SparkSession, data_dir: str, allow_undo: bool = False) -> DataFrame:
    h = an.flatten_edit_history(read_table(spark, data_dir, "edit_logs"), _listing(spark, data_dir))
    return an.last_prompt_before_final(h, allow_undo)


def first_pass_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.first_pass_final(_listing(spark, data_dir))


def reviewed_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.reviewed_final(_listing(spark, data_dir))


def annotation_pairs(spark: SparkSession, data_dir: str, done: DataFrame | None = None) -> DataFrame:
    """Candidate-versus-truth pairs; ``done`` lists ``(subject, task)`` pairs
    already scored in an earlier run, which are skipped."""
    listing = _listing(spark, data_dir)
    hist = an.flatten_edit_history(read_table(spark, data_dir, "edit_logs"), listing)
    v0 = an.last_prompt_before_final(hist)
    return an.annotation_pairs(v0, an.first_pass_final(listing), an.reviewed_final(listing), done)


def annotation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _listing(spark, data_dir)
    pairs = annotation_pairs(spark, data_dir)
    return an.annotation_status(
        pairs, saved_headers(spark, data_dir), an.annotated_subjects(listing), an.first_pass_final(listing)
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.history_audit(read_table(spark, data_dir, "edit_logs"), _listing(spark, data_dir))


def scored_pairs(results: DataFrame) -> DataFrame:
    """``(subject, task)`` of an earlier run's results, for skipping."""
    return results.select("subject", "task").distinct().where(F.col("subject").isNotNull())
