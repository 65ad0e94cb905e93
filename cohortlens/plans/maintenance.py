"""Table-maintenance jobs: keyed upserts of the image catalog and of saved
predictions, and the streaming watchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs
from cohortlens.streaming.merge import merge_listing

LISTING_BATCHES = 4


def upsert_image_catalog(spark: SparkSession, data_dir: str, table_dir: str | None = None, batches: int = LISTING_BATCHES) -> DataFrame:
    """Merge the file listing into a catalog table in ``batches`` parts (as
    successive listings would arrive), then return the current catalog."""
    table_dir = table_dir or scratch_path(spark, "image-catalog")
    listing = read_table(spark, data_dir, "file_listing")
    part = F.pmod(F.xxhash64("path"), F.lit(batches))
    current = None
    for b in range(batches):
        current = merge_listing(spark, listing.where(part == b), table_dir, b)
    return current


def stream_subject_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_subject_metrics(spark, data_dir, work_dir)


def stream_annotation_pairs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_annotation_pairs(spark, data_dir, work_dir)
