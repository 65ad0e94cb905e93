"""Keyed upserts into Parquet tables without a table format.

A merged table is kept as an append-only log of input batches
(``<table>/log/batch=<id>``) plus numbered snapshots of its state
(``<table>/state/seq=<n>``), each rebuilt from the whole log by a merge. Writing a batch id
again replaces that batch, so retrying a merge or replaying a stream epoch
changes nothing; the state is an order-free aggregation of the log, so
batches can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import catalog as cat
from cohortlens.sources import predictions as pr


def append_batch(batch: DataFrame, table_dir: str, batch_id: str | int) -> None:
    """Write one input batch to the log, replacing an earlier write of the
    same batch id."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/log/batch={batch_id}")


def read_log(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table_dir}/log/batch=*")


def _publish(df: DataFrame, table_dir: str) -> DataFrame:
    """Write the new state as the next numbered snapshot, so readers of an
    earlier snapshot are never cut off by a later merge."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/state/seq=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    seq = 1 + max([int(st.getPath().getName().split("=", 1)[1]) for st in found], default=-1)
    target = f"{table_dir}/state/seq={seq}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest snapshot of a merged table."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/state/seq=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seqs = [int(st.getPath().getName().split("=", 1)[1]) for st in (fs.globStatus(pattern) or [])]
    return spark.read.parquet(f"{table_dir}/state/seq={max(seqs)}")


def catalog_state(files: DataFrame) -> DataFrame:
    """Catalog of image folders with the latest modification time of the
    image and mask files; repeated file rows count once."""
    folders = cat.image_folders(files.dropDuplicates(["path"]))
    live = folders.where(F.col("image_path").isNotNull())
    return live.select(
        "modality",
        "version",
        "image_id",
        F.regexp_replace("image_id", r"_[^_]*$", "").alias("subject_id"),
        "image_path",
        "mask_path",
        "modified_at",
    )


def merge_listing(spark: SparkSession, listing: DataFrame, table_dir: str, batch_id: str | int, removed: DataFrame | None = None) -> DataFrame:
    """Merge a listing batch into the image catalog keyed by modality,
    version and image id: new folders are inserted, changed mask paths and
    times updated, and folders whose files are listed in ``removed`` (paths)
    deleted. ``removed`` may say when (``removed_at``; now, if it doesn't); a
    file that was modified later than it was removed is there again. Returns
    the current catalog."""
    rows = listing.select("path", "size_bytes", "modified_at", F.lit(False).alias("removed"))
    if removed is not None:
        at = F.col("removed_at") if "removed_at" in removed.columns else F.current_timestamp()
        rows = rows.unionByName(removed.select("path", F.lit(None).cast("long").alias("size_bytes"), at.alias("modified_at"), F.lit(True).alias("removed")))
    append_batch(rows, table_dir, batch_id)
    log = read_log(spark, table_dir, rows.schema)
    gone = log.where("removed").groupBy("path").agg(F.max("modified_at").alias("removed_at"))
    files = log.where(~F.col("removed")).join(gone, "path", "left").where("removed_at is null or modified_at > removed_at")
    # one row per path: the latest modification seen for it
    latest = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return _publish(catalog_state(latest), table_dir)


def merge_fold_results(spark: SparkSession, folds: DataFrame, table_dir: str, batch_id: str | int = "initial") -> DataFrame:
    """Upsert saved predictions into a table holding the latest save of
    each experiment and fold (latest ``saved_at``, then the most ids)."""
    append_batch(folds.select(*pr.FOLD_ROW_COLUMNS), table_dir, batch_id)
    log = read_log(spark, table_dir, folds.select(*pr.FOLD_ROW_COLUMNS).schema)
    return _publish(pr.latest_saves(log), table_dir)
