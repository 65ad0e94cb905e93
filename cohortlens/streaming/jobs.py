"""Structured Streaming jobs over saved predictions, edit logs and listings.

Each job reads its sources with ``readStream`` (file sources with explicit
schemas), and handles every micro-batch in ``foreachBatch`` by appending the
batch to a log table and upserting results keyed by experiment or pair. The
streaming checkpoint records which files were consumed, so a restarted job
resumes where it stopped and never counts a file twice; a replayed epoch
rewrites its own batch folder, so results stay exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import annotations as an
from cohortlens.operators import evaluate as ev
from cohortlens.session import cut_lineage, path_exists, scratch_path
from cohortlens.sources import predictions as pr
from cohortlens.sources.tables import SCHEMAS, table_path
from cohortlens.streaming.merge import append_batch, read_log


def _file_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    # a single-file table is watched through a glob on its own name
    return reader.parquet(path + "*" if not path.endswith("/") else path)


def _latest_by_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    cols = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r")).select(*key, "r.*")


def subject_metrics_batch(spark: SparkSession, batch: DataFrame, epoch: int, work_dir: str) -> None:
    """One epoch: log the new saves, then recompute and upsert the metrics of
    the experiments the epoch touched."""
    saves = batch.where(F.col("task") == "binary").select(*pr.FOLD_ROW_COLUMNS)
    append_batch(saves, f"{work_dir}/saves", epoch)
    touched = saves.select("experiment").distinct()
    log = read_log(spark, f"{work_dir}/saves", saves.schema).join(touched, "experiment", "left_semi")
    latest = pr.latest_saves(log)
    flat = pr.scored_binary(latest)
    m = ev.evaluate_subject_level(flat).where(F.col("method") == "average")
    m.select("experiment", "n_subjects", "auc", "accuracy", F.lit(epoch).cast("long").alias("epoch")).write.mode(
        "overwrite"
    ).parquet(f"{work_dir}/results/epoch={epoch}")


def current_subject_metrics(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest result row of each experiment."""
    res = spark.read.parquet(f"{work_dir}/results/epoch=*")
    return _latest_by_key(res, ["experiment"], "epoch").select("experiment", "n_subjects", "auc", "accuracy")


def stream_subject_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Subject-level AUC and accuracy per experiment, kept current as saved
    folds arrive. ``work_dir`` holds the checkpoint, the save log and the
    results; reuse it to resume after a stop."""
    work_dir = work_dir or scratch_path(spark, "subject-metrics")
    stream = _file_stream(spark, data_dir, "fold_results", max_files)
    q = (
        stream.writeStream.foreachBatch(lambda b, e: subject_metrics_batch(spark, b, e, work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_subject_metrics(spark, work_dir)


_PAIR_SCHEMA = "subject string, session string, task string, candidate_path string, truth_path string, review string, epoch long"


def pair_events(logs: DataFrame, files: DataFrame) -> DataFrame:
    """Edit logs and listed files as one stream of ``kind, log, file``."""
    whole = lambda df: F.struct(*[F.col(c) for c in df.columns])
    absent = lambda df: F.lit(None).cast(df.schema.simpleString())
    return logs.select(F.lit("log").alias("kind"), whole(logs).alias("log"), absent(files).alias("file")).unionByName(
        files.select(F.lit("file").alias("kind"), absent(logs).alias("log"), whole(files).alias("file"))
    )


def annotation_pairs_batch(spark: SparkSession, batch: DataFrame, epoch: int, work_dir: str) -> None:
    """One epoch of the pair watcher: log new edit logs and listed files,
    recompute the pairs, and append those that are new or have changed, as when
    a review arrives after the pair. A pair that no longer holds is appended
    without a candidate."""
    logs = batch.where(F.col("kind") == "log").select(F.col("log.*"))
    files = batch.where(F.col("kind") == "file").select(F.col("file.*"))
    append_batch(logs, f"{work_dir}/edit_logs", epoch)
    append_batch(files, f"{work_dir}/listing", epoch)
    all_logs = read_log(spark, f"{work_dir}/edit_logs", logs.schema)
    listing = read_log(spark, f"{work_dir}/listing", files.schema)
    hist = an.flatten_edit_history(all_logs, listing)
    pairs = an.annotation_pairs(an.last_prompt_before_final(hist), an.first_pass_final(listing), an.reviewed_final(listing))
    if path_exists(spark, f"{work_dir}/pairs/epoch=*"):
        pairs = cut_lineage(pairs)
        earlier = current_annotation_pairs(spark, work_dir, but=epoch)
        same = [pairs[c].eqNullSafe(earlier[c]) for c in pairs.columns]
        gone = earlier.join(pairs, ["subject", "task"], "left_anti").withColumn("candidate_path", F.lit(None).cast("string"))
        pairs = pairs.join(earlier, same, "left_anti").unionByName(gone)
    pairs.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{work_dir}/pairs/epoch={epoch}")


def current_annotation_pairs(spark: SparkSession, work_dir: str, but: int = -1) -> DataFrame:
    """The latest version of each pair in the append-only table, leaving out
    what epoch ``but`` wrote."""
    rows = spark.read.schema(_PAIR_SCHEMA).parquet(f"{work_dir}/pairs/epoch=*").where(F.col("epoch") != but)
    latest = _latest_by_key(rows, ["subject", "task"], "epoch").where("candidate_path is not null")
    return latest.select("subject", "session", "task", "candidate_path", "truth_path", "review")


def stream_annotation_pairs(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Candidate-versus-truth pairs from edit logs and the file listing, watched
    as streams. A pair is emitted to an append-only table when it appears and
    again only if it changes; the latest versions are returned."""
    work_dir = work_dir or scratch_path(spark, "annotation-pairs")
    logs = _file_stream(spark, data_dir, "edit_logs", max_files)
    files = _file_stream(spark, data_dir, "file_listing", max_files)
    events = pair_events(logs, files)
    q = (
        events.writeStream.foreachBatch(lambda b, e: annotation_pairs_batch(spark, b, e, work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_annotation_pairs(spark, work_dir)
