"""Annotation flow: pick mask versions from edit logs and the file listing,
pair candidates with the reviewed truth and report progress.

Annotation files live at ``annotations/<subject>/<session>/<stage>/<file>``
with stages ``segmentation_history`` (edit log ``history.json``, prompt
masks and the first-pass ``FINAL*`` mask), ``review_correction`` and
``review_redo``. Every "first" or "latest" below is an explicit ordering,
never file or list order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ANN_RE = r"^annotations/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"
_SUBJECT_RE = r"^annotations/([^/]+)/"
REVIEW_STAGES = ["review_correction", "review_redo"]


def annotation_files(listing: DataFrame) -> DataFrame:
    """Files of the annotation tree: ``(subject, session, stage, name, path)``."""
    p = F.col("path")
    return listing.where(p.rlike(_ANN_RE)).select(
        F.regexp_extract(p, _ANN_RE, 1).alias("subject"),
        F.regexp_extract(p, _ANN_RE, 2).alias("session"),
        F.regexp_extract(p, _ANN_RE, 3).alias("stage"),
        F.regexp_extract(p, _ANN_RE, 4).alias("name"),
        p.alias("path"),
    )


def annotated_subjects(listing: DataFrame) -> DataFrame:
    """Subjects with any file under ``annotations/<subject>/``."""
    p = F.col("path")
    return listing.where(p.rlike(_SUBJECT_RE)).select(F.regexp_extract(p, _SUBJECT_RE, 1).alias("subject")).distinct()


def reviewed_sessions(listing: DataFrame) -> DataFrame:
    """Sessions holding a file under a review stage."""
    return annotation_files(listing).where(F.col("stage").isin(REVIEW_STAGES)).select("subject", "session").distinct()


def latest_logs(logs: DataFrame) -> DataFrame:
    """The latest save of each edit log."""
    picked = logs.groupBy("log_path").agg(
        F.max_by(F.struct("subject", "session", "saved_at", "entries"), F.col("saved_at")).alias("r")
    )
    return picked.select("log_path", "r.subject", "r.session", "r.saved_at", "r.entries")


def flatten_edit_history(logs: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per logged action with its position and whether the file it
    names is listed next to the log."""
    latest = latest_logs(logs)
    rows = latest.select(
        "subject", "session", "log_path", F.posexplode("entries").alias("seq", "e")
    ).select(
        "subject",
        "session",
        "log_path",
        F.col("seq").cast("int").alias("seq"),
        F.lower(F.col("e.action")).alias("action"),
        F.col("e.filename").alias("filename"),
        F.col("e.is_final").alias("is_final"),
        F.when(
            F.col("e.filename").isNotNull(),
            F.concat(F.regexp_replace("log_path", r"/[^/]*$", ""), F.lit("/"), F.col("e.filename")),
        ).alias("file_path"),
    )
    listed = listing.select(F.col("path").alias("file_path")).withColumn("_listed", F.lit(True))
    j = rows.join(listed, "file_path", "left")
    return j.select(
        "subject",
        "session",
        "log_path",
        "seq",
        "action",
        "filename",
        "is_final",
        F.when(F.col("filename").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_listed"), F.lit(False)))
        .alias("file_exists"),
        "file_path",
    )


def prompts_before_final(history: DataFrame, allow_undo: bool = False) -> DataFrame:
    """Rows of ``history`` (see :func:`flatten_edit_history`) that are prompts
    (or undos, when allowed) with an existing file before the log's first final
    action. A log without one has none."""
    is_final = (F.col("action") == "final") | F.coalesce(F.col("is_final"), F.lit(False))
    first_final = history.groupBy("log_path").agg(F.min(F.when(is_final, F.col("seq"))).alias("_ff"))
    kinds = ["prompt", "undo"] if allow_undo else ["prompt"]
    return history.join(first_final, "log_path").where(
        F.col("_ff").isNotNull()
        & (F.col("seq") < F.col("_ff"))
        & F.col("action").isin(kinds)
        & F.coalesce(F.col("file_exists"), F.lit(False))
    )


def last_prompt_before_final(history: DataFrame, allow_undo: bool = False) -> DataFrame:
    """Prompt mask (v0) per session: the latest of its prompts before the final."""
    cand = prompts_before_final(history, allow_undo)
    return cand.groupBy("subject", "session").agg(F.max_by("file_path", F.struct("seq", "log_path")).alias("v0_path"))


def first_pass_prompts(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """``subject, session, step, path, truth_path``: the prompts that led to each
    subject's first-pass mask, numbered in the order of its log, with the truth
    that ``pairs`` names. The log is the one beside the mask."""
    folder = lambda path: F.regexp_replace(path, r"/[^/]*$", "")
    masks = pairs.where("task = 'v1_vs_v2'").select("subject", "truth_path", folder("candidate_path").alias("_folder"))
    prompts = prompts_before_final(history).select(folder("log_path").alias("_folder"), "seq", F.col("file_path").alias("path"))
    # A window per log, which was one row of the saved logs.
    step = F.row_number().over(Window.partitionBy("subject").orderBy("seq"))
    return masks.join(prompts, "_folder").select("subject", session_of("path").alias("session"), step.alias("step"), "path", "truth_path")


def first_pass_final(listing: DataFrame) -> DataFrame:
    """First-pass final mask (v1) per subject, preferring a reviewed session,
    then the smallest path."""
    files = annotation_files(listing)
    cand = files.where((F.col("stage") == "segmentation_history") & F.col("name").startswith("FINAL"))
    rev = reviewed_sessions(listing).withColumn("_rev", F.lit(True))
    c = cand.join(rev, ["subject", "session"], "left").withColumn("reviewed_session", F.coalesce("_rev", F.lit(False)))
    picked = c.groupBy("subject").agg(
        F.min_by(F.struct("path", "reviewed_session"), F.struct((~F.col("reviewed_session")).alias("r"), F.col("path"))).alias("p")
    )
    return picked.select("subject", F.col("p.path").alias("v1_path"), F.col("p.reviewed_session").alias("reviewed_session"))


def reviewed_final(listing: DataFrame) -> DataFrame:
    """Reviewed mask (v2) per annotated subject: a correction beats a redo;
    ``review`` is ``review``, ``redo`` or ``none``."""
    files = annotation_files(listing).where(F.col("name").startswith("FINAL") & F.col("stage").isin(REVIEW_STAGES))
    prio = F.when(F.col("stage") == "review_correction", F.lit(0)).otherwise(F.lit(1))
    picked = files.groupBy("subject").agg(F.min_by(F.struct("path", "stage"), F.struct(prio.alias("p"), F.col("path"))).alias("b"))
    subjects = annotated_subjects(listing)
    j = subjects.join(picked, "subject", "left")
    return j.select(
        "subject",
        F.col("b.path").alias("v2_path"),
        F.when(F.col("b.stage") == "review_correction", F.lit("review"))
        .when(F.col("b.stage") == "review_redo", F.lit("redo"))
        .otherwise(F.lit("none"))
        .alias("review"),
    )


def session_of(path_col: str) -> F.Column:
    return F.regexp_extract(F.col(path_col), _ANN_RE, 2)


def annotation_pairs(v0: DataFrame, v1: DataFrame, v2: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Candidate-versus-truth pairs per subject: ``v1_vs_v2`` always and
    ``v0_vs_v2`` when a prompt mask exists; the truth is v2, or v1 without a
    review. ``done`` (``subject, task``) lists pairs scored earlier, which
    are skipped."""
    v0_latest = v0.groupBy("subject").agg(F.max_by("v0_path", F.col("session")).alias("v0_path"))
    base = v1.join(v2, "subject", "left").join(v0_latest, "subject", "left")
    truth = F.coalesce(F.col("v2_path"), F.col("v1_path"))
    review = F.coalesce(F.col("review"), F.lit("none"))
    t1 = base.select("subject", F.lit("v1_vs_v2").alias("task"), F.col("v1_path").alias("candidate_path"), truth.alias("truth_path"), review.alias("review"))
    t0 = base.where(F.col("v0_path").isNotNull()).select(
        "subject", F.lit("v0_vs_v2").alias("task"), F.col("v0_path").alias("candidate_path"), truth.alias("truth_path"), review.alias("review")
    )
    pairs = t1.unionByName(t0).withColumn("session", session_of("candidate_path"))
    if done is not None:
        pairs = pairs.join(done.select("subject", "task"), ["subject", "task"], "left_anti")
    return pairs.select("subject", "session", "task", "candidate_path", "truth_path", "review")


def annotation_status(pairs: DataFrame, headers: DataFrame, subjects: DataFrame, v1: DataFrame) -> DataFrame:
    """Counts of scored and failed pairs per review category, skipped
    subjects (no first-pass mask), subjects scored in both tasks and
    unreviewed subjects, as ``(stat, review, n)``."""
    h = headers.groupBy("path").agg(F.max(F.col("error").isNull().cast("int")).alias("_ok"))
    ok_c = h.select(F.col("path").alias("candidate_path"), F.col("_ok").alias("_okc"))
    ok_t = h.select(F.col("path").alias("truth_path"), F.col("_ok").alias("_okt"))
    p = pairs.join(ok_c, "candidate_path", "left").join(ok_t, "truth_path", "left")
    scored = F.coalesce(F.col("_okc") == 1, F.lit(False)) & F.coalesce(F.col("_okt") == 1, F.lit(False))
    p = p.withColumn("_scored", scored)
    per_cat = p.groupBy("review").agg(F.count_if("_scored").alias("scored"), F.count_if(~F.col("_scored")).alias("failed"))
    cat_rows = per_cat.select(
        F.explode(F.array(F.struct(F.lit("scored").alias("stat"), F.col("scored").alias("n")), F.struct(F.lit("failed").alias("stat"), F.col("failed").alias("n")))).alias("s"),
        "review",
    ).select("s.stat", "review", F.col("s.n").cast("long").alias("n"))
    skipped = subjects.join(v1, "subject", "left_anti").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("skipped").alias("stat"), F.lit("all").alias("review"), "n"
    )
    both = (
        p.where("_scored")
        .groupBy("subject")
        .agg(F.count_distinct("task").alias("_t"))
        .where(F.col("_t") >= 2)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("both_tasks").alias("stat"), F.lit("all").alias("review"), "n")
    )
    unrev = (
        pairs.where(F.col("review") == "none")
        .agg(F.count_distinct("subject").alias("n"))
        .select(F.lit("unreviewed").alias("stat"), F.lit("all").alias("review"), "n")
    )
    return cat_rows.unionByName(skipped).unionByName(both).unionByName(unrev)


def history_audit(logs: DataFrame, listing: DataFrame) -> DataFrame:
    """Edit logs per annotated subject, flagging subjects with none or, for
    the count that matters, more than one."""
    subjects = annotated_subjects(listing)
    rev = reviewed_sessions(listing).withColumn("_rev", F.lit(True))
    lg = logs.select("subject", "session", "log_path").distinct().join(rev, ["subject", "session"], "left")
    per = lg.groupBy("subject").agg(
        F.count_distinct("log_path").alias("n_logs"),
        F.count_distinct(F.when(F.col("_rev"), F.col("log_path"))).alias("n_reviewed_logs"),
        F.count_distinct("session").alias("_sessions"),
    )
    any_rev = rev.select("subject").distinct().withColumn("_any_rev", F.lit(1))
    j = subjects.join(per, "subject", "left").join(any_rev, "subject", "left")
    j = j.fillna(0, ["n_logs", "n_reviewed_logs", "_sessions", "_any_rev"])
    used = F.when((F.col("_sessions") > 1) & (F.col("_any_rev") == 1), F.col("n_reviewed_logs")).otherwise(F.col("n_logs"))
    flag = F.when(F.col("n_logs") == 0, F.lit("none")).when(used > 1, F.lit("many")).otherwise(F.lit("ok"))
    return j.select("subject", F.col("n_logs").cast("long"), F.col("n_reviewed_logs").cast("long"), flag.alias("flag"))
