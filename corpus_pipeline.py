"""From raw documents to token ids: filter, deduplicate, clean, mix, encode.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept. ``run`` writes every result as Parquet and reads it again, so a
stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, credentials, factorization, mixing, neardup
from cohortlens.llm.jobs import GOOD
from cohortlens.llm.shared import read_table, written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the folder's labels, accepts."""
    model = factorization.fit_quality(docs, read_table(spark, folder, "labels"))
    return factorization.score_quality(docs, model).where(F.col("score") >= GOOD).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are four fifths alike or more."""
    groups = neardup.near_duplicate_groups(docs, similarity=80, chunks=16)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials taken out of their texts."""
    clean = credentials.find_credentials(docs, redact=True)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, source, token_ids`` (little-endian unsigned 32-bit), ready to pack."""
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), bpe.default_vocabulary(), decode=False).drop("text")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("credentials", without_credentials),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
