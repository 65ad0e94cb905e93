"""Jobs over the tables of one folder, one for each operator.

Each takes ``(spark, folder)``, applies its operator to the whole table and
returns one row per document, page, sequence or find.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, bpe, credentials, factorization, html_text, language, line_frequency, merkle, mixing, neardup, topk, training_order, warc
from cohortlens.llm.shared import read_table

#: A text counts as good from this score on.
GOOD = 0.3


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the rules keep it."""
    judged = line_frequency.apply_line_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_lines")


def token_round_trip(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, bpe.default_vocabulary(vocabulary_folder))
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` best inner products of every twentieth embedding with all others."""
    vectors = topk.whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.exact_top_k(vectors.where("id % 20 = 0"), vectors, k)


def training_shards(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """All documents as token shards in training order; the index of the sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return training_order.write_in_order(docs, bpe.default_vocabulary(vocabulary_folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back."""
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages")))
    return records.select(F.col("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the fifth
    of the documents that is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = factorization.fit_quality(docs, labels.where(~held_out))
    scored = factorization.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def credential_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    found = credentials.find_credentials(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("credential_spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in credentials.BASE_KINDS),
        F.sha2(credentials.listed(of(*credentials.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        credentials.listed(F.col("credential_spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated to even out their sources, in training order."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return neardup.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, held against a copy in which every fifth
    text has lost its capitals: the proofs of changed texts must fail."""
    docs = read_table(spark, folder, "documents")
    leaf = lambda text: merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(F.translate("text", letters, letters.lower())))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proven = merkle.with_proofs(leaves).withColumn("folded_root", merkle.folded(F.coalesce("changed", "leaf"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from filters that never saw the quarter
    of the documents that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_language(docs.select("doc_id", "text"), language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_alignment(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    files = Path(vocabulary_folder or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, (files / "byte_bpe_50k.json").read_text(encoding="utf-8"), (files / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
