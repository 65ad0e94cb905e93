"""Which tokens of one tokenizer cover the same bytes as another's.

Both tokenizers' tokens are intervals over the bytes of a text. Sorted by start,
a group ends where the next start reaches the furthest end so far. Within a
group, every pair of tokens from both sides that overlap is linked. How often
a pair is linked in the whole corpus tells which link is a token's usual one.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.bpe import byte_letters
from cohortlens.llm.shared import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A pair with at least this share of all links is common. There are at most
#: ``1 / COMMON`` such pairs, so their counts can be sent to every executor.
COMMON = 1 / 300_000
ROWS_PER_BATCH = 128
#: So much white space on end overflows the faster encoder's stack; the slower one
#: gives the same ids.
MANY_BLANKS = re.compile(r"\s{500}")
#: How the byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """Encodes texts with both tokenizers; knows the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken
        import tokenizers

        spec = json.loads(byte_level)
        special = {t["content"] for t in spec["added_tokens"]}
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(of_letter.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_blanks = tokenizers.Tokenizer.from_str(byte_level)
        self.a_blanks.no_truncation()
        self.a_blanks.no_padding()
        self.a_blanks.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(x[3:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.b_sizes = np.array([*map(len, self.b_bytes)])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where either doesn't spell the text's bytes."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        spaced = " " + text
        a = self.a_blanks.encode(spaced, add_special_tokens=False).ids if MANY_BLANKS.search(text) else self.a.encode_ordinary(spaced)
        b, whole = self.b.encode(text), spaced.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole or self.a.decode_bytes(a) != whole:
            return none, none
        return np.array(a), np.array(b)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every A token and of every B token, and the places of both
    tokens of each link, for two rows of tokens given by their sizes."""
    n_a = len(a_sizes)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    starts, ends = np.concatenate([a_ends - a_sizes, b_ends - b_sizes]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((np.arange(len(starts)), starts))
    furthest = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= furthest[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    # The B tokens that an A token overlaps are neighbours.
    first = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    n_links = np.searchsorted(b_ends - b_sizes, a_ends, "left") - first
    a_at = np.repeat(np.arange(n_a), n_links)
    b_at = np.arange(len(a_at)) + np.repeat(first - (np.cumsum(n_links) - n_links), n_links)
    return groups[:n_a], groups[n_a:], a_at, b_at


def group_text(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> str:
    """The groups' ids, as in ``a1,a2|b1;a3|b2,b3``."""
    ids, sides = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
    part = 2 * np.concatenate([a_groups, b_groups]) + sides
    order = np.argsort(part, kind="stable")
    opens = np.diff(part[order], prepend=-1) > 0
    marks = np.where(opens, 1 + sides[order], 0)
    return "".join(map(marked_ids().__getitem__, (3 * ids[order] + marks).tolist()))[1:]


@functools.cache
def marked_ids(n_ids: int = 1 << 17) -> list[str]:
    """Every id behind each of the marks that can stand before it."""
    return [f"{mark}{i}" for i in range(n_ids) for mark in ",;|"]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, n: int>>"


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """Every row of ``docs``, without its text, with the token counts ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, the ids of all ``groups``, and ``links``: each
    distinct linked pair (A's id times 2^32 plus B's) with how often it occurs.

    ``byte_level`` is the content of a byte-level tokenizer file whose ids ascend in
    the order of its merges, ``pieces`` that of
    a sentence-piece model, which adds a space in front; so does this to A's text.
    A null or empty text, or one that either side changes, has no tokens and zeros.
    Whole texts are aligned. Columns named like the new ones are replaced; others, repeated
    rows and an empty table pass unchanged.
    """
    held = docs.sparkSession.sparkContext.broadcast({"files": (byte_level, pieces)})
    added = StructType.fromDDL(ALIGNED)
    new = added.names
    rest = docs.drop(*(c for c in new if c != text))
    kept = [c for c in rest.columns if c != text]
    schema = StructType([*rest.select(*kept).schema, *added])

    def row(tokenizers: TokenizerPair, whole: str | None) -> tuple:
        a, b = tokenizers.encode(whole)
        a_groups, b_groups, a_at, b_at = coalesce(tokenizers.a_sizes[a], tokenizers.b_sizes[b]) if len(a) else (a, b, a, b)
        pairs, n = np.unique((a[a_at] << 32) + b[b_at], return_counts=True)
        return len(a), len(b), int(a_groups[-1]) + 1 if len(a) else 0, len(a_at), group_text(a, b, a_groups, b_groups), pairs, n

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "pair" not in held.value:
            held.value["pair"] = TokenizerPair(*held.value["files"])
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                *counts, groups, pairs, n = zip(*(row(held.value["pair"], t) for t in batch.column(text).to_pylist()))
                offsets = np.concatenate([[0], np.cumsum([*map(len, pairs)])]).astype(np.int32)
                links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs), pa.int64()), pa.array(np.concatenate(n), pa.int32())], ["pair", "n"])
                columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *new])

    return rest.mapInArrow(work, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links of all rows hold each pair, and
    whether no pair with the same B token has more."""
    counts = aligned.select(F.explode("links").alias("x")).groupBy("x.pair").agg(F.sum("x.n").alias("count"))
    counts = written(counts, "link-counts").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row per entry of B's vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Every row of ``aligned``, written beforehand, with ``n_best``, its links that are their B
    token's most frequent ones, and ``count_sum``, the counts of all its links.

    Counts of common pairs, whose number is bounded, go to the rows; only the
    rare pairs of a row are sent to their counts. Ties are all best.
    """
    rows = written(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-texts")
    counts = written(link_counts(rows), "weighed-links")
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= total * COMMON
    common = F.broadcast(counts.where(is_common))
    links = rows.select("__row", F.explode("links").alias("x")).select("__row", "x.pair", "x.n")
    known = links.join(common, "pair")
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.where(~is_common), "pair")
    sums = lambda found: found.groupBy("__row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    both = sums(known).unionByName(sums(rare)).groupBy("__row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return rows.drop("links", "n_best", "count_sum").join(both, "__row", "left").select(*(c for c in rows.columns if c not in ("links", "__row", "n_best", "count_sum")), zero("n_best"), zero("count_sum"))
