"""Byte-pair encoding and decoding with a published vocabulary.

A word starts as its bytes. Two arrays run side by side: the parts, and the
merge rank of every part with its right neighbour. The least rank is looked up
by a scan, its boundary is deleted and the ranks beside it are refreshed. For
short words this beats a heap; a word of over ``SHORT`` parts takes a heap, so
that a text without white space doesn't cost the square of its length.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORT = 64
NEVER = 1 << 60
#: White space to ``str.split``, but not to the vocabulary's own pattern.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Words that a Python worker holds with their ids (about 200 bytes each);
#: beyond it the table starts anew.
HELD_WORDS = 800_000
ROWS_PER_BATCH = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordPieces(dict):
    """Ids of a pre-split word as little-endian unsigned 32-bit integers,
    worked out when first asked for."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.joined = [self.ids[a + b] for a, b in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.first = [self.ids[x] for x in self.letters]
        self.last = [self.ids[x + self.end] for x in self.letters]
        self.chunks: dict[str, bytes] = {}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = regex.compile(split).findall
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        parts = [self.first[b] for b in raw]
        parts[-1] = self.last[raw[-1]]
        if len(self) >= HELD_WORDS:
            self.clear()
        out = self[word] = array("I", self.merge(parts)).tobytes()
        return out

    def merge(self, parts: list[int]) -> list[int]:
        if len(parts) > SHORT:
            return self.merge_long(parts)
        rank_of, joined = self.ranks.get, self.joined
        near = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while near and (least := min(near)) != NEVER:
            i = near.index(least)
            parts[i] = part = joined[least]
            del parts[i + 1], near[i]
            if i:
                near[i - 1] = rank_of((parts[i - 1], part), NEVER)
            if i < len(near):
                near[i] = rank_of((part, parts[i + 1]), NEVER)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, by a heap over a linked list."""
        n = len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (rank := self.ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(n):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = self.joined[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        if self.apart and any(s in text for s in self.special):
            return b"".join(self.special[t].to_bytes(4, "little") if t in self.special else self.plain(t) for t in self.apart(text))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter, so a capital sigma never takes its word-final form.
        text = text.replace("Σ", "σ").lower()
        if SEPARATORS.search(text):
            return b"".join(map(self.__getitem__, self.find(text)))
        held = self.chunks
        chunks = text.split()
        for chunk in {*chunks}.difference(held):
            if len(held) >= HELD_WORDS:
                held = self.chunks = {c: held[c] for c in {*chunks}.intersection(held)}
            held[chunk] = b"".join(map(self.__getitem__, self.find(chunk)))
        return b"".join(map(held.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The pieces' own text, parted by spaces: this vocabulary has no
        decoder, so ends of words stay marked."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


def send_vocabulary(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The vocabulary, for ``word_pieces`` in the tasks."""
    return spark.sparkContext.broadcast({"vocabulary": vocabulary})


def word_pieces(held: Broadcast) -> WordPieces:
    """This worker's encoder; it stays, with the words it has met, from task to task."""
    if "words" not in held.value:
        held.value["words"] = WordPieces(held.value["vocabulary"])
    return held.value["words"]


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", decode: bool = True) -> DataFrame:
    """Every row of ``docs`` with ``token_ids`` (binary, little-endian unsigned
    32-bit ids of the whole text) and, with ``decode``, ``decoded_text``.

    ``vocabulary`` is the content of a tokenizer file in JSON. A null text
    counts as empty and has no ids. Columns of ``docs`` named like the new ones
    are replaced; all others, repeated rows and an empty table pass unchanged.
    """
    spark = docs.sparkSession
    held = send_vocabulary(spark, vocabulary)
    new = ["token_ids", "decoded_text"] if decode else ["token_ids"]
    rest = docs.drop("token_ids", "decoded_text")
    schema = rest.select("*", *(F.lit(b"" if c == "token_ids" else "").alias(c) for c in new)).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_pieces(held)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                ids = [words.encode(t or "") for t in batch.column(text).to_pylist()]
                columns = [*batch.columns, pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([words.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *new])

    return rest.mapInArrow(work, schema)


def default_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a vocabulary file in ``folder``, by default the one that the
    environment variable ``TOKENIZER_DIR`` names. Read where the job is
    declared, so executors need no copy of the file."""
    import os
    from pathlib import Path

    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
