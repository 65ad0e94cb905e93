"""Language of a text by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the letter runs that are common in its
texts. The filters are stored sliced by bit: one place holds that bit of every
language's filter, so a few reads and their bitwise "and" give the set of all
languages that have an n-gram. A text's n-grams are counted per language, less
what its filter answers by mistake, and the highest count decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shared import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About so many texts of each language are learned from.
LEARNED_TEXTS = 5000
#: A language has an n-gram if this share of its learned texts does. Texts have
#: a few thousand n-grams on average, so this bounds the filters' size too.
LEAST_SHARE = 0.004
SIZES = (2, 3, 4, 5)
#: Places of the filters per n-gram of the largest language, and reads per n-gram.
ROOM, READS = 12, 3
UNKNOWN = "und"
NO_LETTERS = regex.compile(r"\P{L}+")


def ngrams(text: str) -> np.ndarray:
    """A 64-bit hash of every run of letters, word ends included."""
    plain = f" {NO_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.uint64)
    found, run = [], codes
    for n in range(2, max(SIZES) + 1):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in SIZES:
            found.append(run ^ np.uint64(n))
        if len(run) < 2:
            break
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def places(grams: np.ndarray, n_places: int) -> Iterator[np.ndarray]:
    """Where the filters are read for each n-gram; ``n_places`` is a power of two."""
    step = (grams >> np.uint64(40)) | np.uint64(1)
    for i in range(READS):
        yield ((grams + np.uint64(i) * step) & np.uint64(n_places - 1)).astype(np.int64)


@dataclass
class Languages:
    """``slices[p]`` holds bit ``p`` of every language's filter, eight to a byte."""

    names: list[str]
    slices: np.ndarray

    def __post_init__(self):
        filled = self.bits(self.slices).mean(axis=0) if self.names else np.empty(0)
        self.mistaken = filled**READS

    def bits(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(masks, axis=1, bitorder="little", count=len(self.names))

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language and how far it leads: 0.5 for a tie with the next, 1 for
        no n-gram of any other."""
        grams = ngrams(text or "")
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        masks = None
        for at in places(grams, len(self.slices)):
            masks = self.slices[at] if masks is None else masks & self.slices[at]
        counts = self.bits(masks).sum(axis=0, dtype=np.int64)
        counts = np.maximum(counts - len(grams) * self.mistaken, 0) / (1 - self.mistaken)
        best = int(counts.argmax())
        rest = np.delete(counts, best).max(initial=0.0)
        return self.names[best], float(counts[best] / (counts[best] + rest)) if counts[best] else 0.0


def build_filters(names: list[str], known: Iterator[tuple[int, np.ndarray]], largest: int) -> Languages:
    """Filters of ``known`` n-grams, given in pieces by the language's place in ``names``."""
    n_places = 1 << max(10, (ROOM * largest - 1).bit_length())
    slices = np.zeros((n_places, (len(names) + 7) // 8), np.uint8)
    for language, grams in known:
        for at in places(grams, n_places):
            slices[at, language // 8] |= np.uint8(1 << language % 8)
    return Languages(names, slices)


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", most: int = LEARNED_TEXTS, least_share: float = LEAST_SHARE) -> Languages:
    """Filters from about ``most`` texts of every value of ``lang``, chosen by
    the hash of ``key``. Rows without a language or a text take no part; from
    none at all, nothing is learned."""
    marked = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    names, shares = [], []
    for name, n in sorted(marked.groupBy(lang).count().collect()):
        names.append(name)
        shares.append(min(1.0, most / n))
    if not names:
        return Languages([], np.zeros((1, 0), np.uint8))
    place = F.array_position(F.lit(names), F.col(lang)).cast("int") - 1
    draw = F.pmod(F.xxhash64(F.lit("learned"), key), F.lit(1 << 30)) / (1 << 30)
    chosen = marked.select(place.alias("language"), F.col(text).alias("text"), draw.alias("draw")).where(F.col("draw") < F.lit(shares)[F.col("language")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column("language").to_numpy()
            texts = batch.column("text").to_pylist()
            for language in np.unique(of):
                held = [np.unique(ngrams(texts[i])) for i in np.flatnonzero(of == language)]
                grams, n = np.unique(np.concatenate(held), return_counts=True)
                ones = np.full(len(grams), language, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(ones), pa.array(grams.view(np.int64)), pa.array(n)], names=["language", "gram", "n"])

    counts = chosen.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    texts = chosen.groupBy("language").agg((F.count("*") * least_share).alias("least"))
    known = written(counts.join(texts, "language").where("n >= least").select("language", "gram"), "language-ngrams")
    largest = known.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    pieces = known.groupBy("language", F.spark_partition_id()).agg(F.collect_list("gram").alias("grams")).select("language", "grams")
    return build_filters(names, ((r[0], np.array(r[1], np.int64).view(np.uint64)) for r in pieces.toLocalIterator()), largest)


def identify_language(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, one of the learned languages, and
    ``lang_score`` from 0 to 1.

    The whole text counts, however long. ``lang_pred`` is ``und`` and the score 0
    for a null text and one without letters; a text whose n-grams no language has
    gets the first language with a score of 0. Columns named like the new ones are replaced;
    all others, repeated rows and an empty table pass unchanged.
    """
    held = docs.sparkSession.sparkContext.broadcast(languages)
    rest = docs.drop("lang_pred", "lang_score")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.decide(t) for t in batch.column(text).to_pylist()]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "lang_score"])

    return rest.mapInArrow(work, rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema)
