"""Near-duplicate groups by a Hamming join over min-hash signatures.

A signature holds the low 16 bits of ``chunks * 5`` minima. It is cut in chunks
of five. If two signatures differ in fewer than ``2 * chunks`` places, some
chunk differs in one place at most (pigeonhole), so the two share one of the
chunk's five keys that leave a place out. That finds every pair within the
distance, and no pairs are listed: each key's documents yield a spanning set of
links, and the loose groups these form are compared on their full shingle sets,
in cells of bounded size, where again only a spanning set comes out.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.shared import runs, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SHINGLE, PLACES = 5, 5
#: Chunks by default; 13 allow 25 differing places of 65, where two texts of
#: similarity 0.85 differ in 10 on average, with a standard deviation of 3.
CHUNKS = 13
#: Distinct texts and shingles that one cell of a loose group holds.
CELL_TEXTS, CELL_SHINGLES = 256, 1_000_000
#: A key with more documents is linked around leaders, in more generous groups.
DENSE = 4096
HELD_WORDS = 500_000


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        out = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return out


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words, ASCII letters in lower
    case; a shorter text is one run."""
    words = WORDS.findall(text.translate(LOWER) if not text.isascii() else text.lower())
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(each) - SHINGLE + 1)
    out = np.full(n, len(words) if len(words) < SHINGLE else SHINGLE, np.uint64)
    for i in range(min(SHINGLE, len(each))):
        out = (out ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _multipliers(n: int) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.sha256(f"min-hash {i}".encode()).digest()[:8], "little") | 1 for i in range(n)], np.uint64)


def sign(texts: DataFrame, places: int, key: str, text: str) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature``; the last two are null for a
    text without words."""
    by = _multipliers(places)[:, None]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for t in batch.column(1).to_pylist():
                own = shingles(t or "", hashes)
                sizes.append(len(own))
                sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                least = None
                for at in range(0, len(own), 4096):
                    mixed = by * own[at : at + 4096]
                    part = (mixed ^ (mixed >> np.uint64(32))).min(1)
                    least = part if least is None else np.minimum(least, part)
                # The minimum itself has few high bits left; mix before cutting.
                signatures.append(None if least is None else ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return texts.select(key, text).mapInArrow(work, "doc_id long, n_shingles long, set_hash binary, signature binary")


def _table(column: pa.Array, places: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, places)


def chunk_keys(classes: DataFrame, chunks: int) -> DataFrame:
    """``key, rep``: for every chunk and every place left out, a hash of the rest."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                parts = _table(batch.column(1), chunks * PLACES).reshape(-1, chunks, PLACES).astype(np.uint64)
                keys = []
                for out in range(PLACES):
                    packed = np.zeros(parts.shape[:2], np.uint64)
                    for i in range(PLACES):
                        if i != out:
                            packed = packed << np.uint64(16) | parts[:, :, i]
                    packed ^= np.arange(out, chunks * PLACES, PLACES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    packed *= np.uint64(0xD6E8FEB86659FD93)
                    keys.append(packed ^ (packed >> np.uint64(32)))
                keys = np.concatenate(keys, axis=1)
                reps = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(reps)], names=["key", "rep"])

    return classes.select("rep", "signature").mapInArrow(work, "key long, rep long")


def _spanning(n: int, near) -> list[tuple[int, int]]:
    """Links that connect ``0 .. n - 1`` as ``near(i)``, places beyond ``i``, do."""
    label, links = np.arange(n), []
    for i in range(n - 1):
        for j in near(i):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links


def _around_leaders(table: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links to leaders within twice the distance. Whatever is near a text that
    lies within ``most`` of the leader is among them, so no link is lost, and
    such texts need no comparison of their own."""
    pool, links = np.arange(len(table)), []
    while len(pool):
        apart = (table[pool] != table[pool[0]]).sum(1)
        links += [(int(pool[0]), int(j)) for j in pool[apart <= 2 * most][1:]]
        pool = pool[apart > most]
    return links


def loose_links(keyed: DataFrame, chunks: int) -> DataFrame:
    """``u, v``: links within the distance that connect each key's documents.
    ``keyed``: ``key, rep, signature``, sorted by key within partitions."""
    most = 2 * chunks - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["key"]):
            keys, reps = group.column("key").to_numpy(), group.column("rep").to_numpy()
            table = _table(group.column("signature").combine_chunks(), chunks * PLACES)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            sizes = np.diff(starts)
            two = starts[:-1][sizes == 2]
            two = two[(table[two] != table[two + 1]).sum(1) <= most]
            links = [(reps[two], reps[two + 1])]
            for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                own = table[at : at + n]
                found = _around_leaders(own, most) if n > DENSE else _spanning(n, lambda i: i + 1 + np.flatnonzero((own[i + 1 :] != own[i]).sum(1) <= most))
                if found:
                    i, j = np.array(found).T
                    links.append((reps[at + i], reps[at + j]))
            u, v = (np.concatenate(x) for x in zip(*links))
            pairs = np.unique(np.sort(np.stack([u, v], 1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

    return keyed.mapInArrow(work, "u long, v long")


def confirmed_links(cells: DataFrame, similarity: int) -> DataFrame:
    """``u, v``: links between texts whose full shingle sets are at
    least ``similarity`` percent alike, enough of them to connect all that are.
    ``cells``: ``component, a, b, cell, rep, text``, sorted by the first three
    within partitions."""

    def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        inside = np.isin(owner, right)
        order = np.argsort(codes[inside], kind="stable")
        holders, held = owner[inside][order], codes[inside][order]
        first = np.searchsorted(held, np.arange(codes.max() + 2))
        label, links = np.arange(len(sets)), []
        for i in left:
            own = codes[ends[i] - sizes[i] : ends[i]]
            start, n = first[own], first[own + 1] - first[own]
            at = np.repeat(start - np.r_[0, n.cumsum()[:-1]], n) + np.arange(n.sum())
            shared = np.bincount(holders[at], minlength=len(sets))
            alike = np.flatnonzero((shared > 0) & (100 * shared >= similarity * (sizes + sizes[i] - shared)))
            for j in alike:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((i, j))
        return links

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in runs(batches, ["component", "a", "b"]):
            by = [table.column(c).to_numpy() for c in ("component", "a", "b")]
            starts = np.flatnonzero(np.r_[True, np.any([x[1:] != x[:-1] for x in by], axis=0), True])
            reps, cell, found = table.column("rep").to_numpy(), table.column("cell").to_numpy(), []
            for start, end in zip(starts, starts[1:]):
                sets = [shingles(t, hashes) for t in table.column("text").slice(start, end - start).to_pylist()]
                a, b = by[1][start], by[2][start]
                left, right = (np.flatnonzero(cell[start:end] == x) for x in (a, b))
                found += [(reps[start + i], reps[start + j]) for i, j in linked(sets, left, right)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([int(x[i]) for x in found]) for i in (0, 1)], names=["u", "v"])

    return cells.mapInArrow(work, "u long, v long")


def near_duplicate_groups(docs: DataFrame, similarity: int = 85, chunks: int = CHUNKS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked when their sets of five-word shingles are at least
    ``similarity`` percent alike (intersection by union); a component is all that
    links reach, named by its least id, and that document is kept. A null text,
    or one without words, has no shingles and stands alone. Rows that repeat an
    id are answered each by its own text, and share their links. A null id never
    links and is kept. An empty table gives no rows, other columns don't matter.
    """
    signed = written(sign(docs, chunks * PLACES, key, text), "signatures")
    with_words = signed.where("set_hash is not null and doc_id is not null")
    # Equal sets are one class, named by its least id: copies cost one row each.
    classes = written(with_words.groupBy("set_hash").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")), "classes")
    links = loose_links(_shared_keys(classes, chunks), chunks)
    groups = connected_components(links).withColumnRenamed("id", "rep")
    confirmed = confirmed_links(_cells(groups, classes, docs.select(F.col(key).alias("rep"), F.col(text).alias("text"))), similarity)
    found = connected_components(confirmed).withColumnRenamed("id", "rep")
    of_class = classes.select("set_hash", "rep").join(found, "rep", "left").select("set_hash", F.coalesce("component", "rep").alias("component_id"))
    return signed.join(of_class, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _shared_keys(classes: DataFrame, chunks: int) -> DataFrame:
    """``key, rep, signature`` of the keys that several texts have, sorted by key."""
    together = F.count("*").over(Window.partitionBy("key"))
    shared = chunk_keys(classes, chunks).withColumn("n", together).where("n > 1").select("key", "rep")
    return shared.join(classes.select("rep", "signature"), "rep").repartition("key").sortWithinPartitions("key")


def _cells(groups: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of each loose group, dealt to cells by a hash and sent to every
    pair of cells that theirs is part of."""
    members = groups.join(classes.select("rep", "n"), "rep")
    size = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / CELL_TEXTS), F.ceil(F.sum("n") / CELL_SHINGLES)).cast("int").alias("cells")
    )
    members = members.join(size, "component").withColumn("cell", F.pmod(F.xxhash64("rep"), "cells").cast("int"))
    cell = F.col("cell")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda j: F.struct(F.least(cell, j).alias("a"), F.greatest(cell, j).alias("b")))
    met = members.join(texts, "rep").withColumn("pair", F.explode(pairs)).select("component", "pair.a", "pair.b", "cell", "rep", "text")
    return met.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b")
