"""Token sequences in training order, in binary shards of fixed stride.

Documents are encoded and packed into sequences of one length. A keyed Feistel
network permutes the sequence numbers: every sequence gets its own slot in the
global order, computed from its number alone. Shard ``s`` holds slots
``s * per_shard`` onwards, one after the other, so slot ``i`` starts at byte
``(i % per_shard) * stride`` of its shard and a training run can resume
anywhere by seeking.
"""

from __future__ import annotations

import hashlib
import itertools
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe import ROWS_PER_BATCH, send_vocabulary, word_pieces
from cohortlens.llm.shared import read_file, write_file, written
from cohortlens.session import scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 6
#: Shards that one task writes, one after the other (of 8 MB each by default).
SHARDS_A_TASK = 16
#: One row per sequence.
INDEX = "slot long, shard long, path string, byte_offset long, n_tokens long, doc_ids array<long>, tokens_crc32 long"
INDEX_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixer (multiply, shift, xor) that depends on ``key``."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Slots for ``numbers``, all within ``0 .. size - 1``: a bijection.

    The network works on an even number of bits that covers ``size``. A result
    beyond ``size`` is fed in again until it falls inside (cycle-walking),
    under four times on average.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [int.from_bytes(hashlib.sha256(f"{seed}:{r}".encode()).digest()[:8], "little") for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    out = once(np.asarray(numbers, np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def pack(docs: DataFrame, vocabulary: str, length: int, end_token: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``part, number, doc_ids, n_tokens, tokens``: the documents' tokens, each
    document followed by ``end_token``, cut every ``length`` tokens. The last
    sequence of a partition is filled up with ``end_token``. Tokens are unsigned
    16-bit, little-endian; ids must be under 65,536."""
    held = send_vocabulary(docs.sparkSession, vocabulary)
    schema = pa.schema({"part": pa.int64(), "number": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.int64(), "tokens": pa.binary()})
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part = word_pieces(held), TaskContext.get().partitionId()
        number, ids, pieces, filled = 0, [], [], 0

        def cut(last: bool) -> Iterator[tuple]:
            nonlocal number, ids, pieces, filled
            tokens = np.concatenate(pieces)
            for start in range(0, len(tokens) if last else len(tokens) - length + 1, length):
                row = tokens[start : start + length]
                own = [i for i, (at, to) in ids if at < start + length and to > start]
                yield part, number, own, len(row), np.pad(row, (0, length - len(row)), constant_values=end_token).tobytes()
                number += 1
            done = len(tokens) // length * length
            pieces, filled = [tokens[done:]], len(tokens) - done
            ids = [(i, (at - done, to - done)) for i, (at, to) in ids if to > done]

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                some, rows = batch.slice(start, ROWS_PER_BATCH), []
                for i, t in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    new = np.frombuffer(words.encode(t or ""), "<u4").astype("<u2")
                    pieces += [new, np.array([end_token], "<u2")]
                    ids.append((i, (filled, filled + len(new) + 1)))
                    filled += len(new) + 1
                    if filled >= length:
                        rows += cut(False)
                if rows:
                    yield batch_of(rows)
        if filled:
            yield batch_of(cut(True))

    return docs.select(key, text).mapInArrow(work, "part long, number long, doc_ids array<long>, n_tokens long, tokens binary")


def write_in_order(
    docs: DataFrame,
    vocabulary: str,
    folder: str | None = None,
    length: int = 1024,
    per_shard: int = 4096,
    end_token: int = 49407,
    seed: int = 17,
) -> DataFrame:
    """Write ``docs`` as shards below ``folder`` (a fresh one on the shared
    storage by default) and return the index, one row per sequence: ``slot,
    shard, path, byte_offset, n_tokens, doc_ids, tokens_crc32``.

    A null or empty text is a document of the end token alone. An empty table
    writes nothing and has an empty index. Repeated rows are packed as often as
    they stand there. Other columns of ``docs`` don't matter.
    """
    spark = docs.sparkSession
    folder = (folder or scratch_path(spark, "shards")).rstrip("/")
    packed = written(pack(docs, vocabulary, length, end_token), "sequences", level=7)
    # One row per partition of the packing: where its numbers start.
    parts = packed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")
    )
    starts = {r.part: r.start for r in parts.collect()}
    size, stride = packed.count(), 2 * length
    if not size:
        return spark.createDataFrame([], INDEX)

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permuted(part.map(starts).to_numpy() + number.to_numpy(), size, seed))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for shard, own in itertools.groupby(rows, key=lambda r: r[0]):
            path, index = f"{folder}/shard-{shard:08d}.bin", []

            def tokens() -> Iterator[bytes]:
                for _, at, ids, n, data in own:
                    index.append((at, shard, path, at % per_shard * stride, n, ids, zlib.crc32(data)))
                    yield data

            write_file(path, tokens())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), INDEX_TYPES)], names=[f.split()[0] for f in INDEX.split(", ")])

    ordered = packed.withColumn("slot", slot("part", "number")).select(
        F.floor(F.col("slot") / per_shard).alias("shard"), "slot", "doc_ids", "n_tokens", "tokens"
    )
    tasks = -(-size // (per_shard * SHARDS_A_TASK))
    ordered = ordered.repartitionByRange(tasks, "shard").sortWithinPartitions("slot")
    return written(ordered.mapInArrow(write, INDEX), "shard-index")


def read_from(path: str, sequence: int, length: int = 1024) -> Iterator[np.ndarray]:
    """The sequences of one shard in order, from number ``sequence`` on; this
    is how a training run resumes."""
    stride = 2 * length
    with read_file(path) as file:
        file.seek(sequence * stride)
        while data := file.read(stride):
            yield np.frombuffer(data, "<u2")
