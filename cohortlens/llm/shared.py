"""Reading tables, writing intermediate ones, and files on shared storage."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``, on any storage Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later steps
    neither repeat its work nor depend on the executors that did it. ``level``
    is how hard Zstandard compresses it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def write_file(uri: str, chunks: Iterator[bytes]) -> int:
    """Write ``chunks`` to ``uri`` under a passing name, then move the file
    into place, so a task that is lost or runs twice never leaves half a file."""
    import uuid

    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    passing, size = f"{path}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(passing) as out:
        for chunk in chunks:
            size += out.write(chunk)
    store.move(passing, path)
    return size


def read_file(uri: str):
    """An open, seekable input file at ``uri``."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``keys`` into tables that each hold only
    whole groups; a group is kept in memory only until its last row is seen."""
    import pyarrow.compute as pc

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = None
        for k in keys:
            column = batch.column(batch.schema.get_field_index(k))
            equal = pc.equal(column, column[batch.num_rows - 1])
            same = equal if same is None else pc.and_(same, equal)
        first = pc.index(same, True).as_py()
        if held and first == 0:
            last = held[-1]
            if all(last.column(last.schema.get_field_index(k))[-1] == batch.column(batch.schema.get_field_index(k))[0] for k in keys):
                held.append(batch)
                continue
        whole = held + ([batch.slice(0, first)] if first else [])
        if whole:
            yield pa.Table.from_batches(whole).combine_chunks()
        held = [batch.slice(first)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
