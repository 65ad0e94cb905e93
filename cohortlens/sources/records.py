"""Delimited record files (clinical exports, scan lists, metric sheets)
stacked into one table with each row's source file.

Headers are read first, from the start of each file. Files with the same order
of columns are then one scan, so the plan grows with the number of orders, not
of files.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MissingColumnsError(ValueError):
    """A record file lacks columns the reader was told are required."""


def file_headers(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """``file, columns``: the column names in the first line of every file at
    or below ``paths``."""

    def first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path) as stream:
                    start = b""
                    while b"\n" not in start and (more := stream.read(1 << 16)):
                        start += more
                line = start.decode("utf-8-sig", "replace").splitlines()[:1]
                names.append([c.strip() for row in csv.reader(line, delimiter=sep) for c in row])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string()))], names=["file", "columns"])

    # Only names are asked for, so Spark doesn't read the contents here.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path")
    return files.mapInArrow(first_line, "file string, columns array<string>")


def read_accepted(
    spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ",", required: list[str] | None = None, multi_line: bool = False
) -> tuple[DataFrame, list[tuple[str, list[str]]]]:
    """The rows of all files that have the ``required`` columns, and the other
    files with the columns they lack.

    Columns are matched to ``schema`` by name, in any order; ones that a file
    lacks are null, ones that the schema lacks are left out. Text stays as it is
    written, but an empty field is null. ``source_path`` names the file. With
    ``multi_line``, quoted values may hold line breaks, and each file is read
    by one task."""
    orders: dict[tuple[str, ...], list[str]] = {}
    rejected = []
    for row in file_headers(spark, paths, sep).collect():
        missing = [c for c in required or [] if c not in row.columns]
        if missing:
            rejected.append((row.file, missing))
        else:
            orders.setdefault(tuple(row.columns), []).append(row.file)
    rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_path", T.StringType())]))
    for columns, files in orders.items():
        # By place, since names may repeat.
        texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(columns))])
        read = (
            spark.read.schema(texts).option("header", True).option("sep", sep).option("escape", '"').option("multiLine", multi_line)
            # keep values exactly as written; the cleaners own white space
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        value = lambda f: F.nullif(F.col(f"_{columns.index(f.name)}"), F.lit("")) if f.name in columns else F.lit(None)
        rows = rows.unionByName(read.select(*(value(f).try_cast(f.dataType).alias(f.name) for f in schema.fields), F.col("_metadata.file_path").alias("source_path")))
    return rows, rejected


def read_records(
    spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ",", required: list[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """As :func:`read_accepted`, but a file that lacks one of ``required``
    raises :class:`MissingColumnsError`."""
    rows, rejected = read_accepted(spark, paths, schema, sep, required, multi_line)
    if rejected:
        detail = "; ".join(f"{file}: {', '.join(missing)}" for file, missing in rejected[:20])
        raise MissingColumnsError(f"required columns missing in {detail}")
    return rows
