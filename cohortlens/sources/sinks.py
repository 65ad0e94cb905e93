"""Writers for result tables and documents.

Results are written as Parquet (optionally partitioned, so later reads of
one modality and version prune folders) or as a single CSV or JSON file for
small human-facing reports. Each writer returns the written table read back,
which also cuts the lineage of whatever produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # A partitioned table without rows has no file that could tell its columns.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, with
    ``change`` (``added`` or ``changed``) and ``changed_columns``, the names of the
    columns that differ (null for added rows). Null is a value like any other;
    ``keys`` name a row in both."""
    values = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*values).alias("_old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(values)]
    rows = new.join(before, keys, "left").withColumn("_differs", F.array_compact(F.array(*differs)))
    added = F.col("_old").isNull()
    rows = rows.where(added | (F.size("_differs") > 0))
    return rows.select(
        *keys, F.when(added, "added").otherwise("changed").alias("change"), F.when(~added, F.col("_differs")).alias("changed_columns"), *values
    )


def refresh_table(new: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> DataFrame:
    """Bring the partitioned table at ``path`` to the rows of ``new`` and return
    its ``changed_rows``.

    Only partitions with such rows are written again; a refresh that finds none
    writes nothing. One that was cut short is finished by running it again.
    ``new`` holds the whole table, and no row leaves it."""
    new = cut_lineage(new)
    old = new.sparkSession.read.schema(new.schema).parquet(path)
    # Held apart from the table, whose files are about to be replaced.
    changes = cut_lineage(changed_rows(old, new, keys))
    if not changes.isEmpty():
        touched = new.join(changes.select(*partition_by).distinct(), partition_by, "left_semi")
        touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return changes


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Write a small report as one CSV file with a header (leaderboards and
    summary tables: a few rows per experiment, never row-level data)."""
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def write_json_documents(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one JSON line per row; with ``partition_by`` each key value gets
    its own folder (one document folder per experiment)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
