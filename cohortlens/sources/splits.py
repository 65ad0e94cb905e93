"""Cross-validation split sheets: wide ragged columns to a long table and back.

A sheet has columns ``train_<fold>`` and ``test_<fold>``, each a list of
subject ids read top to bottom and padded with empty strings. The long form
``(sheet, row_nr, fold, role, id)`` is what every split operator works on.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import strip_ws

_COL_RE = r"^(train|test)_(\d+)$"


def split_cells(sheet: DataFrame) -> DataFrame:
    """Every cell of the sheets as ``(sheet, row_nr, fold, role, id)``,
    padding included; ids are trimmed of white space."""
    cols = [c for c in sheet.columns if re.match(_COL_RE, c)]
    long = sheet.unpivot(["sheet", "row_nr"], cols, "column", "raw_id")
    return long.select(
        "sheet",
        "row_nr",
        F.regexp_extract("column", _COL_RE, 2).cast("int").alias("fold"),
        F.regexp_extract("column", _COL_RE, 1).alias("role"),
        strip_ws("raw_id").alias("id"),
    )


def long_splits(sheet: DataFrame) -> DataFrame:
    """Non-empty split cells ``(sheet, row_nr, fold, role, id)``."""
    return split_cells(sheet).where(F.col("id").isNotNull() & (F.col("id") != ""))


def split_columns(sheet: DataFrame) -> DataFrame:
    """The ``(sheet, fold, role)`` columns that exist in each sheet."""
    return split_cells(sheet).select("sheet", "fold", "role").distinct()


def splits_to_wide(long: DataFrame, id_col: str = "id", folds: int = 20, keys: tuple[str, ...] = ("sheet",)) -> DataFrame:
    """Inverse of :func:`long_splits`: one row per position and one column
    per ``<role>_<fold>``, padded with empty strings to the longest column.

    ``long`` needs ``sheet, fold, role, pos`` (0-based position) and
    ``id_col``; ``keys`` tell sheets apart. Pivot values are listed explicitly, so no extra pass is
    needed to discover them."""
    names = [f"{role}_{f}" for f in range(folds) for role in ("train", "test")]
    keyed = long.select(
        *keys, F.col("pos").alias("row_nr"), F.concat_ws("_", "role", F.col("fold").cast("string")).alias("column"), F.col(id_col).alias("id")
    )
    wide = keyed.groupBy(*keys, "row_nr").pivot("column", names).agg(F.first("id"))
    return wide.select(*keys, "row_nr", *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


def with_positions(df: DataFrame, keys: list[str], order: list[str], name: str = "pos") -> DataFrame:
    """0-based position within ``keys`` (used on small per-fold lists)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
