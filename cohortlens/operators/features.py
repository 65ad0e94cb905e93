"""Feature-table selection by feature family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLINICAL = "clinical"
HISTOGRAM = "histogram"


def select_feature_families(features: DataFrame, mode: int = 0) -> DataFrame:
    """Rows of the feature families a configuration mode uses, unchanged:
    0 imaging families only (everything but clinical), 1 all families,
    2 clinical only, 3 clinical and histogram."""
    fam = F.col("family")
    if mode == 0:
        return features.where(fam != CLINICAL)
    if mode == 1:
        return features
    if mode == 2:
        return features.where(fam == CLINICAL)
    if mode == 3:
        return features.where(fam.isin(CLINICAL, HISTOGRAM))
    raise ValueError(f"unknown feature mode {mode}")
