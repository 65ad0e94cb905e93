"""cohortlens: Spark DataFrame jobs for imaging-study analytics.

The library builds patient cohorts and cross-validation splits from raw
exports, summarises them, runs hypothesis tests, evaluates saved model
predictions per subject with confidence intervals, and measures agreement
between segmentation masks stored as sparse voxel tables.

Every operator is a plain function from DataFrames to a DataFrame, so one
Spark job covers all experiments, modalities and mask versions at once.
"""

__version__ = "0.1.0"
