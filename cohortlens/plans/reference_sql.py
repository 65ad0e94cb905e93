"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` is an independent formulation of one job over views
named after the raw tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# job name -> SQL file computing the same table
REFERENCE_FILES = {
    "build_image_catalog": "image_catalog.sql",
    "merge_scan_metadata": "scan_metadata.sql",
    "number_scans": "scan_numbers.sql",
    "assign_age_bands": "age_bands.sql",
    "encode_categories": "category_codes.sql",
    "flatten_predictions": "flat_predictions.sql",
    "pool_scores": "subject_scores.sql",
    "evaluate_subject_level": "subject_metrics.sql",
    "fold_auc": "fold_auc.sql",
    "apply_dual_thresholds": "confident_predictions.sql",
    "case_consistency": "case_consistency.sql",
    "apply_threshold": "threshold_predictions.sql",
    "radiomics_feature_profile": "feature_profile.sql",
    "first_pass_final": "first_pass_masks.sql",
    "reviewed_final": "reviewed_masks.sql",
    "complete_modality_cohort": "modality_complete_cohort.sql",
    "resubstitution_splits": "overfit_splits.sql",
    "metric_distribution": "feature_box_stats.sql",
    "select_feature_families": "feature_families.sql",
    "dataset_overview": "model_overview.sql",
    "reconcile_ids": "id_reconciliation.sql",
    "history_audit": "log_audit.sql",
    "split_label_balance": "split_balance.sql",
    "summary_by_age": "age_summary.sql",
    "acquisition_summary": "acquisition_stats.sql",
    "report_metrics": "report_stats.sql",
    "flatten_edit_history": "edit_history.sql",
    "regression_metrics": "regression_folds.sql",
    "roc_curve_summary": "roc_areas.sql",
    "collect_leaderboard": "leaderboard.sql",
    "align_experiment_splits": "aligned_splits.sql",
    "subset_cohort_by_age": "age_subset.sql",
    "annotation_pairs": "mask_pairs.sql",
    "build_perfusion_dataset": "perfusion_images.sql",
    "cohort_attrition": "patient_flow.sql",
    "feature_stability": "mask_version_agreement.sql",
}


def sql_for(name: str) -> str:
    return (SQL_DIR / REFERENCE_FILES[name]).read_text()


def all_queries() -> dict[str, str]:
    return {name: sql_for(name) for name in REFERENCE_FILES}
