"""Input tables for each built-in job. Tests run each job against a directory containing only those tables."""

# Maps each set of input tables to the jobs that read exactly that set.
_JOBS_BY_TABLES = {
    "embeddings": "embedding_anomalies",
    "events": "event_anomalies",
    "inbox_files": """
        detect_encodings detect_encodings_any csv_file_check csv_scan row_index infer_types header_layouts
        type_conflicts csv_load_table folder_feature_matrix excluded_columns detect_anomalies overseas_anomalies
        anomalies_by_file run_summary detect_anomalies_rerun stream_csv_ingest
    """,
    "lineitem": "lineitem_anomalies",
    "payment_feed": "ordered_reports",
    "payments": """
        cardinality approx_cardinality detect_dates column_roles drop_sparse encode_boolean expand_datetime
        expand_free_form_dates label_encode frequency_encode impute_mode feature_variance selection_sweep
        prepare_features forest_fit shop_anomalies pca_variance pca_loadings csv_sink result_report shap_report
        pca_report anomalies_with_free_form_dates detect_anomalies_resume forest_grow_until_stable seed_stability
        free_form_date_anomalies
    """,
    "payments payment_feed": """
        union_by_name prepare_new_rows feature_shift score_new_rows stream_result_upsert category_lookup_merge
    """,
    "payments payment_feed sensor_readings": "missing_ratio",
    "sensor_readings": """
        approx_medians impute_median standardize correlation_matrix drop_low_variance drop_correlated pca_project
        pca_quality detect_anomalies_configured forest_refit_trimmed stream_column_profile
    """,
    "sensor_readings reading_reviews": "tune_forest",
    "sensor_readings saved_features": "weekly_refit stream_pca_axes",
    "sensor_readings saved_features saved_trees": """
        anomaly_score anomaly_flag approx_anomaly_flag contamination_sweep shap_values top_feature shap_importance
        approx_shap_importance shap_dependence top_anomalies anomaly_reasons pca_map_grid stream_explained_scores
        stream_anomaly_rates result_merge anomaly_what_if anomaly_patterns
    """,
    "sensor_readings saved_features saved_trees reading_reviews": "detection_quality cutoff_from_reviews",
}
TABLES_BY_JOB = {
    job: tables.split()
    for tables, jobs in _JOBS_BY_TABLES.items()
    for job in jobs.split()
}
