"""Tests that every job expressible in SQL matches its reference SQL definition."""

from __future__ import annotations

import pytest

from clickstrata.definitions import definition
from tests.support import (
    assert_same_rows,
    large_data_routes,
    run_selected_jobs,
    run_sql,
)

DEFINITIONS = {
    "bronze_ingest": "bronze/ingested_rows",
    "landing_schema_inference": "bronze/inferred_fields",
    "bronze_schema_evolution": "bronze/columns_by_run",
    "landing_rescue_values": "bronze/rescued_values",
    "bronze_rescue_repair": "bronze/repaired_rows",
    "bronze_column_profile": "bronze/column_profile",
    "bronze_file_lineage": "bronze/file_lineage",
    "duplicate_event_report": "bronze/duplicate_events",
    "product_purchase_report": "bronze/product_purchases",
    "user_spend_report": "bronze/user_spend",
    "silver_cleanse": "silver/cleansed_events",
    "layer_reconciliation": "silver/fates_by_file",
    "late_event_loss": "silver/late_rows",
    "silver_batch_rebuild": "silver/rebuilt_events",
    "silver_merge_backlog": "silver/merged_events",
    "silver_rule_report": "silver/rule_counts",
    "silver_quarantine": "silver/quarantined_rows",
    "silver_versioned_rollback": "silver/version_sizes",
    "gold_daily_user_metrics": "gold/daily_user_metrics",
    "gold_product_daily_metrics": "gold/product_daily_metrics",
    "gold_incremental_refresh": "gold/refreshed_product_metrics",
    "gold_rule_report": "gold/rule_counts",
    "gold_channel_metrics": "gold/channels",
    "session_summary": "gold/sessions",
    "medallion_first_run": "medallion/user_metrics_after_one_run",
    "medallion_daily_runs": "medallion/product_metrics_after_daily_runs",
    "users_change_set": "users/change_set",
    "users_merge_changes": "users/merged_users",
    "users_time_travel": "users/earlier_users",
    "users_history_intervals": "users/validity_intervals",
    "purchases_user_as_of": "users/purchases_with_user",
    "identity_clusters": "users/account_clusters",
    "orphan_user_events": "users/orphans",
    "users_mask_publish": "privacy/masked_users",
    "events_masked_export": "privacy/masked_events",
    "mask_anonymity_audit": "privacy/anonymity",
    "rescued_data_masking": "privacy/masked_leaks",
    "user_erasure": "privacy/erased_rows",
    "backup_sync_changes": "backup/row_changes",
    "backup_verify_content": "backup/differences_by_day",
    "backup_restore": "backup/restore_effect",
    "failover_impact": "backup/users_hit_by_failover",
    "backup_list": "catalog/backup_states",
    "table_version_history": "catalog/version_history",
    "rollback_plan": "catalog/rollbacks",
    "retention_plan": "catalog/retention",
    "scan_pruning_report": "catalog/pruning",
    "ordered_funnel": "analytics/funnel",
    "purchase_attribution": "analytics/attribution",
    "rolling_active_users": "analytics/active_users",
    "cohort_retention": "analytics/cohorts",
    "user_value_scores": "analytics/buyer_scores",
    "top_products_daily": "analytics/best_sellers",
    "revenue_cube": "analytics/weekly_cube",
    "product_traffic_spikes": "analytics/traffic_spikes",
    "product_also_viewed": "analytics/nearest_products",
    "frequent_purchase_sets": "analytics/frequent_sets",
    "stream_gold_upsert": "gold/daily_user_metrics",
    "stream_abandoned_carts": "streaming/abandoned_carts",
    "stream_burst_alerts": "streaming/bursts",
    "stream_product_windows": "streaming/product_windows",
    "stream_user_visits": "streaming/visits",
    "stream_view_cart_pairs": "streaming/view_cart_pairs",
    "stream_users_replica": "streaming/users_replica",
    "stream_landing_monitor": "streaming/file_health",
}

pytestmark = pytest.mark.parametrize("job", DEFINITIONS)


def assert_matches_definition(results: dict, job: str, data_dir: str) -> None:
    expected = run_sql(definition(DEFINITIONS[job]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root) -> dict:
    return run_selected_jobs(request, spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir) -> dict:
    with large_data_routes(spark):
        return run_selected_jobs(request, spark, awkward_dir)


def test_matches_sql_on_sample_data(sample_results, data_root, job):
    assert_matches_definition(sample_results, job, str(data_root / "sf0.01"))


def test_matches_sql_on_edge_case_data_with_hot_keys(awkward_results, awkward_dir, job):
    assert_matches_definition(awkward_results, job, awkward_dir)
