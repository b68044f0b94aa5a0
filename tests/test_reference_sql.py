"""Each job with a SQL statement of its result is compared with that SQL,
run by DuckDB over the same tables, on a regular and an irregular data set."""

from __future__ import annotations

import pytest

from propwise.plans import campaign, cleaning, impressions, labels, logs, profile, upserts
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (profile.select_features, profile.SELECT_FEATURES_SQL),
    (profile.strip_whitespace, profile.STRIP_WHITESPACE_SQL),
    (profile.sentinel_to_null, profile.SENTINEL_TO_NULL_SQL),
    (profile.normalize_mixed_codes, profile.NORMALIZE_MIXED_CODES_SQL),
    (profile.recode_values, profile.RECODE_VALUES_SQL),
    (profile.fill_constant, profile.FILL_CONSTANT_SQL),
    (profile.fill_mean, profile.FILL_MEAN_SQL),
    (profile.fill_mode, profile.FILL_MODE_SQL),
    (profile.fill_group_mode, profile.FILL_GROUP_MODE_SQL),
    (profile.group_mode, profile.GROUP_MODE_SQL),
    (profile.month_window, profile.MONTH_WINDOW_SQL),
    (profile.shift_month, profile.SHIFT_MONTH_SQL),
    (profile.interval_one_hot, profile.INTERVAL_ONE_HOT_SQL),
    (profile.latest_per_account, profile.LATEST_PER_ACCOUNT_SQL),
    (profile.dedupe_snapshots, profile.DEDUPE_SNAPSHOTS_SQL),
    (profile.left_join_features, profile.LEFT_JOIN_FEATURES_SQL),
    (profile.late_arrival_report, profile.LATE_ARRIVAL_REPORT_SQL),
    (labels.attach_labels, labels.ATTACH_LABELS_SQL),
    (labels.label_snapshot, labels.LABEL_SNAPSHOT_SQL),
    (labels.class_split, labels.CLASS_SPLIT_SQL),
    (labels.union_all_columns, labels.UNION_ALL_COLUMNS_SQL),
    (labels.distinct_customers, labels.DISTINCT_CUSTOMERS_SQL),
    (labels.new_customer_flag, labels.NEW_CUSTOMER_FLAG_SQL),
    (labels.purchase_rate, labels.PURCHASE_RATE_SQL),
    (labels.customer_features, labels.CUSTOMER_FEATURES_SQL),
    (labels.target_rate_encode, labels.TARGET_RATE_ENCODE_SQL),
    (labels.lookup_map, labels.LOOKUP_MAP_SQL),
    (labels.monthly_label_rate, labels.MONTHLY_LABEL_RATE_SQL),
    (labels.account_purchase_history, labels.ACCOUNT_PURCHASE_HISTORY_SQL),
    (logs.union_common_columns, logs.UNION_COMMON_COLUMNS_SQL),
    (logs.ever_held, logs.EVER_HELD_SQL),
    (logs.last_active_month, logs.LAST_ACTIVE_MONTH_SQL),
    (logs.months_since, logs.MONTHS_SINCE_SQL),
    (logs.recency_bucket, logs.RECENCY_BUCKET_SQL),
    (logs.minmax_scale, logs.MINMAX_SCALE_SQL),
    (logs.recency_months, logs.RECENCY_MONTHS_SQL),
    (campaign.customer_max_score, campaign.CUSTOMER_MAX_SCORE_SQL),
    (campaign.top_k_scores, campaign.TOP_K_SCORES_SQL),
    (campaign.top_k_customer_scores, campaign.TOP_K_CUSTOMER_SCORES_SQL),
    (campaign.score_csv_sink, campaign.SCORE_CSV_SINK_SQL),
    (campaign.cv_log_loss, campaign.CV_LOG_LOSS_SQL),
    (campaign.roc_auc, campaign.ROC_AUC_SQL),
    (campaign.campaign_auc_by_month, campaign.CAMPAIGN_AUC_BY_MONTH_SQL),
    (campaign.campaign_score_bands, campaign.CAMPAIGN_SCORE_BANDS_SQL),
    (campaign.outer_join_keys, campaign.OUTER_JOIN_KEYS_SQL),
    (impressions.click_counts, impressions.CLICK_COUNTS_SQL),
    (impressions.bin_count_ratios, impressions.BIN_COUNT_RATIOS_SQL),
    (impressions.offer_purchase_conversion, impressions.OFFER_PURCHASE_CONVERSION_SQL),
    (upserts.account_month_compaction, upserts.ACCOUNT_MONTH_COMPACTION_SQL),
    (logs.product_change_conversion, logs.PRODUCT_CHANGE_CONVERSION_SQL),
    (cleaning.input_column_profile, cleaning.INPUT_COLUMN_PROFILE_SQL),
    (impressions.one_hot, impressions.ONE_HOT_SQL),
    (impressions.offer_click_ratio_encode, impressions.OFFER_CLICK_RATIO_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)
