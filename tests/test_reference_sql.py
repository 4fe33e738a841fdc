"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from dnsight.plans import activity, anomalies, domains, identity, investigation, statistics

CASES = {
    "enriched_queries": (activity.enriched_queries, activity.ENRICHED_QUERIES_SQL, False),
    "category_query_count": (activity.category_query_count, activity.CATEGORY_QUERY_COUNT_SQL, False),
    "device_list": (activity.device_list, activity.DEVICE_LIST_SQL, False),
    "device_presence": (activity.device_presence, activity.DEVICE_PRESENCE_SQL, True),
    "activity_by_dow_hour": (activity.activity_by_dow_hour, activity.ACTIVITY_BY_DOW_HOUR_SQL, True),
    "daily_counts": (activity.daily_counts, activity.DAILY_COUNTS_SQL, False),
    "blocked_share": (activity.blocked_share, activity.BLOCKED_SHARE_SQL, False),
    "outage_hours": (activity.outage_hours, activity.OUTAGE_HOURS_SQL, False),
    "busy_hours": (activity.busy_hours, activity.BUSY_HOURS_SQL, True),
    "activity_heatmap": (activity.activity_heatmap, activity.ACTIVITY_HEATMAP_SQL, True),
    "hour_band_comparison": (activity.hour_band_comparison, activity.HOUR_BAND_COMPARISON_SQL, False),
    "slot_drilldown_daily": (activity.slot_drilldown_daily, activity.SLOT_DRILLDOWN_DAILY_SQL, True),
    "slot_drilldown_hourly": (activity.slot_drilldown_hourly, activity.SLOT_DRILLDOWN_HOURLY_SQL, True),
    "device_slot_drilldown": (activity.device_slot_drilldown, activity.DEVICE_SLOT_DRILLDOWN_SQL, True),
    "device_hourly_profile": (activity.device_hourly_profile, activity.DEVICE_HOURLY_PROFILE_SQL, True),
    "device_full_history": (activity.device_full_history, activity.DEVICE_FULL_HISTORY_SQL, True),
    "recent_queries": (activity.recent_queries, activity.RECENT_QUERIES_SQL, False),
    "anomalous_device_hours": (anomalies.anomalous_device_hours, anomalies.ANOMALOUS_HOURS_SQL, False),
    "hourly_counts": (anomalies.hourly_counts, anomalies.HOURLY_COUNTS_SQL, False),
    "hourly_zscores": (anomalies.hourly_zscores, anomalies.HOURLY_ZSCORES_SQL, False),
    "anomalous_hours": (anomalies.anomalous_hours, anomalies.ANOMALOUS_HOURS_SQL, False),
    "anomaly_scope": (anomalies.anomaly_scope, anomalies.ANOMALY_SCOPE_SQL, False),
    "anomalies_per_device": (anomalies.anomalies_per_device, anomalies.ANOMALIES_PER_DEVICE_SQL, False),
    "device_zscore_series": (anomalies.device_zscore_series, anomalies.DEVICE_ZSCORE_SERIES_SQL, True),
    "anomaly_rate": (anomalies.anomaly_rate, anomalies.ANOMALY_RATE_SQL, False),
    "network_wide_events": (anomalies.network_wide_events, anomalies.NETWORK_WIDE_EVENTS_SQL, False),
    "threshold_sweep": (anomalies.threshold_sweep, anomalies.THRESHOLD_SWEEP_SQL, False),
    "seasonal_zscores": (anomalies.seasonal_zscores, anomalies.SEASONAL_ZSCORES_SQL, False),
    "daily_median_max": (statistics.daily_median_max, statistics.DAILY_MEDIAN_MAX_SQL, True),
    "device_stats": (statistics.device_stats, statistics.DEVICE_STATS_SQL, True),
    "sporadic_devices": (statistics.sporadic_devices, statistics.SPORADIC_DEVICES_SQL, False),
    "device_domains": (domains.device_domains, domains.DEVICE_DOMAINS_SQL, False),
    "top_domains": (domains.top_domains, domains.TOP_DOMAINS_SQL, True),
    "reply_latency_hours": (activity.reply_latency_hours, activity.REPLY_LATENCY_HOURS_SQL, False),
    "device_domain_churn": (domains.device_domain_churn, domains.DEVICE_DOMAIN_CHURN_SQL, False),
    "identify_clients": (identity.identify_clients, identity.IDENTIFY_CLIENTS_SQL, False),
    "attributed_queries": (identity.attributed_queries, identity.ATTRIBUTED_QUERIES_SQL, False),
    "dead_services": (identity.dead_services, identity.DEAD_SERVICES_SQL, False),
    "periodic_traffic": (investigation.periodic_traffic, investigation.PERIODIC_TRAFFIC_SQL, False),
}


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, cons, name, where):
    job, sql, ordered = CASES[name]
    data_dir, con = cons[where]
    assert_same_rows(job(spark, data_dir), con, sql, ordered=ordered)
