"""Physical plans: bounds reach the Parquet scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dnsight.plans import activity, anomalies, domains, statistics


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scan_of(text: str, table: str) -> str:
    """The formatted scan node that reads ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    hits = [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]
    assert hits, f"no scan of {table}"
    return "\n".join(hits)


def test_view_bounds_and_columns_reach_the_scan(spark, small_dir):
    scan = scan_of(plan_text(activity.enriched_queries(spark, small_dir)), "dns_logs")
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "GreaterThanOrEqual(timestamp," in pushed
    assert "LessThanOrEqual(timestamp," in pushed
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "forward" not in read and "additional_info" not in read and "reply_time" not in read


JVM_ONLY = {
    "anomalous_device_hours": anomalies.anomalous_device_hours,
    "hourly_zscores": anomalies.hourly_zscores,
    "network_wide_events": anomalies.network_wide_events,
    "device_stats": statistics.device_stats,
    "uniformity_test": statistics.uniformity_test,
    "baseline_shift": statistics.baseline_shift,
    "clean_domains": domains.clean_domains,
    "domain_stats": domains.domain_stats,
    "retry_sessions": domains.retry_sessions,
    "query_cadence": domains.query_cadence,
    "activity_heatmap": activity.activity_heatmap,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_core_jobs_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(JVM_ONLY[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def window_nodes(text: str) -> list[tuple[str, str]]:
    """(input columns, partition keys) of every Window node of a formatted plan."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", text):
        if re.match(r"\(\d+\) Window\b", block):
            cols = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
            args = re.search(r"Arguments: (.*)", block).group(1)
            keys = re.search(r"\], \[([^\]]*)\], \[[^\]]*\]\s*$", args).group(1)
            out.append((cols, keys))
    return out


def test_session_windows_over_log_rows_are_bucketed(spark, small_dir):
    nodes = window_nodes(plan_text(domains.retry_sessions(spark, small_dir)))
    over_rows = [keys for cols, keys in nodes if re.search(r"\bid#", cols)]
    assert over_rows, "no window over log rows found"
    for keys in over_rows:
        assert re.search(r"\b_b#", keys), keys
    assert all(keys.strip() for _, keys in nodes)


BELOW_SHUFFLE = {
    "top_domains": (domains.top_domains, ("= 3D-Printer)", "2026-04-06")),
    "device_hourly_profile": (activity.device_hourly_profile, ("= Smart Plug)",)),
    "slot_drilldown_daily": (activity.slot_drilldown_daily, ("dayofweek(", "hour(")),
}


@pytest.mark.parametrize("name", sorted(BELOW_SHUFFLE))
def test_filters_apply_before_rows_are_shuffled(spark, small_dir, name):
    job, conditions = BELOW_SHUFFLE[name]
    nodes = re.split(r"\n(?=\(\d+\) )", plan_text(job(spark, small_dir)))
    first = next(i for i, node in enumerate(nodes) if re.match(r"\(\d+\) Exchange\b", node))
    early = "\n".join(node for node in nodes[:first] if "Condition" in node)
    for condition in conditions:
        assert condition in early


def test_jobs_on_distinct_values_do_not_shuffle_by_id(spark, small_dir):
    for job in (activity.device_list, domains.device_domains, statistics.sporadic_devices):
        assert not re.search(r"hashpartitioning\([^)]*\bid#", plan_text(job(spark, small_dir)))
