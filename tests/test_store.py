"""The stored log table behind the analyses, and the CSV export."""

from __future__ import annotations

from dnsight.operators.series import hourly_counts
from dnsight.plans import anomalies, common
from dnsight.sources.tables import run_dir
from dnsight.streaming.logstore import BATCH, append_log_batch, create_store, read_store

from test_plans import plan_text


def test_stored_logs_give_the_same_series_and_skip_other_days(spark, odd_dir):
    store = f"{run_dir(spark, 'stored_view')}/logs"
    create_store(spark, store, common.logs(spark, odd_dir))
    status, devices = common.status(spark, odd_dir), common.devices(spark, odd_dir)
    view = common.stored_view(spark, store, status, devices)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(hourly_counts(view)) == rows(anomalies.hourly_counts(spark, odd_dir))
    day = common.stored_view(spark, store, status, devices, "2026-04-06 00:00:00", "2026-04-06 23:59:59")
    plan = plan_text(hourly_counts(day))
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert "(log_date" in plan and ">= 2026-04-06)" in plan and "<= 2026-04-07)" in plan


def test_appended_exports_carry_no_tag_and_never_repeat(spark, odd_dir):
    logs = common.logs(spark, odd_dir)
    store = f"{run_dir(spark, 'appended')}/logs"
    create_store(spark, store, logs.where("id % 2 = 0"))
    total = logs.select("id").distinct().count()
    for _ in range(2):
        assert append_log_batch(spark, store, logs).count() == total
    assert {r[0] for r in read_store(spark, store, with_batch=True).select(BATCH).distinct().collect()} == {0, None}
