"""The log store and its streamed tables agree with the batch jobs, across restarts.

Exports are cut from the small log table into files that overlap, repeat
rows and arrive late; a second run over the same folders picks up only
the new file and must leave every table as if all rows had come at once.
"""

from __future__ import annotations

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import rows_of_spark
from dnsight.operators import activity, sessions, series
from dnsight.plans import common
from dnsight.sources.tables import table_path
from dnsight.streaming.jobs import stream_log_tables
from dnsight.streaming.logstore import append_log_batch, create_store, read_store


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture(scope="module")
def exports(small_dir):
    """Four export files: three overlapping id ranges, then a late file of old rows."""
    t = pq.read_table(table_path(small_dir, "dns_logs"))
    ids = t.column("id")
    lo, hi = pc.min(ids).as_py(), pc.max(ids).as_py()
    step = (hi - lo) // 3 + 1
    pieces = []
    for k in range(3):
        a, b = lo + k * step, lo + (k + 1) * step + step // 5
        pieces.append(t.filter(pc.and_(pc.greater_equal(ids, a), pc.less(ids, b))))
    late = t.filter(pc.equal(pc.bit_wise_and(ids, 7), 3))
    return pieces, late


def test_stream_restart_matches_batch(spark, small_dir, exports):
    pieces, late = exports
    src = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp") + "/tables"
    for k, piece in enumerate(pieces):
        pq.write_table(piece, f"{src}/export_{k}.parquet")
    status, devices = common.status(spark, small_dir), common.devices(spark, small_dir)
    stream_log_tables(spark, src, out, status, devices, max_files_per_trigger=1)
    pq.write_table(late, f"{src}/export_late.parquet")
    tables = stream_log_tables(spark, src, out, status, devices, max_files_per_trigger=1)

    logs = common.logs(spark, small_dir)
    stored = tables.logs()
    assert stored.count() == stored.select("id").distinct().count()
    assert stored.count() == logs.select("id").distinct().count()

    view = common.view(spark, small_dir)
    _same(tables.hourly_counts(), series.hourly_counts(view))
    _same(tables.outage_hours(), activity.outage_hours(logs))
    _same(tables.retry_sessions(), sessions.retry_sessions(view))


def test_append_is_idempotent(spark, small_dir):
    logs = common.logs(spark, small_dir)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/logs"
    first = logs.where("id % 2 = 0")
    create_store(spark, store, first)
    n0 = read_store(spark, store).count()
    assert n0 == first.select("id").distinct().count()
    n1 = append_log_batch(spark, store, logs).count()
    assert n1 == logs.select("id").distinct().count()
    assert append_log_batch(spark, store, logs).count() == n1
