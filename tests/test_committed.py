"""Stored tables stay whole when a writer is cut off, and small in parts after many batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dnsight.plans import common, maintenance
from dnsight.sources import committed
from dnsight.sources.tables import run_dir
from dnsight.streaming import derived
from dnsight.streaming.logstore import append_new_ids, batch_rows, compact_store, create_store, read_store


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


@pytest.fixture(scope="module")
def logs(spark, small_dir):
    """Ten days of the small log table."""
    return common.logs(spark, small_dir).where("timestamp >= 1772323200 and timestamp < 1773187200")


@pytest.fixture
def cut_off(monkeypatch):
    """Writers die right before they commit, as long as the switch is on."""
    commit, switch = committed.commit, {"on": False}

    def dying(*args):
        if switch["on"]:
            raise ConnectionError("cut off before the commit")
        commit(*args)

    monkeypatch.setattr(committed, "commit", dying)
    return switch


def test_a_batch_that_was_cut_off_is_stored_once_when_it_runs_again(spark, logs, cut_off):
    store = f"{run_dir(spark, 'cut_off')}/logs"
    first = logs.where("id % 3 = 0")
    create_store(spark, store, first)
    cut_off["on"] = True
    with pytest.raises(ConnectionError):
        append_new_ids(logs, store, 7)
    assert ids(read_store(spark, store)) == ids(first.select("id").distinct())
    cut_off["on"] = False
    for _ in range(2):
        dates = append_new_ids(logs, store, 7)
        assert ids(read_store(spark, store)) == ids(logs.select("id").distinct())
    assert ids(batch_rows(spark, store, dates, 7)) == ids(logs.where("id % 3 != 0").select("id").distinct())


@pytest.fixture
def shuffles(spark, monkeypatch):
    """How often the rows of each written part are shuffled, where no table is small enough to broadcast."""
    write, counts = committed.write_part, []
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(
        committed, "write_part", lambda rows, *a, **b: counts.append(plan(rows).count("Exchange ")) or write(rows, *a, **b)
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield counts
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_overlapping_batch_shuffles_its_rows_once(spark, logs, shuffles):
    store = f"{run_dir(spark, 'overlap')}/logs"
    create_store(spark, store, logs.where("id % 3 = 0"))
    append_new_ids(logs, store)
    assert shuffles == [1, 1]
    assert ids(read_store(spark, store)) == ids(logs.select("id").distinct())


def test_loads_and_their_merge_shuffle_each_row_once(spark, small_dir, shuffles):
    dates = maintenance.compact_log_store(spark, small_dir, loads=3).collect()
    assert shuffles == [1, 1, 1] + [0] * sum(date.files_before > 1 for date in dates)
    assert sum(date.num_rows for date in dates) == common.logs(spark, small_dir).select("id").distinct().count()


def test_a_merge_shuffles_no_row_and_leaves_each_date_in_client_order(spark, logs, shuffles):
    store = f"{run_dir(spark, 'merge')}/logs"
    create_store(spark, store)
    for load in range(3):
        append_new_ids(logs.where(F.col("id") % 3 == load), store)
    shuffles.clear()
    compact_store(spark, store)
    dates = committed.data_files(spark, store)
    assert shuffles == [0] * len(dates) and len(dates) > 1
    for name in dates:
        found = read_store(spark, store).where(F.col("log_date") == name.split("=")[1]).select("client", "id").collect()
        assert found and found == sorted(found, key=lambda row: (row.client is not None, row.client or "", row.id))


def test_a_list_that_was_cut_short_is_not_read(spark):
    table = f"{run_dir(spark, 'short')}/t"
    part = committed.write_part(spark.range(5), table)
    committed.commit(spark, table, [part])
    fs, make = committed._file_system(spark, table)
    stream = fs.create(make(f"{table}/_commits/{2:012d}.json"), False)
    stream.write(bytearray(b'[["load=half'))
    stream.close()
    assert committed.parts(spark, table) == [part]
    committed.commit(spark, table, [])
    assert committed.parts(spark, table) == []


def test_many_batches_leave_few_parts_and_the_same_sums(spark, monkeypatch):
    monkeypatch.setattr(committed, "MERGED_AT_ONCE", 3)
    template = spark.createDataFrame([], "k long, n long")
    series = derived.Series(f"{run_dir(spark, 'series')}/t", template.schema, derived.summed(("k",), "n"))
    for batch in range(1, 31):
        increment = spark.createDataFrame([(batch % 4, batch), (9, 1)], "k long, n long").coalesce(1)
        for _ in range(2 if batch % 10 == 0 else 1):  # a batch that runs again adds nothing
            series.add(increment, batch)
    assert len(committed.parts(spark, series.path)) <= 2 * 4
    want = {k: sum(b for b in range(1, 31) if b % 4 == k) for k in range(4)} | {9: 30}
    assert dict(map(tuple, series.read(spark).collect())) == want


def test_compaction_keeps_rows_and_survives_a_cut(spark, logs, cut_off):
    store = f"{run_dir(spark, 'compact')}/logs"
    create_store(spark, store)
    for load in range(3):
        append_new_ids(logs.where(F.col("id") % 3 == load), store, load + 1)
    rows = lambda: sorted(map(tuple, read_store(spark, store, with_batch=True).collect()), key=str)
    files = lambda: {name: len(sizes) for name, sizes in committed.data_files(spark, store).items()}
    before, opened = rows(), files()
    cut_off["on"] = True
    with pytest.raises(ConnectionError):
        compact_store(spark, store)
    assert rows() == before and files() == opened
    cut_off["on"] = False
    compact_store(spark, store)
    assert rows() == before and set(files().values()) == {1} and max(opened.values()) > 1
    listed = committed.parts(spark, store)
    compact_store(spark, store)
    assert committed.parts(spark, store) == listed
    append_new_ids(logs, store, 9)
    assert rows() == before


def test_large_dates_are_compacted_into_several_files(spark, logs):
    store = f"{run_dir(spark, 'large')}/logs"
    create_store(spark, store)
    for load in range(4):
        append_new_ids(logs.where(F.col("id") % 4 == load), store)
    sizes = committed.data_files(spark, store)
    target = max(sum(x) for x in sizes.values()) // 3 + 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else small tasks are joined
    compact_store(spark, store, target)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    after = committed.data_files(spark, store)
    assert all(len(after[name]) <= len(sizes[name]) for name in sizes)
    assert 1 < max(map(len, after.values())) <= 3
    assert ids(read_store(spark, store)) == ids(logs.select("id").distinct())


def scanned_rows(df) -> int:
    """Rows that the scan of ``df`` handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_client_history_skips_what_cannot_hold_the_client(spark, small_dir):
    logs = common.logs(spark, small_dir).dropDuplicates(["id"])
    client = logs.where("client like '10.%'").groupBy("client").count().orderBy("count", "client").first()[0]
    found = maintenance.client_history(spark, small_dir, client)
    assert ids(found) == ids(logs.where(F.col("client") == client))
    assert 0 < scanned_rows(found) < logs.count() / 2
    assert maintenance.client_history(spark, small_dir, "no such client").collect() == []
