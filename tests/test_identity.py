"""Client matches and dead names on made-up logs: exact, and dealt to many tasks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dnsight.operators import identity, services
from dnsight.operators.identity import identify_clients
from dnsight.operators.services import dead_services


@pytest.mark.parametrize("block_domains", [identity.BLOCK_DOMAINS, 40])
def test_best_matches_are_exact_however_clients_are_dealt(spark, monkeypatch, block_domains):
    monkeypatch.setattr(identity, "BLOCK_DOMAINS", block_domains)
    rng = random.Random(6)
    sets = {f"c{i}": set(rng.sample("abcdefghij", rng.randint(1, 6))) | {f"own{i}"} for i in range(60)} | {"alone": {"x"}}
    named = {f"c{i}" for i in range(25)}
    logs = spark.createDataFrame([(c, d) for c, own in sets.items() for d in own] * 2, "client string, domain string")
    devices = spark.createDataFrame([(i, c, c.upper(), "IoT") for i, c in enumerate(sorted(named))],
                                    "id long, ip string, friendly_name string, device_type string")
    joins = []
    join = type(logs).join
    monkeypatch.setattr(type(logs), "join", lambda self, other, *how: joins.append({*self.columns, *other.columns}) or join(self, other, *how))
    got = {r.client: r for r in identify_clients(logs, devices).collect()}
    # Clients never meet their matches row by row.
    assert not any({"client", "match_client", "domain"} <= columns for columns in joins)
    assert got.keys() == sets.keys() - named
    for client, row in got.items():
        own = sets[client]
        score = lambda c: (-len(own & sets[c]) / len(own | sets[c]), -len(own & sets[c]), c)
        best = min(named, key=score)
        shared = len(own & sets[best])
        assert (row.num_domains, row.shared_domains, row.similarity) == (len(own), shared, -score(best)[0])
        assert (row.match_client, row.match_name) == ((best, best.upper()) if shared else (None, None))


def test_rows_of_one_dead_name_are_dealt_to_several_tasks(spark, monkeypatch):
    rows = [(i, 1000 + i, f"c{i % 2}", "gone.example", 2, 2) for i in range(400)]
    rows += [(1000 + i, 1000 + i, "c0", "here.example", 2, 4) for i in range(200)]
    rows += [(5000, 1099, "c1", "gone.example", 2, 4), *rows[:50]]
    logs = spark.createDataFrame(rows, "id long, timestamp long, client string, domain string, status int, reply_type int")
    status = spark.createDataFrame([(2, "permitted")], "status_id int, result string")
    tasks: dict[int, int] = defaultdict(int)

    def distinct(asked):
        for row in asked.groupBy(F.spark_partition_id().alias("task")).count().collect():
            tasks[row.task] += row["count"]
        return asked.dropDuplicates(["id"])

    monkeypatch.setattr(services, "distinct_logs", distinct)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = {(r.client, r.name, r.num_queries) for r in dead_services(logs, status).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {("c0", "gone.example", 150), ("c1", "gone.example", 150)}
    assert len(tasks) > 1 and max(tasks.values()) < 300
