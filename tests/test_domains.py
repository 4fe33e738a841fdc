"""Domain jobs checked against brute-force counts over the enriched view."""

from __future__ import annotations

from collections import Counter

import pytest

from dnsight.functions.domains import clean_domain
from dnsight.operators.domains import blocked_domains
from dnsight.plans import common


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_blocked_domains_match_counts(spark, request, where):
    data_dir = request.getfixturevalue(where)
    v = common.view(spark, data_dir)
    rows = (
        v.where("query_result = 'blocked'")
        .select("friendly_name", clean_domain("domain").alias("d"))
        .collect()
    )
    want = Counter((r.friendly_name, r.d) for r in rows)
    totals = Counter(r.friendly_name for r in rows)
    got = blocked_domains(v).collect()
    assert {(r.device, r.clean_domain): r.blocked_queries for r in got} == dict(want)
    for r in got:
        assert r.share == pytest.approx(want[(r.device, r.clean_domain)] / totals[r.device])
    keys = [(r.device is None, r.device or "", -r.blocked_queries) for r in got]
    assert keys == sorted(keys)
