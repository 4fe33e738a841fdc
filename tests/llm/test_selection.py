"""Quality scores, source mixtures, vector search and URL rules against what they should find."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import mixed_sources
from dnsight.llm.jobs import URL_RULES, quality_scores, table
from dnsight.llm.mixing import mix
from dnsight.llm.quality import fit, learned_features, passage_features, score_quality, train, with_good_quality
from dnsight.llm.url_rules import Rule, judge_urls


def test_quality_of_held_out_documents(spark, mid_dir):
    scores = quality_scores(spark, mid_dir).where("held_out").join(table(spark, mid_dir, "labels"), "doc_id")
    rows = scores.select("quality", "score", "predicted").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins >= 0.95 * len(good) * len(bad)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.9 * len(rows)


def test_long_texts_are_learned_from_evenly_spread_passages():
    rng = random.Random(3)
    text = "".join(rng.choice("abc ,.") for _ in range(700_000))
    every = np.concatenate(list(passage_features(text)))
    assert np.array_equal(learned_features(text, 1000), every)
    for most in (1, 10, 32, 699):
        step = next(2**i for i in range(20) if len(every[:: 2**i]) <= most)
        assert np.array_equal(learned_features(text, most), every[::step])


def test_quality_of_odd_texts(spark):
    rows = [(1, None, None), (2, "", 0.5), (None, "x" * 3_000_000, None), (3, " ", 1.0), (3, "It was late.", 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    no_labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    for model in (train(documents, no_labels), train(documents.limit(0), no_labels.limit(0)), fit([], [])):
        got = score_quality(documents, model).collect()
        assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
        kept = with_good_quality(documents, model)
        assert kept.columns == documents.columns
        assert kept.count() == sum(r["predicted"] for r in got)


def mixture_rows():
    rng = random.Random(8)
    size = {("en", "big"): 900, ("en", "small"): 40, ("de", "big"): 200, (None, "small"): 30}
    keys = [key for key, count in size.items() for _ in range(count)]
    return [(i, " ".join(["word"] * rng.randint(1, 30)), *key, 1) for i, key in enumerate(keys)]


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixture_gives_each_leaf_its_share(spark, epochs):
    rows = mixture_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    budget = 6000
    taken, size = defaultdict(int), defaultdict(int)
    got = mix(documents, levels, {("en",): 2.0}, tokens=budget, epochs=epochs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    for r in got:
        assert 0 <= r["copies"] <= epochs
        taken[r["lang"], r["source"]] += r["n_tokens"] * r["copies"]
        size[r["lang"], r["source"]] += r["n_tokens"]
    room = {k: n * epochs for k, n in size.items()}
    # The languages' weights are 2, 1 and 1; the one without a name is too small for its quarter.
    none = min(room[None, "small"], budget / 4)
    german = min(room["de", "big"], (budget - none) / 3)
    english = budget - none - german
    small = min(room["en", "small"], english / 2)
    want = {(None, "small"): none, ("de", "big"): german, ("en", "small"): small, ("en", "big"): english - small}
    for key, share in want.items():
        assert share - 30 <= taken[key] <= share + 1e-6, key


def test_mixed_sources_repeat_the_documents_of_scarce_languages(spark):
    size = {"en": 600, "de": 170, "fr": 160, "es": 70}
    langs = [lang for lang, count in size.items() for _ in range(count)]
    # Some rows share an id or have none; each counts by itself.
    rows = [(None if i % 50 == 0 else i // 2, f"{i} " + "word " * 20, lang, f"s{i % 2}") for i, lang in enumerate(langs)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixed_sources(spark, documents, "")
    assert mixed.columns == documents.columns
    got = Counter(tuple(r) for r in mixed.collect())
    assert set(got) <= set(rows)
    for lang, share in {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}.items():
        copies = [got[r] for r in rows if r[2] == lang]
        assert abs(sum(copies) / got.total() - share) < 0.02
        assert max(copies) - min(copies) <= 1


def test_pipeline_of_clashing_columns_and_of_no_rows(spark, tmp_path):
    text = "The library opened in 1911, and its reading room still keeps the first catalogue. " * 3
    rows = [(i, f"{text}{i}", "en", "web", "mine", -1, 7, None) for i in range(12)] + [(0, None, None, None, None, None, None, None)]
    names = "doc_id long, text string, lang string, source string, _row_number string, _copies int, copies int, document string"
    documents = spark.createDataFrame(rows, names)
    docs = documents
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
    got = docs.collect()
    assert got and {tuple(r) for r in got} <= set(rows)
    for name, rows_kept in (("some", documents), ("none", documents.limit(0))):
        rows_kept.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.count() == 0


def test_mixture_of_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "some words", None), (2, "", "b"), (3, "x " * 50_000, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(documents, {"source": F.col("source")}).collect()
    assert [r["copies"] for r in got] == [1] * 5
    assert all(r["copies"] == 0 for r in mix(documents, {"source": F.col("source")}, {("b",): 0, (None,): 0, ("a",): 0}).collect() if r["n_tokens"])
    assert mix(documents.limit(0), {"source": F.col("source")}).collect() == []


def plain_verdict(url, rules):
    """By trying every rule."""
    _, mark, rest = (url or "").partition("://")
    host = path = ""
    if mark:
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:]
        path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if host and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_rules_match_trying_each(spark):
    rules = [*URL_RULES, Rule("a.org", "/fr/x", "block"), Rule("b.a.org", "/", "allow"), Rule("org", "/fr/xy", "allow")]
    hosts = ["example.net", "m.Example.NET", "notexample.net", "net", "x.net", "example.com", "a.org", "b.a.org", "c.b.a.org", "ba.org", "org", "", "é.org", "net."]
    paths = ["", "/", "/en/", "/en", "/de/1?/fr/", "/fr/xyz", "/fr/x#://", "?q=/", "/FR/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://", "a://b://c", "http://a.org/fr/x\n/y"]
    rows = [(i, url, "old") for i, url in enumerate(urls + urls[:9])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = {r["page_id"]: tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(url, rules) for i, url, _ in rows}
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_many_url_rules_as_a_table(spark):
    rng = random.Random(12)

    def host(most):
        return ".".join(rng.choice(["a", "b", "ab", "a-b", "é"]) for _ in range(rng.randint(1, most)))

    def path(most):
        return "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, most)))

    named = {(host(3), path(3)): rng.choice(["allow", "block"]) for _ in range(400)}
    rules = [Rule(*at, verdict) for at, verdict in named.items()]
    # Listed twice: the block counts. Without a host: fits nothing.
    listed = [*rules, *(Rule(r.host.upper(), r.path, "allow") for r in rules[:50] if r.host.isascii()), (None, "/", "block"), ("", None, "block")]
    urls = [f"http://{host(5)}{path(6)}" for _ in range(2000)] + ["http://a.b/x"] * 1500 + [None] * 500
    pages = spark.createDataFrame(list(enumerate(urls)), "key long, url string")
    table = spark.createDataFrame(listed, "host string, path string, verdict string")
    got = {r["key"]: tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in judge_urls(pages, table, "none").collect()}
    for i, url in enumerate(urls):
        *found, rule, verdict = plain_verdict(url, rules)
        assert got[i] == (*found, rule, verdict if rule else "none")
