"""Operators that relate rows to each other, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import sharding, shingle_join, url_filter, vector_join
from stratum.operators.components import connected_components
from stratum.session import shared_dir


def components(edges, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    shared_dir(spark)
    edges = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(200, 230)] + [(1, 2), (2, 3), (3, 1), (5, 5), (9, None)]
    edges += [(40, 31), (31, 35), (35, 30), (30, 60)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    real = [(a, b) for a, b in edges if b is not None and a != b]
    assert {r.id: r.component for r in found} == components(real, {n for e in real for n in e})
    assert len(found) == len({r.id for r in found})


def sets_of(texts, words):
    out = []
    for t in texts:
        w = (t or "").lower().split()
        out.append({tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()})
    return out


@pytest.mark.parametrize("words, percent, rows, grams", [(4, 85, 4, 1 << 20), (5, 80, 512, 600)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, words, percent, rows, grams):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{n}" for n in range(300)]
    common = " ".join(rng.choice(vocabulary, 60))
    texts = [None, "", " \t\n", "one", "One", "one two three", "a b c d", "A B C D"]
    for _ in range(12):
        base = rng.choice(vocabulary, rng.integers(20, 300)).tolist()
        for _ in range(rng.integers(1, 25)):
            copy = list(base)
            for at in rng.integers(0, len(base), rng.integers(0, 1 + len(base) // 40)):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
        texts.append(" ".join(rng.choice(vocabulary, 40)) + " " + common)
    texts.append(" ".join(rng.choice(vocabulary, 9000)))
    # Small blocks, by rows or by n-grams, make large columns and clusters meet as pairs of blocks.
    monkeypatch.setattr(shingle_join, "COLUMN_ROWS", 4)
    monkeypatch.setattr(shingle_join, "CLUSTER_ROWS", rows)
    monkeypatch.setattr(shingle_join, "CLUSTER_GRAMS", grams)
    sets = sets_of(texts, words)
    edges = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(edges, range(len(sets)))
    rows = [(n, t, "x", 1.5) for n, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component string, size double").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(frame, words, percent).collect()}
    assert found == {n: (len(s), root[n]) for n, s in enumerate(sets)}


def test_similar_documents_of_an_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_join, "LEAF_ROWS", 4)
    rng = np.random.default_rng(3)
    rows = []
    for n in range(300):
        centre = np.random.default_rng(n % 23).normal(size=12)
        rows.append((n, (centre + rng.normal(size=12) * 0.11).tolist(), n % 2 if n % 11 else None))
    rows += [(300, None, 1), (301, [0.0] * 12, 1), (302, [float("nan")] * 12, 1), (303, [None] * 12, 1),
             (304, [1e200 * x for x in rows[1][1]], 1), *((n, rows[1][1], 1) for n in range(400, 460)), (305, [float("inf")] + [1.0] * 11, 1), (306, [], 1)]
    sound = {i: np.array(v) / np.abs(v).max() for i, v, l in rows if l is not None and (i < 300 or i == 304 or i >= 400)}
    unit = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    label = {i: l for i, _, l in rows}
    edges = [(a, b) for a in unit for b in unit if b < a and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = components(edges, label)
    links = {i: sum(i in e for e in edges) for i in label}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit("x"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_vectors(frame).collect()}
    assert edges and found == {i: (links[i], root[i], root[i] == i) for i in label}


def test_rows_that_share_an_id_are_separate_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (3, [0.0, 1.0], 1), (3, [0.0, 1.0], 1), (4, [0.0, 1.0], 2)]
    found = vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 1, 1), (2, 3, 1), (2, 3, 1), (3, 4, 1), (3, 4, 1), (4, 0, 4)]


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [2.0, 0.0], 0), (4, [1.0, 0.0, 0.0], 0), (5, [3.0, 0.0, 0.0], 0), (6, [1.0], 0)]
    found = vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_near_vectors_of_an_empty_table(spark):
    assert vector_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_shards_share_the_table_and_move_little():
    names = [f"s{n}" for n in range(10)]
    table = sharding.lookup_table(names, 5003)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 5003


def test_placing_keeps_all_rows_and_spreads_null_keys(spark):
    rows = [(n % 50, f"t{n}", "old") for n in range(200)] + [(None, f"u{n}", None) for n in range(100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.place(frame, "doc_id", [f"s{n}" for n in range(8)], 503).collect()
    assert len(found) == 300
    assert len({(r.doc_id, r.shard) for r in found if r.doc_id is not None}) == 50
    assert len({r.shard for r in found if r.doc_id is None}) == 8
    with pytest.raises(ValueError):
        sharding.lookup_table([])


def test_placing_is_plain_sql(spark):
    frame = sharding.place(spark.createDataFrame([(1,)], "doc_id long").selectExpr("doc_id"), "doc_id", ["a", "b"], 13)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_longest_rule_wins(spark):
    pages = [(1, "http://A.Example.COM/en/1?q", ""), (2, "https://www.example.com/en/", None), (3, "x://shop.com", ""), (4, None, ""),
             (5, "no host", None), (6, "http://a.net/es/x", ""), (7, "http://a.net/de/x", ""), (8, "http://notexample.com/en/1", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(frame).collect()}
    assert found[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[3] == ("shop.com", "", None, "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == ("net/es/", "block") and found[8][2:] == ("com/", "allow")


def test_distrust_flows_back_to_who_links_there(spark):
    to = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [(1, "http://bad.net/es/1", ""), (2, "http://farm.org/1", to("bad.net")), (3, "http://good.org/1", to("fine.com")),
             (4, "http://fine.com/1", to("good.org")), (5, "http://farm.org/2", to("bad.net", "bad.net"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    strict = [url_filter.Rule("net", "/es/", False), url_filter.Rule("com", "/", True)]
    found = {r.page_id: r.verdict for r in url_filter.judge(frame, strict).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block"}
    assert url_filter.judge(frame.limit(0)).count() == 0


def test_hosts_of_a_domain_connect_without_pages_of_its_own(spark):
    hosts = ["a.b.shop.org", "c.shop.org", "one.org", "x.co.uk", "y.co.uk", "10.0.0.1", ""]
    pages = spark.createDataFrame([(h, "<a href='/x'>") for h in hosts], "host string, html string")
    up = {("a.b.shop.org", "b.shop.org"), ("b.shop.org", "shop.org"), ("c.shop.org", "shop.org")}
    assert {tuple(e) for e in url_filter.host_edges(pages).collect()} == {(*e, 1) for a, b in up for e in ((a, b), (b, a))}


def test_scores_equal_a_plain_pagerank(spark):
    shared_dir(spark)
    rng = np.random.default_rng(5)
    links = rng.random((12, 12)) * (rng.random((12, 12)) < 0.3)
    links /= np.maximum(links.sum(axis=1, keepdims=True), 1e-9)
    start = np.where(np.arange(12) < 3, 0.5, 0.0)
    passed = spark.createDataFrame([("distrust", str(b), str(a), float(links[a, b])) for a, b in np.argwhere(links > 0)],
                                   "kind string, source string, target string, share double")
    seeds = spark.createDataFrame([("distrust", str(k), 0.5) for k in range(3)], "kind string, host string, score double")
    want = np.linalg.solve(np.eye(12) - url_filter.DAMPING * links, start)
    found = {int(r.host): r.score for r in url_filter.spread(seeds, passed).collect()}
    assert all(abs(found.get(k, 0.0) - want[k]) < url_filter.TOLERANCE for k in range(12))


def test_few_hosts_are_scored_in_few_tasks(spark):
    shared_dir(spark)
    key, ring = "spark.sql.adaptive.coalescePartitions.enabled", [("trust", str(k), str((k + 1) % 9), 1.0) for k in range(9)]
    passed = spark.createDataFrame(ring, "kind string, source string, target string, share double").repartition(16)
    seeds = spark.createDataFrame([("trust", "0", 1.0)], "kind string, host string, score double")
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        scores = url_filter.spread(seeds, passed)
        assert scores.count() == 9 and scores.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(key, before)


def test_distrust_does_not_thin_out_in_a_farm(spark):
    to = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    farm = [f"farm{n}.org" for n in range(40)]
    pages = [(h, to("bad.net")) for h in farm] + [
        ("bad.net", to(*farm, "fine.com", "news.org")), ("fine.com", to("news.org")), ("news.org", to("bad.net", "fine.com", "else.org")),
        ("else.org", ""), ("one.ring.org", ""), ("two.ring.org", ""), ("www.alone.org", "")]
    frame = spark.createDataFrame([(n, f"http://{h}/", html) for n, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    rules = [url_filter.Rule("bad.net", "/", False), url_filter.Rule("one.ring.org", "/", False), url_filter.Rule("com", "/", True)]
    blocked = {r.host for r in url_filter.judge(frame, rules).where("verdict = 'block'").collect()}
    assert blocked == {*farm, "bad.net", "one.ring.org", "two.ring.org"}
