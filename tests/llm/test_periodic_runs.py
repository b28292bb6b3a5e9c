"""Periodic runs against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from stratum.llm import periodic_runs


def brute_force(words, copies=4, shortest=6):
    """Every stretch that keeps some period, by its smallest one."""
    smallest = {}
    for period in range(1, len(words) // copies + 1):
        at = 0
        while at + period < len(words):
            end = at + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at >= max(shortest, copies * period):
                smallest.setdefault((at, end - at), period)
            at = max(at + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in smallest.items())


def looping(rng, kinds):
    """Made-up words in which stretches repeat, some inside others."""
    words = []
    for _ in range(rng.randint(1, 8)):
        part = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            part = part[:3] * 5 + part[3:]
        words += (part * rng.choice([1, 1, 2, 4, 5, 9]))[: rng.randint(1, 70)]
    return words


@pytest.mark.parametrize("copies, shortest", [(4, 6), (3, 5), (2, 2)])
def test_runs_equal_brute_force(copies, shortest):
    rng = random.Random(11)
    hits = 0
    for case in range(1500):
        words = looping(rng, rng.choice([2, 3, 8, 50]))
        found = periodic_runs.find_runs(words, copies, shortest)
        assert found == brute_force(words, copies, shortest), words
        hits += bool(found)
    assert hits > 300


def test_a_text_of_one_long_loop():
    words = [str(n % 1000) for n in range(9999)]
    assert periodic_runs.find_runs(words) == [(0, 9999, 1000)]
    assert periodic_runs.find_runs(["a"] * 5) == [] and periodic_runs.find_runs(["a"] * 6) == [(0, 6, 1)]


def test_report_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a a a a a", "a\x0ba  a a a\ta b", "x y x y x y x y z z z z z z z z", "no gap " * 3, "A a A a A a A"]
    rows = [(n % 7, text, "x", 1) for n, text in enumerate(texts)] + [(None, "b b b b b b", None, None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, runs string, collapsed int").repartition(3)
    digest = lambda text: sha256(text.encode()).hexdigest()

    def expected(text):
        words = (text or "").encode().split()
        runs = brute_force(words)
        dropped = {k for s, length, p in runs for k in range(s + p, s + length)}
        kept = " ".join(w.decode() for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(kept))

    found = periodic_runs.run_report(frame).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in found), key=key) == sorted(((r[0], *expected(r[1])) for r in rows), key=key)
    assert periodic_runs.run_report(frame.limit(0)).count() == 0


def test_a_run_needs_a_repetition(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), copies=1)
