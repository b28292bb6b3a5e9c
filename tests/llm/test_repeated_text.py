"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from stratum.llm import repeated_text


def brute_force(texts, size):
    """(bytes, removed spans, rest) per text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + size] for t in data for k in range(len(t) - size + 1))
    out = []
    for t in data:
        gone = bytearray(len(t) + 1)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        edges = [k for k in range(len(t) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        out.append((len(t), list(zip(edges[0::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up(rng):
    """Texts that share passages of many lengths, with copies, loops and odd characters."""
    letter = lambda: rng.choice("abcdefgh \né漢")
    passages = ["".join(letter() for _ in range(n)) for n in (20, 38, 39, 40, 41, 60, 130, 300)]
    texts = [None, "", "x" * 39, "x" * 40, "y" * 500, "ab" * 90, passages[-1], passages[-1]]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(letter() for _ in range(rng.randint(1, 90))) for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("contexts", [8192, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, contexts):
    # With a low limit, passages of frequent anchors are counted one by one.
    monkeypatch.setattr(repeated_text, "GROUP_CONTEXTS", contexts)
    texts = made_up(random.Random(contexts))
    rows = [(n, t, 7, "x") for n, t in enumerate(texts)] + [(None, texts[20], 7, "x"), (20, texts[20], 7, "x")]
    expected = brute_force([r[1] for r in rows], 40)
    frame = spark.createDataFrame(rows, "doc_id long, text string, first int, gram string").repartition(3)
    found = repeated_text.without_repeated_text(frame, 40).collect()
    key = lambda row: str(row)
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found), key=key) == sorted(
        ((row[0], *want) for row, want in zip(rows, expected)), key=key)


def test_a_whole_table(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (n, sum(b - a for a, b in spans), len(spans), sha256(rest).hexdigest())
                for r, (n, spans, rest) in zip(rows, brute_force([r.text for r in rows], 200))}
    assert {r.doc_id: tuple(r)[1:] for r in repeated_text.document_repeats(spark, sf_small).collect()} == expected


def test_an_empty_table_and_short_passages(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.without_repeated_text(frame).count() == 0
    with pytest.raises(ValueError):
        repeated_text.without_repeated_text(frame, 32)
