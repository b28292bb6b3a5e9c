"""Near words and their common forms against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stratum.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = 0
    while k < len(a) and a[k] == b[k]:
        k += 1
    return a != b and len(b) - len(a) <= 1 and (a[k + 1 :] if len(a) == len(b) else a[k:]) == b[k + 1 :]


def near_pairs(words):
    return {(a, b) for a in words for b in words if one_edit(a, b)}


@pytest.mark.parametrize("longest", [12, 5])
def test_near_words_equal_brute_force(spark, monkeypatch, longest):
    # With a low limit, both ways of finding pairs meet in the same words.
    monkeypatch.setattr(spelling_variants, "TRIE_LETTERS", longest)
    rng = random.Random(4)
    words = {"".join(rng.choice("abéÿ") for _ in range(rng.randint(1, 9))) for _ in range(400)}
    words |= {"ab" * 6, "ab" * 6 + "a", "ab" * 5 + "aa", "ab" * 7, "b" * 200, "b" * 201, "b" * 100 + "a" + "b" * 99, "b" * 202}
    frame = spark.createDataFrame([(w, 1) for w in words for _ in range(2)], "word string, node int")
    assert {tuple(r) for r in spelling_variants.near_words(frame).collect()} == near_pairs(words)


def forms(counts):
    near = {}
    for a, b in near_pairs(counts):
        near.setdefault(a, []).append(b)
    best = {w: min(near[w], key=lambda b: (-counts[b], b)) for w in near}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near.get(w, [])), counts[form[w]] if w in form else None))
    return out


def test_forms_equal_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", "...", "short words only", "ÀÉÎÕÜßÿ àéîõüßÿ Àéîõüßÿ", "x1abcdefgh2"]
    base = ["separate", "business", "abcdefgh", "received"]
    for word, times in zip(base, (400, 300, 250, 12)):
        texts += [" ".join([word.upper()] * times)]
        for _ in range(30):
            letters = list(word)
            for _ in range(rng.choice([1, 1, 2])):
                letters[rng.randrange(len(letters))] = rng.choice(["", "x", "é", "a", "ss"])
            texts.append(f"{''.join(letters)}, " * rng.choice([1, 2, 3, 25, 30]))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected = forms(counts)
    frame = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    assert {tuple(r) for r in spelling_variants.spelling_forms(frame).collect()} == expected
    assert any(root not in (w, form) for w, form, root, *_ in expected)
    assert spelling_variants.spelling_forms(frame.limit(0)).count() == 0
