"""Each stage of the corpus pipeline alone, over rows with nulls, repeats and columns named like its own."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from stratum.llm import language_id, shingle_join

SCHEMA = "doc_id long, text string, lang string, n_chars int, id int, spans string, component_id long"
LONG = " ".join(f"word{n}" for n in range(40))
ITEM = "Which lake lies above the seven old mills? It is the green lake of the north."
#: Made up for the test, the credential included.
TEXTS = [(1, LONG), (2, LONG + " end"), (3, None), (4, ""), (5, f"before {ITEM} after"), (6, "token=abcdefghijklmnop x"), (6, "token=abcdefghijklmnop x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, len(t or ""), 7, "kept", 0) for i, t in TEXTS], SCHEMA)


@pytest.mark.parametrize("stage, kept", [
    (corpus_pipeline.without_near_duplicates, [1, 3, 4, 5, 6, 6]),
    (corpus_pipeline.without_benchmark_items, [1, 2, 3, 4, 6, 6]),
    (corpus_pipeline.masked_secrets, [1, 2, 3, 4, 5, 6, 6]),
    (corpus_pipeline.recognised_language, []),  # No text is labelled, so no language is known.
])
def test_stages_keep_clean_documents_and_all_columns(spark, scratch, docs, stage, kept):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = stage(spark, docs, scratch)
    rows = found.collect()
    assert found.columns == docs.columns and sorted(r.doc_id for r in rows) == kept
    assert all((r.id, r.spans, r.component_id) == (7, "kept", 0) for r in rows)
    if stage is corpus_pipeline.masked_secrets:
        assert {(r.text, r.n_chars) for r in rows if r.doc_id == 6} == {("[secret] x", 10)}
    assert stage(spark, docs.limit(0), scratch).count() == 0


def test_texts_stay_where_they_are_when_copies_are_dropped(spark):
    """Made-up texts, two of them equal: only ids may be dealt out anew to drop one."""
    docs = spark.createDataFrame([(n, f"a made up text of number {n % 3} and some more words") for n in range(4)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_unrelated_long_texts_are_told_apart_by_their_group_counts():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 2**63, 1536, dtype=np.uint64) for _ in range(60)]
    bounds = shingle_join._Bounds([shingle_join._group_counts(s).tobytes() for s in sets])
    apart = np.concatenate([bounds.apart(k, np.arange(k)) for k in range(1, 60)])
    assert (180 * apart > 20 * 2 * 1536).all()


def test_rows_that_share_many_columns_meet_in_one(spark):
    cells = [(i, column) for column in range(40) for i in (1, 2, 3)] + [(1, 50), (4, 50), (5, 60)]
    found = shingle_join._distinct_columns(spark.createDataFrame(cells, "id long, column long"))
    assert sorted(map(tuple, found.collect())) == [(0, 3), (50, 2)]


def test_learning_languages_takes_little_more_memory_than_the_vectors():
    counts = np.random.default_rng(5).integers(0, 3, (1024, language_id.DIMENSIONS), dtype=np.uint8)
    tracemalloc.start()
    try:
        language_id.build_model([f"l{n % 8}" for n in range(len(counts))], counts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 2 * counts.size * np.dtype(np.float32).itemsize
