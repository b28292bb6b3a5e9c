"""Find training documents that contain items of a benchmark.

The items go into an inverted index with BM25 weights, normalised so that an item
scores 1 against itself.  Every passage of every document is a query.  As all items
above a fixed threshold are wanted, the pivot test of block-max WAND becomes a comparison
of summed maxima: a passage whose words' largest weights stay below the threshold is
skipped, then each block of items whose largest weights do; only what is left is scored.
A hit is confirmed if the passage also repeats enough of the item's question and of its
answer (its last sentence, or what follows its last question mark) word for word.

Words are runs of letters, digits and non-ASCII characters, lower-cased; in scripts written
without spaces every character is a word.  Scores say little about an item of fewer than
``MIN_WORDS`` words, so such an item is found wherever its exact word sequence stands.  Null
text counts as empty, and items without words match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices, texts
from stratum.llm.shingles import PUNCTUATION, ngrams, word_hashes

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: Share of the word triples of the question, and of the answer, that a passage must repeat.
OVERLAP = 0.6
MIN_WORDS = 5
BLOCK_ITEMS = 8
#: Items per index; a larger benchmark is searched in several passes over the documents.
INDEX_ITEMS = 2048
_ANSWER = re.compile(r"(?s)^(.*[?？]|.*[.!?\n。！？](?=\s*\S))(.*)$")
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_WIDE_PUNCTUATION = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def _spaced(text: str) -> str:
    """Lower-cased, with spaces around every character that is a word of its own."""
    return text.lower() if text.isascii() else _UNSPACED.sub(r" \g<0> ", _WIDE_PUNCTUATION.sub(" ", text.lower()))


def _words(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([_spaced(p) for p in parts], PUNCTUATION)


def split_item(text: str) -> tuple[str, str]:
    """The question and the answer; a text of one sentence is all question."""
    found = _ANSWER.match(text.strip())
    return (found[1], found[2]) if found and found[2].strip() else (text, "")


def _phrases(text: str) -> tuple[int, np.ndarray]:
    """The distinct word triples of a text, or its whole word sequence if it is shorter, after their length."""
    words, _ = _words([text])
    return min(3, len(words)), np.unique(ngrams(words, min(3, len(words)))) if len(words) else words


def _repeated(words: np.ndarray, phrases: tuple[int, np.ndarray]) -> float:
    """The share of the phrases that the words repeat; 1 if there are none."""
    size, wanted = phrases
    return float(np.isin(wanted, ngrams(words, size)).mean()) if size else 1.0


class Index:
    """An inverted index over (id, text) items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        split = [(i, t, _words([t])[0]) for i, t in items if t]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, _, w in split:
            if 0 < len(w) < MIN_WORDS:
                self.short.setdefault(len(w), {}).setdefault(int(ngrams(w, len(w))[0]), []).append(i)
        items = [(i, t, np.unique(w, return_counts=True)) for i, t, w in split if len(w) >= MIN_WORDS]
        self.ids = [i for i, _, _ in items]
        self.parts = [tuple(map(_phrases, split_item(t))) for _, t, _ in items]
        self.span = max((int(n.sum()) for _, _, (_, n) in items), default=1)
        self.words = np.unique(np.concatenate([w for _, _, (w, _) in items])) if items else np.zeros(0, np.uint64)
        self.postings = []
        held = np.zeros(len(self.words))
        for _, _, (w, _) in items:
            held[np.searchsorted(self.words, w)] += 1
        rarity = np.log(1 + (len(items) - held + 0.5) / (held + 0.5))
        mean = sum(n.sum() for _, _, (_, n) in items) / max(1, len(items))
        self.block_max = np.zeros((len(self.words), -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
        for k, (_, _, (w, n)) in enumerate(items):
            at = np.searchsorted(self.words, w)
            weight = rarity[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * n.sum() / mean))
            weight = (weight / weight.sum()).astype(np.float32)
            self.postings.append((at, weight))
            self.block_max[at, k // BLOCK_ITEMS] = np.maximum(self.block_max[at, k // BLOCK_ITEMS], weight)
        self.word_max = self.block_max.max(axis=1, initial=0)
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[self.words >> np.uint64(44)] = True

    def _passages(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (passage, known word) pairs, sorted, and each passage's first word.

        Passages are twice as long as the longest item and start at every such length, so
        every occurrence of an item lies within one.
        """
        lengths = np.diff(first)
        count = np.maximum(1, -(-lengths // self.span))
        base = np.cumsum(count) - count
        known = np.flatnonzero(self._seen[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, words[known]), len(self.words) - 1)
        exact = self.words[at] == words[known]
        known, at = known[exact], at[exact]
        text = np.searchsorted(first, known, "right") - 1
        place = (known - first[text]) // self.span
        passage = base[text] + place
        keys = passage * len(self.words) + at
        keys = np.unique(np.concatenate([keys, (keys - len(self.words))[place > 0]]))
        owner = np.repeat(np.arange(len(lengths)), count)
        start = first[owner] + (np.arange(len(owner)) - base[owner]) * self.span
        return keys // len(self.words), keys % len(self.words), np.stack([owner, start], axis=1)

    def _search_short(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) of every short item whose word sequence stands within one text."""
        for size, items in self.short.items():
            grams = ngrams(words, size)
            at = np.flatnonzero(np.isin(grams, np.array(list(items), dtype=np.uint64)))
            text = np.searchsorted(first, at, "right") - 1
            whole = at + size <= first[text + 1]
            for k, gram in set(zip(text[whole].tolist(), grams[at[whole]].tolist())):
                yield from ((k, item) for item in items[gram])

    def search(self, parts: list[str]) -> list[dict[int, tuple[float, float, float]]]:
        """For each text the confirmed items with their best (score, question overlap, answer overlap)."""
        found: list[dict] = [{} for _ in parts]
        words, first = _words(parts)
        for text, item in self._search_short(words, first):
            found[text][item] = (1.0, 1.0, 1.0)
        if not len(self.words) or not len(words):
            return found
        passage, word, places = self._passages(words, first)
        bound = np.bincount(passage, self.word_max[word], minlength=len(places))
        open_pairs = bound[passage] >= THRESHOLD
        passage, word = passage[open_pairs], word[open_pairs]
        if not len(passage):
            return found
        edges = np.flatnonzero(np.diff(passage, prepend=-1))
        sums = np.add.reduceat(self.block_max[word], edges, axis=0)
        held = np.zeros(len(self.words), dtype=np.float32)
        for row, block in np.argwhere(sums >= THRESHOLD - 1e-5).tolist():
            own = word[edges[row] : edges[row + 1] if row + 1 < len(edges) else None]
            held[own] = 1
            items = range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS))
            scores = [(k, float(self.postings[k][1] @ held[self.postings[k][0]])) for k in items]
            held[own] = 0
            for k, score in scores:
                if score >= THRESHOLD:
                    text, start = places[passage[edges[row]]].tolist()
                    here = words[start : min(start + 2 * self.span, first[text + 1])]
                    overlaps = [_repeated(here, part) for part in self.parts[k]]
                    if min(overlaps) >= OVERLAP:
                        found[text][self.ids[k]] = max(found[text].get(self.ids[k], (0.0,)), (score, *overlaps))
        return found


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over all items, each of bounded size; a benchmark without items gives one empty index."""
    rows = iter(benchmark.select("item_id", "text").toLocalIterator())
    yield Index([tuple(r) for r in islice(rows, INDEX_ITEMS)])
    while items := [tuple(r) for r in islice(rows, INDEX_ITEMS)]:
        yield Index(items)


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and item that it contains: id, item_id, score, question_overlap, answer_overlap."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spark, kind = documents.sparkSession, documents.schema[id_column].dataType.simpleString()

    def hits(index):
        def search(batches):
            for part in slices(batches, "text"):
                out = [(i, item, *told) for i, items in zip(part["id"].to_pylist(), index.value.search(texts(part, "text")))
                       for item, told in items.items()]
                types = (part["id"].type, pa.int64(), pa.float64(), pa.float64(), pa.float64())
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                     ["id", "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(search, f"id {kind}, item_id long, score double, question_overlap double, answer_overlap double")

    found = None
    for index in _indexes(benchmark):
        part = hits(spark.sparkContext.broadcast(index))
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_column)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    def keep(index):
        def clean(batches):
            for part in slices(batches, text_column):
                yield part.filter(pa.array([not items for items in index.value.search(texts(part, text_column))]))

        return clean

    schema = documents.schema
    for index in _indexes(benchmark):
        documents = documents.mapInArrow(keep(documents.sparkSession.sparkContext.broadcast(index)), schema)
    return documents


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains benchmark items, with the items."""
    read = lambda table: spark.read.parquet(f"{source_dir}/{table}.parquet")
    return contaminated(read("documents"), read("benchmark"))
