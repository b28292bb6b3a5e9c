"""Language identification by nearest centroids of n-gram vectors.

A text becomes a normalised TF-IDF vector of its character pairs and triples, hashed
to a fixed number of dimensions.  Each language is described by several centroids,
clustered from a bounded sample of labelled texts; a text gets the language of the
centroid with the largest cosine.  A text that lies much further from its nearest
centroid than labelled texts of that language and of about its length do is marked as
rejected: short texts lie further from every centroid than long ones.

A null text or one without a letter is ``und`` with score 0 and is rejected.  Without
any labelled text every document is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import slices, texts

DIMENSIONS = 1 << 13
#: Labelled texts used for fitting, over all languages together; each language gets an equal share.
SAMPLE_TEXTS = 2000
CENTROIDS = 4
#: Rows of the sample turned into vectors at a time, as that takes several times their memory.
FIT_ROWS = 128
#: A text is rejected below this share of the cosine that nearly all labelled texts of its language and length reach.
REJECT_SHARE = 0.35
LOW_QUANTILE = 0.01
#: Bands of text length; each holds texts of up to twice as many n-grams as the one before.
BANDS = 32
#: A band with fewer labelled texts may be stricter than its neighbour by chance, so that one bounds it.
BAND_TEXTS = 5
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)] + [True])
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def ngram_counts(parts: list[str]) -> np.ndarray:
    """Counts of hashed character pairs and triples, one row per text; runs of non-letters count as one space."""
    lowered = [p.lower() for p in parts]
    lengths = np.array([len(p) + 1 for p in lowered])
    joined = "\0".join(lowered) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    rows = np.repeat(np.arange(len(parts)), lengths)
    letter = _IS_LETTER[np.minimum(codes, 0x3000)]
    keep = letter | np.concatenate([[True], letter[:-1]])
    codes, rows = np.where(letter, codes, np.uint32(32))[keep], rows[keep]
    pair = codes[:-1] * _MULTIPLIERS[0] + codes[1:] * _MULTIPLIERS[1]
    triple = pair[:-1] + codes[2:] * _MULTIPLIERS[2]
    counts = np.zeros(len(parts) * DIMENSIONS, dtype=np.int64)
    for grams, size in ((pair, 2), (triple, 3)):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        same = rows[: len(grams)] == rows[size - 1 :]
        where = rows[: len(grams)] * DIMENSIONS + (grams >> np.uint32(19)).astype(np.int64)
        counts += np.bincount(where[same], minlength=len(counts))
    return counts.reshape(len(parts), DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def length_bands(counts: np.ndarray) -> np.ndarray:
    """The length band of each row of n-gram counts."""
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), BANDS - 1)


def rejection_limits(cosines: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """The limit of every length band, from the cosines and bands of one language's labelled texts.

    Bands between known ones are interpolated.  Below them, the cosine falls with the
    square root of the length, as that of a random sample does.
    """
    known: list[int] = []
    low: list[float] = []
    for band in np.unique(bands)[::-1].tolist():
        own = cosines[bands == band]
        value = float(np.quantile(own, LOW_QUANTILE))
        if known and len(own) < BAND_TEXTS:
            value = min(value, low[-1] * 0.5 ** ((known[-1] - band) / 2))
        known.append(band)
        low.append(value)
    every = np.arange(BANDS)
    shorter = 0.5 ** (np.maximum(0, known[-1] - every) / 2)
    return REJECT_SHARE * np.interp(every, known[::-1], low[::-1]) * shorter


@dataclass(frozen=True)
class Model:
    """Centroids (rows), the language and rejection limits (by length band) of each, and the weight of every dimension."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    weights: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts, dtype=np.float32) * self.weights)

    def classify(self, parts: list[str]) -> list[tuple[str, float, bool]]:
        """(language, cosine, rejected) of each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(parts)
        counts = ngram_counts(parts)
        cosines = self.vectors(counts) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        out = []
        for text, k, row, limit in zip(parts, best.tolist(), cosines, self.limits[best, length_bands(counts)].tolist()):
            if _LETTER.search(text):
                score = min(1.0, max(0.0, float(row[k])))
                out.append((self.languages[k], score, score < limit))
            else:
                out.append((UNKNOWN, 0.0, True))
        return out


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from members spread evenly by their closeness to the mean."""
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = vectors[order[(2 * np.arange(k) + 1) * len(order) // (2 * k)]]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.vstack([_unit(vectors[nearest == c].mean(axis=0, keepdims=True)) for c in np.unique(nearest)])
    return centres


def build_model(labels: list[str], counts: np.ndarray) -> Model:
    """A model from the n-gram counts of labelled texts."""
    weights = (np.log((1 + len(labels)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = Model([], np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, BANDS)), weights)
    bands, labels = length_bands(counts), np.array(labels, dtype=object)
    vectors = np.empty(counts.shape, np.float32)
    for k in range(0, len(counts), FIT_ROWS):
        vectors[k : k + FIT_ROWS] = model.vectors(counts[k : k + FIT_ROWS])
    names, centroids, limits = [], [], []
    for name in sorted(set(labels)):
        own = vectors[labels == name]
        centres = _cluster(own, CENTROIDS)
        names += [name] * len(centres)
        centroids += list(centres)
        limits += [rejection_limits((own @ centres.T).max(axis=1), bands[labels == name])] * len(centres)
    return Model(names, np.array(centroids, np.float32).reshape(-1, DIMENSIONS), np.array(limits).reshape(-1, BANDS), weights)


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
        sample_texts: int = SAMPLE_TEXTS, max_languages: int | None = None) -> Model:
    """Learn from about ``sample_texts`` labelled rows, chosen by a hash of their ids with an equal share per language.

    All labels are learned, or the ``max_languages`` with the most texts where labels may be noise.
    Rows without a label, a text or a letter teach nothing.  Texts are turned into
    counts on the executors; only the sample's counts reach the driver.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(label_column).cast("string").alias("label"))
    rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("label").count().orderBy(F.desc("count"), "label")
    sizes = (sizes if max_languages is None else sizes.limit(max_languages)).collect()
    share = max(1, sample_texts // max(1, len(sizes)))
    picked = F.lit(False)
    for label, n in sizes:
        chance = int(min(1.0, share / n) * (1 << 30))
        picked = picked | ((F.col("label") == label) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < chance))

    def count(batches: Iterable[pa.RecordBatch]):
        for part in slices(batches, "text"):
            counts = ngram_counts(texts(part, "text"))
            found = [np.flatnonzero(row) for row in counts]
            yield pa.RecordBatch.from_arrays(
                [part["label"], pa.array(found, pa.list_(pa.int32())),
                 pa.array([row[at] for row, at in zip(counts, found)], pa.list_(pa.int32()))], ["label", "at", "n"])

    sample = rows.where(picked).mapInArrow(count, "label string, at array<int>, n array<int>").toArrow()
    most = max((int(n.values.to_numpy().max(initial=0)) for n in sample["n"]), default=0)
    counts = np.zeros((len(sample), DIMENSIONS), dtype=np.min_scalar_type(most))
    for row, at, n in zip(counts, sample["at"], sample["n"]):
        row[at.values.to_numpy()] = n.values.to_numpy()
    return build_model(sample["label"].to_pylist(), counts)


def predict(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (the cosine) and ``rejected``."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def classify(batches):
        for part in slices(batches, "text"):
            lang, score, rejected = zip(*shared.value.classify(texts(part, "text")))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(lang), pa.array(score, pa.float64()), pa.array(rejected)],
                ["id", "lang_pred", "score", "rejected"])

    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double, rejected boolean"
                           ).withColumnRenamed("id", id_column)


def keep_recognised(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents whose text is not rejected, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part in slices(batches, text_column):
            yield part.filter(pa.array([not r for _, _, r in shared.value.classify(texts(part, text_column))]))

    return documents.mapInArrow(keep, documents.schema)


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document is kept from fitting, to measure accuracy: a fixed quarter by its id."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2


def document_languages(spark, source_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
