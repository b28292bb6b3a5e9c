"""Remove every passage of a text that also starts somewhere else in the table, by suffix arrays.

A passage is a string of ``size`` bytes.  Equal passages have to meet in one suffix array,
wherever they stand.  So each passage picks an anchor, the run of ``ANCHOR`` bytes in it with
the smallest hash: equal passages pick the same one.  Neighbouring passages mostly share
their anchor, and together they form its context.  Anchors that occur once in the table
need no further look.  Contexts of the others are dealt out by anchor, each distinct context
once; every task sorts the suffixes of its contexts by induction and finds the repeated
passages from the prefixes that neighbours in that order share.  A context that occurs
several times is repeated as a whole.

An anchor with more than ``GROUP_CONTEXTS`` different contexts, such as that of a license
line, would fill a task.  The passages of its contexts are counted one by one instead.

Null and empty texts and those shorter than ``size`` stay as they are.  Repeated rows are
copies of one another, so they lose all that is long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices
from stratum.llm.shingles import mix, powers
from stratum.llm.suffix_arrays import common_prefixes, suffix_array
from stratum.operators.joins import small_side
from stratum.session import fresh_dir

SIZE = 200
ANCHOR = 32
#: Different contexts of one anchor that may meet in one suffix array.
GROUP_CONTEXTS = 8192
#: Bytes that one suffix array takes up before the next is begun.
ARRAY_BYTES = 1 << 20
#: Stands between contexts; UTF-8 never uses it.
_GAP = 0xFF
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the bytes' random numbers times the powers of an odd one."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SPREAD[data] * powers(_STEP, len(data)))])


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the place of the smallest of ``width`` values from there on; of equal ones, the first.

    Only the bits above the lowest ones count, which make room for the place in its block.
    """
    bits = np.uint64(width.bit_length())
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    blocks = blocks >> bits << bits | np.arange(width, dtype=np.uint64)
    # A window is the end of one block and the start of the next.
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: len(values) - width + 1]
    right = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : len(values)]
    start = np.arange(len(left))
    first = left >> bits <= right >> bits
    place = np.where(first, left, right) & ((np.uint64(1) << bits) - np.uint64(1))
    return np.where(first, start, start + width - 1) // width * width + place.astype(np.int64)


def anchors_of(data: np.ndarray, size: int = SIZE) -> list[np.ndarray]:
    """(first, last, at, gram, context) per anchor of one text.

    Passages that start from ``first`` to ``last`` have the anchor at ``at``; ``gram`` and
    ``context`` are hashes of the anchor and of all bytes of these passages.
    """
    if len(data) < size:
        return [np.zeros(0, dtype=np.int64)] * 5
    sums, back = _sums(data), powers(_UNSTEP, len(data))
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    at = _smallest_ahead(grams, size - ANCHOR + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    at = at[first]
    context = mix((sums[last + size] - sums[first]) * back[first] + mix(((at - first) << 32 | (last - first)).astype(np.uint64)))
    return [first, last, at, grams[at].view(np.int64), context.view(np.int64)]


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    def pick(batches):
        for batch in slices(batches, "text"):
            found = [anchors_of(np.frombuffer(text or b"", dtype=np.uint8), size) for text in batch["text"].cast(pa.binary()).to_pylist()]
            rows = np.repeat(batch["row"].to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))],
                                             ["row", "first", "last", "at", "gram", "context"])

    return docs.select("row", "text").mapInArrow(pick, "row long, first long, last long, at long, gram long, context long")


def repeated_starts(texts: list[bytes], size: int = SIZE) -> list[np.ndarray]:
    """For each text, whether the passage at each of its starts also starts elsewhere in the texts."""
    data = np.frombuffer(b"".join(t + bytes([_GAP]) for t in texts), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    room = np.repeat(ends - 1, np.diff(ends, prepend=0)) - np.arange(len(data))
    before, shared = common_prefixes(data, suffix_array(data), room)
    found = shared >= size
    found[before[found]] = True
    return [found[end - len(t) - 1 : end - size] for t, end in zip(texts, ends.tolist())]


def _search(contexts: DataFrame, size: int) -> DataFrame:
    """(gram, context, first, last) of the repeated passages, counted from the context's start."""

    def search(batches):
        held, texts, filled = [], [], 0

        def result():
            rows = []
            for (gram, context), starts in zip(held, repeated_starts(texts, size)):
                edges = np.flatnonzero(np.diff(starts, prepend=False, append=False)).tolist()
                rows += [(gram, context, a, b - 1) for a, b in zip(edges[0::2], edges[1::2])]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], ["gram", "context", "first", "last"])

        for batch in batches:
            for gram, context, text in zip(*(batch[c].to_pylist() for c in ("gram", "context", "text"))):
                if filled > ARRAY_BYTES and gram != held[-1][0]:
                    yield result()
                    held, texts, filled = [], [], 0
                held.append((gram, context))
                texts.append(text)
                filled += len(text)
        if held:
            yield result()

    dealt = contexts.repartition("gram").sortWithinPartitions("gram").select("gram", "context", "text")
    return dealt.mapInArrow(search, "gram long, context long, first long, last long")


def _count_each(contexts: DataFrame, size: int) -> DataFrame:
    """As ``_search``, for anchors with too many contexts: every passage is counted by two hashes."""
    passages = contexts.select("gram", "context", "text", F.explode(F.sequence(F.lit(0), F.length("text") - size)).alias("first"))
    passage = F.substring("text", F.col("first") + 1, F.lit(size))
    hashed = passages.select("gram", "context", "first", F.xxhash64(passage).alias("one"), F.xxhash64(F.lit(1), passage).alias("two"))
    repeated = hashed.groupBy("gram", "one", "two").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return hashed.join(repeated, ["gram", "one", "two"]).select("gram", "context", "first", F.col("first").alias("last"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the session's shared folder."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """(row, spans) of the rows that hold repeated passages; spans (start, end) may overlap."""
    anchors = _anchors(docs, size)
    shared = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    anchors = _stored(anchors.join(shared, "gram", "left_semi").select("row", "first", "last", "gram", "context"), "anchors")
    place = F.struct("row", "first", "last")
    contexts = _stored(anchors.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")), "contexts")
    kinds = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = _stored(contexts.join(kinds, "gram").groupBy("place.row").agg(
        F.collect_list(F.struct("gram", "context", "kinds", "place.first", "place.last")).alias("found")), "wanted")
    bytes_ = F.col("text").cast("binary")
    # Only texts that stand for a context are moved.
    texts = _stored(docs.join(small_side(wanted.select("row")), "row", "left_semi").join(wanted, "row").select(bytes_.alias("text"), F.inline("found")).select(
        "gram", "context", "kinds", F.substring("text", F.col("first") + 1, F.col("last") - F.col("first") + size).alias("text")), "texts")
    whole = contexts.where("copies > 1").select("gram", "context", F.lit(0).cast("long").alias("first"), (F.col("place.last") - F.col("place.first")).alias("last"))
    marks = whole.unionByName(_search(texts.where(F.col("kinds") <= GROUP_CONTEXTS), size)).unionByName(
        _count_each(texts.where(F.col("kinds") > GROUP_CONTEXTS), size))
    parts = marks.groupBy("gram", "context").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    spans = F.transform("parts", lambda p: F.struct((F.col("first") + p["first"]).alias("start"), (F.col("first") + p["last"] + size).alias("end")))
    return _stored(anchors.select("row", "gram", "context", "first").join(parts, ["gram", "context"]).groupBy("row").agg(
        F.flatten(F.collect_list(spans)).alias("spans")), "spans")


def without_repeated_text(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row: the removed (start, end) byte spans and the remaining bytes.

    ``docs`` holds doc_id and text.  A byte goes if any passage of ``size`` bytes that
    covers it also starts elsewhere, in the same text or another.
    """
    if size <= ANCHOR:
        raise ValueError(f"passages must be longer than {ANCHOR} bytes")
    docs = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    spans = _repeated_spans(docs, size)
    rows = small_side(spans.select("row"))
    # Texts without repeats stay where they are.
    clean = docs.join(rows, "row", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    found = docs.join(rows, "row", "left_semi").join(spans, "row").unionByName(clean).select("doc_id", "text", "spans")

    def cut(batches):
        for batch in slices(batches, "text"):
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                text, merged, rest, at = text or b"", [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    rest.append(text[at : span["start"]])
                    at = span["end"]
                removed.append(merged)
                kept.append(b"".join([*rest, text[at:]]))
                sizes.append(len(text))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(cut, f"doc_id {doc_id}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all documents lose to repeated passages, with a digest of the rest."""
    cut = without_repeated_text(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
