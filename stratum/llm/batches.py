"""Walking through Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Bounds what callers hold per text, such as a vector, when texts are short or empty.
SLICE_ROWS = 1024


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Every row once, in order, in slices of at most ``SLICE_ROWS`` rows whose ``column`` holds about ``size`` bytes.

    A longer text has a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = np.diff(part) > 0
        cuts[SLICE_ROWS - 1 :: SLICE_ROWS] = True
        edges = np.concatenate([[0], np.flatnonzero(cuts) + 1, [batch.num_rows]])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; null counts as empty text."""
    return pc.fill_null(batch[column], "").to_pylist()
