"""Arrow columns of number lists as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(vectors: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of doubles, and which of them are whole.

    Shorter vectors are filled with zeros up to the longest one, or to ``width``. A null vector, or one with a null or
    non-finite component, isn't whole and gets a row of zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    whole = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)
    out[~whole] = 0
    return out, whole


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in blocks of ``rows``; the last one may be smaller."""
    held, count = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - count)
            held.append(part)
            count += len(part)
            batch = batch.slice(len(part))
            if count == rows:
                yield pa.concat_batches(held)
                held, count = [], 0
    if held:
        yield pa.concat_batches(held)
