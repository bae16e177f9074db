"""Blocks of rows with a bounded amount of text, so that a Python worker's memory does not depend
on how long the texts of an Arrow batch are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def blocks(batches: Iterable[pa.RecordBatch], column: int, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of batches in order, in slices of at most about block_bytes in that column of texts
    or lists. A single longer value is a block of its own."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        size = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(size, dtype=np.int64) // block_bytes
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
