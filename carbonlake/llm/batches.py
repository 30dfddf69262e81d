"""Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def small(batches: Iterator) -> Iterator:
    """The same rows in slices of about ``SLICE_BYTES``, to bound what a task
    holds while it works on them. A longer single value is a slice by itself.
    At the end, memory that Arrow no longer uses goes back to the system."""
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def strings(batch: pa.Array) -> Iterator[str | None]:
    return (v.as_py() for v in batch)
