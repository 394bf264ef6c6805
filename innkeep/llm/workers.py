"""Keep the memory of Python workers small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

ROWS = 500


def sparing(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function for ``mapInArrow`` that works on a few hundred rows at a time.

    Spark's batches of whole texts are large, and Python's strings of them larger.  A worker
    also outlives its task, so in the end the memory that it no longer uses is given back:
    else it would lack in later steps, which may not need Python at all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # what Python itself has freed

    return run
