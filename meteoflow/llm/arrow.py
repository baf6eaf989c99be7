"""Running functions over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text bytes handed over at once; one longer text makes a batch of its own.
BATCH_BYTES = 4_000_000


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that each piece holds about ``BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > BATCH_BYTES:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, text: str = "text") -> DataFrame:
    """``frame.mapInArrow`` with its batches cut by :func:`pieces`."""
    return frame.mapInArrow(lambda batches: function(pieces(batches, text)), schema)
