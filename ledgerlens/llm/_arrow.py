"""Arrow-batched per-document work with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handed to a function at once; one longer text goes alone.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes in its second column."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    columns: str,
    setup: Callable[[], Callable[[list], list]],
) -> DataFrame:
    """``id_col`` of every row of ``docs`` plus the new ``columns`` (a DDL string).

    ``setup`` runs once per task and returns the function that turns a list of texts
    (UTF-8 bytes or None) into one list or Arrow array per new column.
    """
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(columns)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            for part in slices(batch):
                made = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in made)],
                    names,
                )

    text = docs[text_col].cast("binary").alias("text")
    return docs.select(docs[id_col].alias("id"), text).mapInArrow(run, schema)
