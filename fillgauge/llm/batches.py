"""Run NumPy code in Spark tasks on chunks of bounded size, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.llm.arrays import sizes_to_bounds

CHUNK_BYTES = 2**20


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into consecutive slices of whole texts. Each exceeds ``chunk_bytes`` by at most one text."""
    offsets = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_text_chunks(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, chunk_bytes)])

    # Mark the UDF nondeterministic, or Spark would push filters on its result below the projection and run it twice.
    return apply_to_chunks.asNondeterministic()(as_column(text).cast("string"))


def runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer columns ``keys`` into one batch per key."""

    def split_by_key() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[name].to_numpy() for name in keys])
            split_points = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(split_by_key(), itemgetter(0)):
        first, *rest = (batch_slice for _, batch_slice in group)
        yield pa.concat_batches([first, *rest]) if rest else first
