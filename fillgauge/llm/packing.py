"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A sequence fits at most two pieces longer than a third of its capacity, so packing those is a maximum matching problem.
The smaller pieces then fill the remaining space using best-fit decreasing.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.tokens import ID_BYTES, token_ids
from fillgauge.scratch import materialize

CAPACITY = 2_048


def cut(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, and split the result into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset),
    ``length`` and ``ids`` (four little-endian bytes per token). Null or empty text yields one piece containing only
    ``eos_id``. Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored, and
    empty input returns no rows.
    """
    encoded = docs.select(
        "doc_id", token_ids(docs.sparkSession, tokenizer_file, eos_id).alias("ids")
    )
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    pieces = encoded.withColumn(
        "piece",
        F.explode(F.sequence(F.lit(0), (F.ceil(n_tokens / capacity) - 1).cast("int"))),
    )
    end = (n_tokens - 1) % capacity + 1 + F.col("piece") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pair_large_pieces(
    lengths: Sequence[int], longest_first: Sequence[int], capacity: int
) -> Iterator[list[int]]:
    """Greedily pair each piece with the longest remaining piece that fits, producing a maximum matching."""
    pending, candidates = deque(longest_first), []
    while pending or candidates:
        piece = pending.popleft() if pending else candidates.pop()
        while pending and lengths[piece] + lengths[pending[-1]] <= capacity:
            candidates.append(pending.pop())
        yield [piece, candidates.pop()] if candidates else [piece]


class _FreeSpaceIndex:
    """Indexes sequences by free space. Bit ``n`` of the mask is set if any sequence has exactly ``n`` free slots."""

    def __init__(self) -> None:
        self._sequences: dict[int, list[list[int]]] = defaultdict(list)
        self._mask = 0

    def offer(self, sequence: list[int], free_space: int) -> None:
        self._sequences[free_space].append(sequence)
        self._mask |= 1 << free_space

    def take_tightest(self, length: int) -> tuple[list[int], int] | None:
        if not (fit_mask := self._mask >> length):
            return None
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        if len(self._sequences[free_space]) == 1:
            self._mask ^= 1 << free_space
        return self._sequences[free_space].pop(), free_space


def bin_pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each packed sequence as a list of indices into ``lengths``. Length ties are broken by input order."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have between 0 and {capacity} ids.")
    order = sorted(range(len(lengths)), key=lambda piece: -lengths[piece])
    n_large = sum(3 * length > capacity for length in lengths)
    sequences = list(pair_large_pieces(lengths, order[:n_large], capacity))
    space_index = _FreeSpaceIndex()
    for sequence in sequences:
        space_index.offer(
            sequence, capacity - sum(lengths[piece] for piece in sequence)
        )
    for piece in order[n_large:]:
        sequence, free_space = space_index.take_tightest(lengths[piece]) or (
            [],
            capacity,
        )
        if not sequence:
            sequences.append(sequence)
        sequence.append(piece)
        space_index.offer(sequence, free_space - lengths[piece])
    return sequences


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by("row")
    lengths, (local_ids, offsets) = pool["length"].to_pylist(), np.zeros(
        (2, len(pool)), np.int64
    )
    for local_id, sequence in enumerate(bin_pack(lengths, capacity)):
        offset = 0
        for piece in sequence:
            local_ids[piece], offsets[piece] = local_id, offset
            offset += lengths[piece]
    return pa.table(
        {
            "row": pool["row"],
            "sequence_id": (pool["pool"].to_numpy() << 32) + local_ids,
            "offset": offsets,
        }
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = 100_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``. A null length is treated as 0.

    Rows are hash-partitioned into pools of about ``pool_pieces`` rows. Pools follow the overall length distribution and
    are packed independently. Duplicate rows are placed separately. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, other columns are preserved, and empty input returns no rows.
    """
    row_struct = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    indexed = materialize(
        pieces.select(
            row_struct.alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    pool_id = F.pmod(
        F.xxhash64("row"), F.lit(max(1, ceil(indexed.count() / pool_pieces)))
    )
    assignments = (
        indexed.select(
            "row", F.zeroifnull("piece.length").alias("length"), pool_id.alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "row long, sequence_id long, offset long",
        )
    )
    return indexed.join(assignments, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' start ``offsets`` for attention masks."""
    parts = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
