"""Bucket events into time *cells* that no probe splits, so that each task can pre-aggregate them before a shuffle.

Cells follow a fixed one-second grid, because block timestamps are whole seconds. The number of cells per day is
therefore independent of tick volume. An off-grid probe splits only the cell that contains it, into one per timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.time import SECOND_MS
from fillgauge.operators.narrowing import flag_possible_matches


def build_probes(
    df: DataFrame, keys: Sequence[str], time_col: str, offsets: Sequence[int]
) -> DataFrame:
    """Build one probe per distinct key, ``time_col`` and ``offset``, with its lookup time in ``at``."""
    offset = F.explode(F.lit(list(offsets)).cast("array<bigint>"))
    probes = df.select(*keys, time_col).distinct().withColumn("offset", offset)
    return probes.withColumn("at", F.col(time_col) + F.col("offset"))


def with_cell(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[int],
    units_per_ms: int = 1,
) -> DataFrame:
    """Add ``at``, the end of the cell containing each event's ``ts``. It is after a probe if and only if ``ts`` is."""
    second = SECOND_MS * units_per_ms

    def ceil_to_grid(time_col: str) -> Column:
        phases = sorted({offset % second for offset in offsets})
        deltas = [
            F.pmod(phase - F.pmod(time_col, F.lit(second)), F.lit(second))
            for phase in phases
        ]
        return F.coalesce(
            F.try_add(time_col, F.least(*deltas, F.lit(second))), time_col
        )

    # A filter here would be pushed down into the probes' scan, preventing the lookup from reusing it.
    split_cells = probes.select(
        *keys, F.nullif(ceil_to_grid("at"), F.col("at")).alias("at")
    )
    flagged = flag_possible_matches(
        events.withColumn("at", ceil_to_grid("ts")), split_cells, "is_dissolved"
    )
    cell_end = F.when(F.col("is_dissolved"), F.col("ts")).otherwise(F.col("at"))
    return flagged.withColumn("at", cell_end).drop("is_dissolved")
