"""Deterministic, size-limited sampling of labelled rows for models trained in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OVERSAMPLE_ROWS = 100


def sample_by_hash(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``key_cols``.

    With only a limit, every task would send ``max_rows`` rows, so hashes far above the cutoff are filtered out first.
    """
    key_hash = F.xxhash64(*key_cols)
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(1, df.count())
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )
