"""Detect duplicates and gaps in mostly consecutive integer ids.

Each block of 64 ids is packed into one bitmask on the map side, so only a small fraction of the rows is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fillgauge.functions.bits import WORD_BITS, bit_mask, word_start
from fillgauge.operators.successors import with_next_value
from fillgauge.scratch import materialize

# These bucket widths cap each group at 2**22 rows for any distribution of 64-bit ids.
_BUCKET_WIDTHS = (2**20, 2**42)


def _group_by_word(df: DataFrame, keys: Sequence[str], id_col: str) -> GroupedData:
    return df.groupBy(*keys, word_start(id_col).alias("word"))


def _explode_bitmask(words: DataFrame, mask: Column, id_col: str) -> DataFrame:
    """Return one row per set ``bit`` in ``mask``, with the corresponding id in ``id_col``."""
    bits = words.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    return bits.filter(F.bit_get(mask, "bit") == 1).withColumn(
        id_col, F.col("word") + F.col("bit")
    )


def find_duplicate_id_candidates(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return all ids duplicated within their key, plus any that share a word with an id occurring more than twice."""
    present_mask = F.bit_or(bit_mask(id_col))
    odd_mask = F.bit_xor(bit_mask(id_col))
    even_mask = present_mask.bitwiseXOR(odd_mask)
    at_most_twice = F.count("*") == F.bit_count(present_mask) + F.bit_count(even_mask)
    words = _group_by_word(df, keys, id_col).agg(
        F.when(at_most_twice, even_mask).otherwise(present_mask).alias("mask")
    )
    return _explode_bitmask(
        words.filter(F.col("mask") != 0), F.col("mask"), id_col
    ).select(*keys, id_col)


def find_missing_id_ranges(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the ids immediately ``below`` and ``above`` each gap in a key's id sequence."""
    words = _group_by_word(df, keys, id_col).agg(
        F.bit_or(bit_mask(id_col)).alias("mask")
    )
    mask = F.col("mask")
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    run_ends = mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    boundaries = _explode_bitmask(words, run_starts.bitwiseOR(run_ends), "below")
    boundaries = materialize(
        boundaries.select(
            *keys, "below", (F.bit_get(run_ends, "bit") == 1).alias("closes")
        )
    )
    boundary_pairs = with_next_value(
        boundaries, keys, "below", _BUCKET_WIDTHS
    ).withColumnRenamed("next_below", "above")
    return boundary_pairs.filter(
        F.col("closes") & (F.col("above") - 1 > F.col("below"))
    ).drop("closes")
