"""Prefilter rows at scan time, so that only possible matches are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.bits import bit_mask

# Maximum rows in a Bloom filter, at two longs each. It stays selective up to tens of millions of keys.
FILTER_WORDS = 2**21


def _build_bloom_filter(wanted: DataFrame) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter (Putze, Sanders and Singler 2007) over ``wanted``, and its join condition.

    The filter's size is bounded, so it can be broadcast however large ``wanted`` is; more keys only raise the false
    positive rate.
    """
    key_hash = F.xxhash64(*(F.col(name).cast(dtype) for name, dtype in wanted.dtypes))
    word = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bits = reduce(
        Column.bitwiseOR,
        (bit_mask(F.shiftright(key_hash, shift)) for shift in (32, 40, 48)),
    )
    bloom = F.broadcast(
        wanted.groupBy(word.alias("filter_word")).agg(
            F.bit_or(bits).alias("filter_bits")
        )
    )
    return bloom, (word == F.col("filter_word")) & (
        bits.bitwiseAND(F.bitwise_not("filter_bits")) == 0
    )


def split_by_bloom_filter(
    df: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``wanted``."""
    bloom, might_match = _build_bloom_filter(wanted)
    return df.join(bloom, might_match, "left_semi"), df.join(
        bloom, might_match, "left_anti"
    )


def flag_possible_matches(df: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` marking the possible matches of ``split_by_bloom_filter``, in a single pass."""
    flagged = df.join(*_build_bloom_filter(wanted), "left").withColumn(
        name, F.isnotnull("filter_word")
    )
    return flagged.drop("filter_word", "filter_bits")


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return all rows that match ``wanted`` on its columns, usually with few false positives."""
    return split_by_bloom_filter(df, wanted)[0]


def in_range_of(df: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is between its min and max in ``df``. Literal bounds enable data skipping."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(low), F.lit(high))
