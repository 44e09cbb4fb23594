"""Detect price spikes: ticks that deviate sharply from the centred rolling median.

Ticks are range-partitioned by their sort key, so tasks stay balanced regardless of skew. Each task rules out most of
its ticks with a cheap floating-point prefilter. Exact medians are computed only for the remaining candidates and for
the few ticks at each partition boundary, whose neighbours are in other partitions.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.numeric import WideAmount, as_double, middle_values
from fillgauge.functions.pricing import change_bps
from fillgauge.operators.ordered import sorted_distinct
from fillgauge.schemas import AMOUNT_TYPE, INPUT_SCHEMAS, TICK_KEY, to_ddl
from fillgauge.scratch import materialize
from fillgauge.sources.ticks import priced_ticks

# Pickle the screening functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ORDER = ["symbol", "time_ms", "tick_id"]
_TICK_SCHEMA = {
    name: INPUT_SCHEMAS["ticks"][name] for name in (*TICK_KEY, "time_ms", "price")
}
_SCREENED_SCHEMA = {
    **_TICK_SCHEMA,
    "uncleared": "boolean",
    "prices": f"array<{AMOUNT_TYPE}>",
}

# The floating-point prefilter scales the threshold by this factor, so it never discards a borderline tick.
_MARGIN = 0.999


def _append_screening_columns(
    ticks: pa.RecordBatch, is_candidate: np.ndarray, prices: pa.Array | None = None
) -> pa.RecordBatch:
    if prices is None:
        prices = pa.nulls(len(ticks), pa.list_(ticks["price"].type))
    return ticks.append_column("uncleared", pa.array(is_candidate)).append_column(
        "prices", prices
    )


def _find_spike_candidates(
    ticks: pa.RecordBatch, reach: int, limit: float
) -> pa.RecordBatch:
    """Return ticks with ``reach`` rows on both sides that deviate by over ``limit`` from at least half their window."""
    window_size = 2 * reach + 1
    prices = sliding_window_view(
        ticks["price"].cast(pa.float64()).to_numpy(), window_size
    )
    symbols = sliding_window_view(
        ticks["symbol"].dictionary_encode().indices.to_numpy(), window_size
    )
    same_symbol = symbols == symbols[:, [reach]]
    exceeds_limit = same_symbol & (np.abs(prices[:, [reach]] - prices) > limit * prices)
    sizes = same_symbol.sum(axis=1)
    starts = np.flatnonzero(2 * exceeds_limit.sum(axis=1) >= sizes)
    flat_prices = ticks["price"].take(
        np.add.outer(starts, np.arange(window_size))[same_symbol[starts]]
    )
    neighbourhoods = pa.ListArray.from_arrays(
        np.append(0, sizes[starts].cumsum()), flat_prices
    )
    return _append_screening_columns(
        ticks.take(starts + reach), np.full(len(starts), True), neighbourhoods
    )


def _screen_partition(
    batches: Iterator[pa.RecordBatch], reach: int, limit: float
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's candidates with their window ``prices``, then boundary ticks with null ``prices``."""
    head = tail = None
    for batch in batches:
        ticks = batch if tail is None else pa.concat_batches([tail, batch])
        if len(ticks) > 2 * reach:
            yield _find_spike_candidates(ticks, reach, limit)
        if head is None or len(head) < 2 * reach:
            head = ticks[: 2 * reach]
        tail = ticks[-2 * reach :]
    if head is not None:
        near_boundary = np.arange(len(head)) < reach
        yield _append_screening_columns(head, near_boundary)
        yield _append_screening_columns(tail, near_boundary[::-1])


def _candidate_neighbourhoods(ticks: DataFrame, reach: int, limit: float) -> DataFrame:
    """Return every spike candidate with the ``prices`` in its rolling window."""
    screen = partial(_screen_partition, reach=reach, limit=_MARGIN * limit)
    screened = materialize(
        sorted_distinct(ticks, _ORDER).mapInArrow(screen, to_ddl(_SCREENED_SCHEMA))
    )
    # This window processes only a few ticks per partition, regardless of input size.
    rolling_window = (
        Window.partitionBy("symbol").orderBy(*_ORDER).rowsBetween(-reach, reach)
    )
    boundary_ticks = (
        screened.filter(F.isnull("prices"))
        .groupBy(*_TICK_SCHEMA)
        .agg(F.bool_or("uncleared").alias("uncleared"))
    )
    boundary_candidates = boundary_ticks.withColumn(
        "prices", F.collect_list("price").over(rolling_window)
    ).filter("uncleared")
    return screened.filter(F.isnotnull("prices")).unionByName(boundary_candidates)


def find_spikes(ticks: DataFrame, reach: int = 10, limit_percent: int = 2) -> DataFrame:
    """Return ticks priced more than ``limit_percent`` off the median of the tick and ``reach`` ticks on each side."""
    valid_ticks = priced_ticks(ticks).select(*_TICK_SCHEMA)
    candidates = _candidate_neighbourhoods(
        valid_ticks, reach, limit_percent / 100
    ).withColumn("prices", F.sort_array("prices"))
    with_middle_values = candidates.withColumns(
        dict(zip(("low", "high"), middle_values("prices")))
    )

    price = WideAmount.of("price")
    twice_median = WideAmount.of("low") + WideAmount.of("high")
    upper_excess = price * 200 - twice_median * (100 + limit_percent)
    lower_excess = twice_median * (100 - limit_percent) - price * 200
    spikes = with_middle_values.filter(
        upper_excess.is_positive() | lower_excess.is_positive()
    )
    median = (as_double("low") + as_double("high")) / 2
    return spikes.select(
        *_TICK_SCHEMA,
        median.alias("median_price"),
        change_bps("price", median).alias("deviation_bps"),
    )
