"""Incremental aggregation that counts each event exactly once, despite late or duplicate delivery.

Tracking events individually would require a table as large as the stream. Instead, a partial aggregate summarizes the
new events of one batch whose IDs map to the same 64-bit word, and records those IDs in a bitmask. When a key's events
have consecutive IDs, as ticks do, this shrinks a high-volume stream by up to 64x. IDs and measures are stored in the
same row, so they stay consistent after any interruption, even in the middle of an append.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import Measures, build_aggregations
from fillgauge.functions.bits import bit_mask, word_start
from fillgauge.operators.keyed import find_upsert_changes
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.operators.skew import Transform, deduplicate_hot_keys
from fillgauge.periods import Period, covered_days
from fillgauge.scratch import materialize
from fillgauge.sinks.table import TableSpec
from fillgauge.sinks.warehouse import Warehouse
from fillgauge.streaming.runner import covering_hour_ranges

# Columns that a partial aggregate table has in addition to its key and measures.
ID_BITMAP_SCHEMA = {"id_word": "bigint", "id_mask": "bigint"}


@dataclass(frozen=True)
class IncrementalAggregation:
    """An exactly-once incremental aggregation over a stream.

    Attributes:
        spec: the table that stores the partial aggregates.
        totals: the table that stores the final measures for each key.
        key: the grouping columns. One of them is the time column of both tables.
        measures: the aggregations to compute for each key.
        id_column: the column that identifies an event, together with the key columns in ``id_scope``.
        finish: a transform that adds columns derived from the measures to the totals.
    """

    spec: TableSpec
    totals: TableSpec
    key: Sequence[str]
    measures: Measures
    id_column: str
    id_scope: Sequence[str] = ()
    finish: Transform = lambda df: df

    def add(self, warehouse: Warehouse, events: DataFrame) -> list[Period | None]:
        """Aggregate previously unseen ``events``, update the totals, and return the hour ranges the batch covers.

        Only stored rows in those ranges are read, and only those matching the events' ID words and keys are shuffled.
        """
        hour_ranges = covering_hour_ranges(events, self.spec.time)
        if hour_ranges:
            partials_table = warehouse.table(self.spec)
            totals_table = warehouse.table(self.totals)
            partials_table.append(
                self._uncounted(events, partials_table.read_period(*hour_ranges))
            )
            partials_table.compact(covered_days(hour_ranges))
            affected_partials = prefilter_by_keys(
                partials_table.read_period(*hour_ranges), events.select(*self.key)
            )
            updated_totals = (
                affected_partials.groupBy(*self.key)
                .agg(*build_aggregations(self.measures))
                .transform(self.finish)
            )
            changes = find_upsert_changes(
                totals_table.read_period(*hour_ranges), updated_totals, self.key
            )
            totals_table.apply(materialize(changes), self.key)
        return hour_ranges

    def _uncounted(self, events: DataFrame, stored_partials: DataFrame) -> DataFrame:
        word_key = [*self.id_scope, "id_word"]
        with_masks = events.withColumns(
            {"id_word": word_start(self.id_column), "id_mask": bit_mask(self.id_column)}
        )
        seen_masks = (
            prefilter_by_keys(stored_partials, with_masks.select(*word_key))
            .groupBy(*word_key)
            .agg(F.bit_or("id_mask").alias("counted"))
        )
        # An ID word covers at most 64 events, so all steps can share a single shuffle on the word key.
        new_events = (
            deduplicate_hot_keys(
                with_masks.select(*self.spec.columns), [*word_key, "id_mask"]
            )
            .repartition(*word_key)
            .distinct()
            .join(seen_masks, word_key, "left")
            .filter(F.col("id_mask").bitwiseAND(F.zeroifnull("counted")) == 0)
        )
        return new_events.groupBy(*self.key, "id_word").agg(
            *build_aggregations({**self.measures, "id_mask": F.bit_or})
        )
