"""Quotes from price feeds other than the exchange."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorts quotes from oldest to newest. A revision has the same timestamp as the original and a higher id.
QUOTE_ORDER = ["quoted_at", "quote_id"]


def valid_quotes(feed_prices: DataFrame) -> DataFrame:
    """Return the quotes that have a timestamp and a positive price. Duplicates are kept."""
    return feed_prices.filter(F.isnotnull("quoted_at") & (F.col("price") > 0))


def distinct_quotes(feed_prices: DataFrame) -> DataFrame:
    """Return deduplicated valid quotes without ``received_at``. Revisions count as separate quotes."""
    return valid_quotes(feed_prices).drop("received_at").distinct()
