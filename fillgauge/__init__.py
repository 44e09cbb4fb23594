"""Measure how well on-chain swaps were priced against an outside exchange.

The package uses three terms throughout. A *swap* is one on-chain fill of an order, a *tick* is one trade on the
exchange, and a *point* is the volume-weighted average price (VWAP) of a symbol's ticks in one millisecond. Days are
always UTC, regardless of the Spark session time zone.
"""

from fillgauge.rules import CLASSIC, CORRECTED, WETH_USDC, Pair, Rules

__all__ = ["CLASSIC", "CORRECTED", "WETH_USDC", "Pair", "Rules"]
