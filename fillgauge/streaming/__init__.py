"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive days late and more than once, and none may be lost. A watermark would drop late data, and without one,
Spark would have to keep every row in state indefinitely. Instead, each micro-batch is merged into stored tables with
idempotent steps, and only the affected results are recomputed. Results do not depend on arrival order, batch
boundaries or restarts.
"""
