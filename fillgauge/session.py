"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A page can be 170 KB, so the default batch size of 4096 rows would need most of a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming and iterative jobs rerun the same plans and would exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fillgauge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


class ConfigOverride:
    """A reference-counted config override. The original value is restored when the last thread exits ``applied``."""

    def __init__(self, name: str, value: str) -> None:
        self._name, self._value = name, value
        self._lock = Lock()
        self._inside = Counter()
        self._before = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._before.setdefault(spark, spark.conf.get(self._name))
            spark.conf.set(self._name, self._value)
            self._inside[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._inside -= Counter([spark])
                if spark not in self._inside:
                    spark.conf.set(self._name, self._before.pop(spark))
