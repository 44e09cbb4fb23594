"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fillgauge import files
from fillgauge.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fillgauge-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A new, uniquely named directory under ``parent``. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage that is deleted when the application or enclosing ``scope`` exits."""
    scope_folder = _enclosing_folder.get()
    folder = ScratchFolder(spark, scope_folder or get_shared_folder(spark), label)
    if scope_folder is None:
        folder.remove_on_exit()
    return folder.path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that they do not accumulate in long-running jobs."""
    folder = ScratchFolder(spark, get_shared_folder(spark), "scope")
    token = _enclosing_folder.set(folder.path)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The result is bound to ``spark`` (default: the input's session).

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and gives Spark accurate size
    statistics, so the result is broadcast only when it is small.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
