"""Helpers for small files on any Spark-supported file system, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, directory: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def list_visible_entries(spark: SparkSession, directory: str) -> set[str]:
    """Return the entry names in ``directory`` that Spark would read, or an empty set if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return {
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith((".", "_"))
    }


def find_first_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the first name in ``directory`` matching the glob ``pattern``, or None. Filtering runs in the JVM."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return None
    entries = file_system.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return entries[0].getPath().getName() if len(entries) else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_count_and_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under ``directory`` and their total size in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
