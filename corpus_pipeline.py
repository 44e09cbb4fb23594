"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. See ``fillgauge.llm.filters`` for edge-case handling.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fillgauge.llm import filters, language, queries, toxicity
from fillgauge.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def with_small_batches(stage: Stage) -> Stage:
    """Wrap a stage to limit Arrow batches to ``BATCH_SIZE``, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so the default size needs too much memory for a small executor.
    The setting is not restored because the stage's result is evaluated lazily. It does not affect results.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))
        return stage(spark, docs, sf_dir)

    return wrapper


@with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null, empty and duplicate rows are kept.
    """
    model = toxicity.train(
        queries.read(spark, sf_dir, "documents"), queries.toxic_flags(spark, sf_dir)
    )
    return filters.filter_non_toxic(docs, model)


@with_small_batches
def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not confidently match a language of the documents in ``sf_dir``.

    This includes text that is null, empty or has no letters. The ``lang`` column of ``docs`` is ignored and may be
    null. Duplicate rows are either all kept or all dropped.
    """
    return filters.filter_by_language(
        docs, language.train(queries.read(spark, sf_dir, "documents"))
    )


@with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and documents that share 80% of their five-word shingles, keeping the first.

    Rows with a null id or with null or empty text are never treated as near-duplicates.
    """
    return filters.remove_near_duplicates(docs)


@with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null, empty and duplicate clean rows are kept."""
    return filters.remove_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


@with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences. Null or empty text yields only the end-of-document token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
