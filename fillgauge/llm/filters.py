"""Document filters built on operator results. Each returns the rows of ``docs`` that pass, with all their columns.

Columns other than ``doc_id`` and ``text`` may have any name and may contain nulls. Empty input returns no rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm import decontamination, minhash
from fillgauge.llm.decontamination import OverlapConfig
from fillgauge.llm.language import UNDETERMINED, LanguageIdentifier
from fillgauge.llm.minhash import MinHashConfig
from fillgauge.llm.toxicity import SeverityModel
from fillgauge.operators.narrowing import split_by_bloom_filter
from fillgauge.scratch import materialize


def _nest_document(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions with the added ``columns``."""
    return docs.select(
        F.struct("*").alias("document"),
        *(column.alias(name) for name, column in columns.items()),
    )


def filter_non_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null or empty texts and non-toxic duplicates are kept."""
    return (
        _nest_document(docs, verdict=model.predict())
        .filter(~F.col("verdict.toxic"))
        .select("document.*")
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    wanted: Collection[str] | None = None,
    score_threshold: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents in a ``wanted`` language, by default any language the identifier was trained on.

    A document is dropped if its text is null or has no letters, if no language scores above ``score_threshold`` (e.g.
    a tie), or if the best language needs more than ``max_bits_per_byte`` to encode it (e.g. an unknown script).
    Duplicate rows are either all kept or all dropped.
    """
    lang, score, bits = (
        F.col(f"verdict.{name}") for name in ("lang_pred", "score", "bits_per_byte")
    )
    is_wanted = lang != UNDETERMINED if wanted is None else lang.isin(*wanted)
    scored = _nest_document(docs, verdict=identifier.predict())
    return scored.filter(
        is_wanted & (score > score_threshold) & (bits <= max_bits_per_byte)
    ).select("document.*")


def remove_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate rows on id and text.

    Rows with a null id or no words are not clustered. Only the texts of candidates for removal are shuffled.
    """
    dedup_results = minhash.near_duplicates(docs, config)
    by_id = dedup_results.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged = materialize(by_id.filter(~F.col("kept") | (F.col("rows") > 1)))
    candidates, others = split_by_bloom_filter(
        _nest_document(docs, doc_id=F.col("doc_id")), flagged.select("doc_id")
    )
    retained = candidates.join(
        flagged.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti"
    )
    deduplicated = retained.groupBy("doc_id", F.xxhash64("document.text")).agg(
        F.first("document").alias("document")
    )
    return (
        others.select("document")
        .union(deduplicated.select("document"))
        .select("document.*")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents containing a benchmark item, regardless of id. Keep null or empty texts and clean duplicates."""
    leaked = decontamination.passages(docs, benchmark, config).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed = _nest_document(
        docs, key=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    candidates, others = split_by_bloom_filter(keyed, leaked)
    return others.unionByName(candidates.join(leaked, "key", "left_anti")).select(
        "document.*"
    )
