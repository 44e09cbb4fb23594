"""Queries that run each operator with production settings on its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm import (
    decontamination,
    embeddings,
    extraction,
    language,
    licences,
    minhash,
    packing,
    perplexity,
    toxicity,
    warc,
)
from fillgauge.scratch import materialize, create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document hashes to the holdout fold out of ``n_folds``. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids.

    The tokenizer is loaded from ``$TOKENIZER_DIR`` by default.
    """
    pieces = packing.cut(
        docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity >= 0.98, keeping the first in each cluster."""
    return embeddings.find_near_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.98, within=["label"]
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, the positions of its ``BASE_PHRASES`` matches, and its openness ``score``."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    scanned = licences.scan(read(spark, data_dir, "documents")).withColumn(
        "base", base_findings
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("openness").alias("score"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content. Pages are unlabelled, so the tree model is trained on synthetic layouts."""
    return extraction.extract(
        read(spark, data_dir, "pages"),
        extraction.train(extraction.practice_pages(spark)),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 on five-word shingles, keeping the first in each cluster."""
    return minhash.near_duplicates(
        read(spark, data_dir, "documents"), minhash.MinHashConfig(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and locate benchmark contamination in each document."""
    return decontamination.detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``folder`` (temporary by default), then read back and list the records."""
    folder = folder or create_scratch_folder(spark, "archives")
    warc.write(read(spark, data_dir, "pages"), folder)
    records = warc.read(spark, folder).select(
        "record_id",
        "record_type",
        F.map_filter("fields", lambda name, _: name == "warc-refers-to").alias(
            "fields"
        ),
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on two thirds of them. The rest are ``held_out`` for evaluation."""
    docs = read(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out(3)))
    )
    return predictions.select(
        "doc_id", held_out(3).alias("held_out"), *predictions.columns[1:]
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity, training on the binary flags in ``labels``."""
    docs = read(spark, data_dir, "documents")
    return toxicity.grade(docs, toxicity.train(docs, toxic_flags(spark, data_dir)))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, training on four fifths of them. The rest are ``held_out``."""
    docs = read(spark, data_dir, "documents")
    scored = perplexity.score(docs, perplexity.train(docs.filter(~held_out(5))))
    return scored.select("doc_id", held_out(5).alias("held_out"), *scored.columns[1:])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document piece to a position in a 2,048-token training sequence."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_file)


QUERIES = (
    embedding_duplicates,
    licence_notices,
    main_texts,
    text_duplicates,
    benchmark_leaks,
    archived_pages,
    document_languages,
    toxicity_grades,
    text_probabilities,
    packed_sequences,
)
