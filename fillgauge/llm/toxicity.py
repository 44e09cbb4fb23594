"""Score toxicity severity with ordinal regression on word and stem counts. Grade 0 means clean."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm import ordinal
from fillgauge.llm.arrays import to_list_array, to_struct_array, parent_indices
from fillgauge.llm.batches import map_text_chunks
from fillgauge.llm.ordinal import OrdinalModel, SparseRows
from fillgauge.llm.sampling import sample_by_hash
from fillgauge.llm.words import Terms, tokenize_with_stems
from fillgauge.scratch import materialize

# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Even tiny effects are significant in a large sample, so a term's odds ratio for toxicity must also exceed this value.
_MIN_ODDS_RATIO = 2
_TERM_COUNTS_SCHEMA = "n_words long, terms array<long>, counts array<long>"
_PREDICTION_SCHEMA = "severity double, grade int, p_toxic double, toxic boolean"


def _count_terms(texts: pa.Array, vocabulary: pd.Index) -> pa.StructArray:
    """Return each text's word count and its term frequencies for the words and stems in ``vocabulary``."""
    tokens = tokenize_with_stems(texts)
    term_ids = vocabulary.get_indexer(tokens.hashes.view(np.int64))
    match_idx = np.flatnonzero(term_ids >= 0)
    matched, counts = Terms(
        term_ids[match_idx], np.searchsorted(match_idx, tokens.bounds)
    ).counted()
    terms = to_list_array(matched.hashes, matched.sizes)
    return to_struct_array(
        n_words=tokens.sizes // 2,
        terms=terms,
        counts=to_list_array(counts, matched.sizes),
    )


def _build_features(term_counts: pa.StructArray, n_terms: int) -> SparseRows:
    """Build log-scaled term counts, plus a final log-length column so the model can account for term density."""
    n_words, terms, counts = term_counts.flatten()
    return SparseRows(
        np.concatenate(
            [
                parent_indices(pc.list_value_length(terms).to_numpy()),
                np.arange(len(term_counts)),
            ]
        ),
        np.concatenate(
            [terms.flatten().to_numpy(), np.full(len(term_counts), n_terms)]
        ),
        np.log1p(
            np.concatenate([counts.flatten().to_numpy(), n_words.to_numpy() / 100])
        ),
        (len(term_counts), n_terms + 1),
    )


@dataclass(frozen=True)
class SeverityModel:
    vocabulary: pd.Index
    regression: OrdinalModel

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` and ``toxic``.

        ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5. Null texts and
        texts with no words are always predicted clean.
        """
        return map_text_chunks(text_col, self._predict, _PREDICTION_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.Array:
        term_counts = _count_terms(texts, self.vocabulary)
        grades = self.regression.grades
        has_words = term_counts.field("n_words").to_numpy() > 0
        probabilities = self.regression.probabilities(
            _build_features(term_counts, len(self.vocabulary))
        )
        median = (
            grades[(probabilities.cumsum(axis=1) >= 0.5).argmax(axis=1)] * has_words
        )
        return to_struct_array(
            severity=probabilities @ grades * has_words,
            grade=median.astype(np.int32),
            p_toxic=(probabilities @ (grades > 0)).clip(max=1) * has_words,
            toxic=median > 0,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents by id hash and return their ``text`` and ``grade``, deduplicated by text."""
    valid_labels = labels.select("doc_id", F.col("grade").cast("int")).where(
        F.col("grade") >= 0
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(materialize(matched_labels), max_examples, "doc_id")
    examples = docs.where(F.col("text") != "").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(examples.groupBy("text").agg(F.max("grade").alias("grade")))


def _select_vocabulary(examples: DataFrame, max_terms: int) -> pd.Index:
    """Select the words and stems strongly overrepresented in toxic texts, using a G-test on document frequency."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        terms, _ = tokenize_with_stems(texts).counted()
        return to_list_array(terms.hashes.view(np.int64), terms.sizes)

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    is_toxic = F.col("grade") > 0
    class_counts = F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias(
        "clean"
    )
    prior = examples.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    doc_terms = examples.select(
        "grade",
        map_text_chunks("text", extract_distinct_terms, "array<long>").alias("words"),
    )
    doc_freqs = (
        doc_terms.select("grade", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_counts)
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    g = g_component(toxic, (toxic + clean) * prior) + g_component(
        clean, (toxic + clean) * (1 - prior)
    )
    selected = doc_freqs.where(
        (toxic * (1 - prior) > _MIN_ODDS_RATIO * clean * prior)
        & (g >= _G_TEST_CRITICAL_VALUE)
    )
    return pd.Index(
        [
            row.word
            for row in selected.orderBy(g.desc(), "word").limit(max_terms).collect()
        ],
        dtype=np.int64,
    )


def _grade_flagged_texts(
    features: SparseRows, binary_labels: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bin flagged texts into grades 1 to ``n_grades`` by the quantiles of a binary model's scores."""
    scores = features.times(ordinal.fit(features, binary_labels).weights)
    thresholds = np.quantile(
        scores[binary_labels > 0], np.arange(1, n_grades) / n_grades
    )
    return np.where(binary_labels > 0, 1 + np.searchsorted(thresholds, scores), 0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    n_toxic_grades: int = 3,
    max_examples: int = 50_000,
    max_terms: int = 2_048,
) -> SeverityModel:
    """Train a severity model on ``docs`` joined by ``doc_id`` to the ``grade`` in ``labels``.

    The model is fitted in a single process on at most ``max_examples`` texts, each represented by its counts of at most
    ``max_terms`` words and stems. Stems let the model generalize to unseen word forms. Binary (0/1) labels carry no
    severity, so in that case the flagged texts are binned into ``n_toxic_grades`` grades by how much toxic language
    they contain.

    Labels with a null id, a null or negative grade, or no text are ignored. If a text has several labels, the highest
    grade is used. With no labels, every text is predicted clean.
    """
    examples = _sample_examples(docs.select("doc_id", "text"), labels, max_examples)
    vocabulary = _select_vocabulary(examples, max_terms)
    counts = map_text_chunks(
        "text", lambda texts: _count_terms(texts, vocabulary), _TERM_COUNTS_SCHEMA
    )
    table = (
        examples.select(
            "grade", F.xxhash64("text").alias("lot"), counts.alias("counted")
        )
        .toArrow()
        .sort_by("lot")
    )

    features = _build_features(table["counted"].combine_chunks(), len(vocabulary))
    grades = table["grade"].to_numpy()
    if grades.max(initial=0) == 1:
        grades = _grade_flagged_texts(features, grades, n_toxic_grades)
    return SeverityModel(vocabulary, ordinal.fit(features, grades))


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the full ``text`` of each row and return ``doc_id`` with the fields of ``SeverityModel.predict``.

    Rows are scored independently, so null and duplicate ids pass through. Other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select("doc_id", model.predict().alias("prediction")).select(
        "doc_id", "prediction.*"
    )
