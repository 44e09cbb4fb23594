"""Language identification by prediction by partial matching (Cleary and Witten 1984, escape method C of Moffat 1990).

Each language has a tree of byte contexts, and a text is assigned to the language whose tree encodes it in the fewest
bits. A *gram* is a byte n-gram (a context plus the next byte) packed into one integer, oldest byte least significant.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.llm.arrays import (
    to_struct_array,
    sliding_uint64_view,
    find_key_indices,
    segment_sums,
)
from fillgauge.llm.batches import chunks, map_text_chunks
from fillgauge.llm.words import to_utf8_buffer
from fillgauge.scratch import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_PADDING_BYTE = 0xFF
_BYTES_AT_ONCE = 2**21
# Slightly below the block size, so a text that overruns its chunk rarely requires another block.
_CHUNK_BYTES = _BYTES_AT_ONCE * 7 // 8
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _iter_longest_ngrams(
    data: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in size-limited blocks, with all text bounds relative to each block."""
    for start in range(0, len(data), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(data))
        block = np.concatenate(
            [
                np.zeros(max(0, order - start), np.uint8),
                data[max(0, start - order) : end],
            ]
        )
        grams = (
            sliding_uint64_view(block)[: end - start] & (256 ** (order + 1) - 1)
        ).view(np.int64)
        for offset in range(order):
            pos = bounds[:-1] + offset - start
            grams[pos[(pos >= 0) & (pos < len(grams))]] |= int.from_bytes(
                [_PADDING_BYTE] * (order - offset)
            )
        yield grams, bounds.clip(start, end) - start


@dataclass(frozen=True)
class ContextLevel:
    """Code lengths, in bits, of the observed bytes and the escape symbol for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model of one language, indexed by context length."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def of(cls, counts: pa.Table, order: int) -> "ContextTree":
        """Build a tree from the ``count`` of each ``gram`` by context length ``depth``. All suffixes must be present.

        After an escape, bytes seen in the longer context are excluded. With static counts, this scales all other
        probabilities by a per-context constant, which is folded into the escape cost.
        """
        levels: list[ContextLevel] = []
        for depth in range(order + 1):
            rows = counts.filter(pc.field("depth") == depth).sort_by("gram")
            grams = rows["gram"].to_numpy()
            gram_counts = rows["count"].to_numpy()
            contexts, context_ids, escapes = np.unique(
                grams % 256**depth, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, gram_counts) + escapes
            backoff_bits = (
                levels[-1].gram_bits[find_key_indices(levels[-1].grams, grams >> 8)]
                if levels
                else np.full(len(grams), 8.0)
            )
            remaining_mass = 1 - np.bincount(context_ids, np.exp2(-backoff_bits))
            escape_bits = np.log2(totals / escapes * remaining_mass)
            levels.append(
                ContextLevel(
                    grams,
                    np.log2(totals[context_ids] / gram_counts),
                    contexts,
                    escape_bits,
                )
            )
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of the last byte of each highest-order n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            indices = find_key_indices(level.grams, grams)
            bits[pending[indices >= 0]] += level.gram_bits[indices[indices >= 0]]
            pending = pending[indices < 0]
            grams = grams[indices < 0]
            indices = find_key_indices(level.contexts, grams % 256**depth)
            bits[pending[indices >= 0]] += level.escape_bits[indices[indices >= 0]]
            grams = grams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length of each text in bits, with one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, bounds in _iter_longest_ngrams(*to_utf8_buffer(texts), self.order):
            gram_ids, unique_grams = pd.factorize(grams, sort=True)
            for column, tree in enumerate(self.trees.values()):
                lengths[:, column] += segment_sums(
                    tree.bits(unique_grams)[gram_ids], bounds
                )
        return lengths

    def predict(self, text: str = "text") -> Column:
        """Return a struct of ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte``.

        Ties go to the first language by name. A text that is null or has no letters is ``UNDETERMINED``, with score 0
        and a null code length. The same applies to every text if the model has no languages.
        """
        return map_text_chunks(text, self._predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable = has_letter & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_lengths = lengths.min(axis=1)
        n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                (lengths.argmin(axis=1) + 1) * is_scorable
            ),
            score=is_scorable / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            bits_per_byte=pa.array(
                min_lengths / n_bytes.clip(min=1), mask=~is_scorable
            ),
        )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``lang`` and ``depth``."""

    def count_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    4 * _BYTES_AT_ONCE,
                ):
                    for grams, _ in _iter_longest_ngrams(*to_utf8_buffer(texts), order):
                        grams, counts = np.unique(grams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(grams)),
                                "gram": grams,
                                "count": counts,
                            }
                        )

    total = F.sum("count").alias("count")
    partials = examples.mapInArrow(count_longest, "lang string, gram long, count long")
    suffixes = F.posexplode(
        F.array(
            *(F.shiftright("gram", 8 * (order - depth)) for depth in range(order + 1))
        )
    )
    exploded = (
        partials.groupBy("lang", "gram")
        .agg(total)
        .select("lang", "count", suffixes.alias("depth", "gram"))
    )
    return exploded.groupBy("lang", "depth", "gram").agg(total)


def train(
    examples: DataFrame, order: int = 4, max_grams: int = 2**20
) -> LanguageIdentifier:
    """Train on each full ``text`` and its ``lang``, with contexts up to ``order`` bytes. Rows with nulls are ignored.

    The trees are shipped to every task, so they are capped at ``max_grams`` n-grams in total. Each language gets an
    equal budget and prunes its rarest n-grams first; those bytes then back off to a shorter context.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"Contexts have 0 to 6 bytes, not {order}.")
    counts = materialize(
        _count_ngrams(
            examples.select(F.col("lang").cast("string"), "text").dropna(), order
        )
    )
    max_grams_per_lang = max_grams // max(1, counts.select("lang").distinct().count())

    counts = counts.withColumn("magnitude", F.length(F.bin("count")))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("magnitude"))
    )
    sizes = (
        counts.groupBy("lang", "magnitude").count().withColumn("grams", running_total)
    )
    pruned = counts.join(
        sizes.where(F.col("grams") <= max_grams_per_lang),
        ["lang", "magnitude"],
        "left_semi",
    )
    counts_table = pruned.drop("magnitude").toArrow()
    languages = sorted(counts_table["lang"].unique().to_pylist())
    trees = {
        lang: ContextTree.of(counts_table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }
    return LanguageIdentifier(trees, order)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageIdentifier.predict`` fields for each row, based only on its full ``text``.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input returns no rows.
    """
    return docs.select("doc_id", identifier.predict().alias("prediction")).select(
        "doc_id", "prediction.*"
    )
