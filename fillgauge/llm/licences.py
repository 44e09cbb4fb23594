"""Detect licence notices and SPDX tags in documents with a single-pass Aho-Corasick search."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fillgauge.llm.batches import map_text_chunks
from fillgauge.llm.licence_expressions import UNKNOWN, LicenceResult, evaluate, openness
from fillgauge.llm.words import PUNCTUATION_TABLE, SPACE

# Maps common notice phrases to their licence family.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "proprietary and confidential": "proprietary",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1.0": "cc0",
    "released into the public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
}
SPDX_TAG = "spdx-license-identifier"
MALFORMED_TAG = "malformed-tag"

_REST_OF_LINE = re.compile(rb"""[ \t:="']*([^\r\n]*)""")
_FINDING_TYPE = pa.struct(
    {"phrase": pa.string(), "word": pa.int64(), "labels": pa.list_(pa.string())}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "openness": pa.float64(),
    }
)


class PhraseScanner:
    """Matches phrases as consecutive words, ignoring the punctuation and whitespace between them."""

    def __init__(self, notices: Mapping[str, str]) -> None:
        self._verdicts = {
            phrase: LicenceResult(frozenset([label]), openness(label))
            for phrase, label in notices.items()
        }
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            pattern, _ = _normalize_text(phrase.encode())
            if pattern.isspace():
                raise ValueError(f"The phrase {phrase!r} has no word.")
            self._automaton.add_word(pattern, (phrase, len(pattern)))
        self._automaton.make_automaton()

    def scan(self, text: str | None) -> dict:
        raw = (text or "").encode()
        normalized, keep_mask = _normalize_text(raw)
        matches = list(self._places(normalized))
        raw_offsets = np.flatnonzero(keep_mask) - 1 if matches else None
        findings, scores, covered_end = [], [], 0
        for phrase, word_index, end in matches:
            if phrase == SPDX_TAG:
                line_match = _REST_OF_LINE.match(raw, raw_offsets[end])
                result = _evaluate_tag(line_match[1].decode())
                match_end = line_match.end()
            else:
                result = self._verdicts[phrase]
                match_end = raw_offsets[end]
            findings.append(
                {
                    "phrase": phrase,
                    "word": word_index,
                    "labels": sorted(result.licences),
                }
            )
            if phrase == SPDX_TAG or match_end > covered_end:
                scores.append(result.openness)
                covered_end = match_end
        return {
            "n_words": normalized.count(" ") - 1,
            "findings": findings,
            "openness": min(scores, default=UNKNOWN),
        }

    def _places(self, normalized: str) -> Iterator[tuple[str, int, int]]:
        """Yield each match's phrase, first word index and end offset. Outer matches precede nested ones."""
        matches = [
            (end + 1 - size, -end, phrase)
            for end, (phrase, size) in self._automaton.iter(normalized)
        ]
        word_index = prev_start = 0
        for start, negated_end, phrase in sorted(matches):
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            yield phrase, word_index, -negated_end


def _normalize_text(raw: bytes) -> tuple[str, np.ndarray]:
    """Return lowercased words with one space around each, and a mask of the bytes kept from ``" " + raw + " "``."""
    translated = np.frombuffer(b" %b " % raw.translate(PUNCTUATION_TABLE), np.uint8)
    in_word = translated != SPACE
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    return translated[keep_mask].tobytes().decode("latin-1"), keep_mask


def _evaluate_tag(expression: str) -> LicenceResult:
    try:
        return evaluate(expression)
    except ValueError:
        return LicenceResult(frozenset([MALFORMED_TAG]), UNKNOWN)


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS) -> DataFrame:
    """Scan each full ``text`` for SPDX tags and the phrases in ``notices``, a phrase-to-label mapping.

    Returns one row per input row with ``doc_id``, ``n_words``, ``findings`` (each match's ``phrase``, zero-based
    starting ``word`` index and ``labels``), the sorted distinct ``labels``, and ``openness``. Openness is the minimum
    over all findings, excluding those nested in a longer phrase or following a tag on the same line, or ``UNKNOWN`` if
    there are none. A tag's labels are the licences in its expression, or ``MALFORMED_TAG`` if it cannot be parsed.

    Rows are processed independently, so null and duplicate ids pass through. Null text is treated as empty and has no
    findings. Other columns are ignored, and empty input returns no rows.
    """
    scanner = PhraseScanner(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    scan_result = map_text_chunks(
        "text", scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    scanned = docs.select("doc_id", scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
    return scanned.withColumn(
        "labels", F.array_sort(F.array_distinct(F.flatten("findings.labels")))
    )
