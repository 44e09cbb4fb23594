"""Encode documents as token ids using a ``tokenizers`` vocabulary."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fillgauge.llm.arrays import to_binary_array, sizes_to_bounds, segment_sums
from fillgauge.llm.batches import map_text_chunks
from fillgauge.llm.words import SPACE, to_utf8_buffer

ID_BYTES = 4

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 2**22
_ENCODE_BATCH_SIZE = 2_048


def _byte_mask(values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``values``."""
    return np.isin(np.arange(256), list(values))


_IS_LETTER = _byte_mask(string.ascii_letters.encode())


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as encoding whole texts.

    A byte-level tokenizer starts a token at every space followed by non-whitespace, and at punctuation that follows a
    letter, so texts can safely be split there. For any other kind of tokenizer, texts are not split.
    """

    def __init__(self, definition: str, remembered_bytes: int = 3 * 2**23) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        is_context_sensitive = any(
            token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
        can_split = (
            is_byte_level and tokenizer.normalizer is None and not is_context_sensitive
        )
        added_utf8 = [token.content.encode() for token in added_tokens]
        self._starts_word = can_split & ~_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_utf8)
        )
        self._ends_word = (
            can_split
            & _byte_mask(string.punctuation.encode())
            & ~_byte_mask(b"".join(added_utf8))
        )
        self._remembered_bytes = remembered_bytes
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Nulls are treated as empty."""
        data, bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == SPACE)
        punct_idx = np.flatnonzero(self._ends_word[data])
        is_boundary[space_idx] = self._starts_word[data[space_idx + 1]]
        is_boundary[punct_idx] = _IS_LETTER[data[punct_idx - 1]]
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(offsets)).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), offsets.searchsorted(bounds)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        match_idx = pc.index_in(self._memory["word"], words)
        hit_idx = match_idx.drop_null().to_numpy()
        cached_ids = self._memory["ids"].filter(match_idx.is_valid())
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        misses = words.take(miss_idx)
        batches = (
            misses[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(misses) + 1, _ENCODE_BATCH_SIZE)
        )
        new_ids = pa.concat_arrays(list(map(self._ask, batches)))
        # Frequent words tend to appear early, so fill the cache once and never evict.
        if len(misses) and self._memory["word"].nbytes < self._remembered_bytes:
            self._memory = pa.concat_tables(
                [self._memory, pa.table({"word": misses, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.concatenate([hit_idx, miss_idx]).argsort()
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def token_ids(
    spark: SparkSession, tokenizer_file: str, eos_id: int, text_col: str = "text"
) -> Column:
    """Return the token ids of ``text_col`` followed by ``eos_id``, packed as little-endian uint32 in a binary column.

    The tokenizer file is read only on the submitting machine.
    """
    # A broadcast value lives as long as its Python worker, so all tasks on that worker reuse one encoder and its cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Tokenizer.from_file(tokenizer_file).to_str()}
    )

    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            # Each task has one core, so tokenizer parallelism would only cause thread contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        ids, sizes = broadcast.value["encoder"].encode(texts)
        return to_binary_array(
            np.insert(ids, sizes_to_bounds(sizes)[1:], eos_id).astype(
                "<u4", copy=False
            ),
            sizes + 1,
        )

    return map_text_chunks(text_col, encode, "binary", _CHUNK_BYTES)
