import os
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fillgauge.llm import packing, queries
from fillgauge.llm.tokens import CachingEncoder
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import group_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "a",
    "'s",
    "'",
    "é",
    "東",
    "12",
    "!",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = queries.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name).to_str(), remembered_bytes=2_000)


def encode_token_bytes(text: str | None) -> bytes:
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def assert_contiguous(pieces, capacity):
    for sequence in group_rows(pieces, lambda row: row.sequence_id).values():
        next_offset = 0
        for row in sorted(sequence, key=lambda row: row.offset):
            assert row.offset == next_offset
            next_offset += row.length
        assert next_offset <= capacity


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_caching_encoder_matches_full_text_tokenization(name, texts):
    ids, sizes = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(
        map(len, expected)
    )


def test_bin_pack_returns_expected_bins_and_rejects_oversized_pieces():
    lengths = [7, 6, 5, 5, 5, 12, 4, 3, 1, 4]
    assert packing.bin_pack(lengths, 12) == [[5], [0, 2], [1, 3, 8], [4, 6, 7], [9]]
    with pytest.raises(ValueError):
        packing.bin_pack([13], 12)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(11, 22), max_size=8))
def test_bin_pack_is_optimal_for_large_pieces(lengths):
    def count_min_bins(sizes):
        remainders = (
            sizes[1:n] + sizes[n + 1 :]
            for n in range(1, len(sizes))
            if sizes[0] + sizes[n] <= 30
        )
        return 1 + min(map(count_min_bins, [sizes[1:], *remainders])) if sizes else 0

    sequences = packing.bin_pack(lengths, 30)
    assert len(sequences) == count_min_bins(lengths) and sorted(
        sum(sequences, [])
    ) == list(range(len(lengths)))
    assert all(
        sum(lengths[piece] for piece in sequence) <= 30 for sequence in sequences
    )


def test_edge_case_documents_round_trip_across_multiple_pools(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        *[(3, "a b")] * 2,
        (4, " a" * 63),
        (5, " a" * 64),
        (6, generate_text(0, 20_000)),
    ]
    rows += [(n, generate_text(n, n % 30)) for n in range(10, 200)]
    packed_df = packing.pack_sequences(
        packing.cut(documents(spark, rows), tokenizer_file(), 64), 64, pool_pieces=300
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert_contiguous(pieces, 64)
    pieces_by_doc = group_rows(
        sorted(pieces, key=lambda row: row.piece), lambda row: row.doc_id
    )
    assert [row[1:4] for n in (4, 5) for row in pieces_by_doc[n]] == [
        (0, 0, 64),
        (0, 0, 1),
        (1, 1, 64),
    ]
    for doc_id, text in rows:
        token_bytes = (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            for row in pieces_by_doc[doc_id]
        )
        assert b"".join(token_bytes) == encode_token_bytes(text) * rows.count(
            (doc_id, text)
        )


def test_packing_preserves_extra_columns_and_overwrites_output_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.createDataFrame([(3,), (None,)], "length int")
    )
    packed_df = packing.pack_sequences(pieces_df, 4).select(
        "length", "row", "piece", "sequence_id", "offset"
    )
    assert set(packed_df.collect()) == {
        (3, "extra", "extra", 0, 0),
        (None, "extra", "extra", 0, 3),
    }


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_query_packs_all_sample_tokens_with_under_one_percent_overhead(
    spark, sample_dir
):
    token_bytes = {
        doc["doc_id"]: encode_token_bytes(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert_contiguous(pieces, packing.CAPACITY)
    assert all(
        row.ids_crc32
        == crc32(token_bytes[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )
    n_tokens = sum(row.length for row in pieces)
    assert 4 * n_tokens == sum(map(len, token_bytes.values()))
    assert len({row.sequence_id for row in pieces}) < 1.01 * n_tokens / packing.CAPACITY
