import os
import struct
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outskirts.llm import queries
from outskirts.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from outskirts.llm.packing import (
    _Encoder,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
)


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def word_encoder():
    return _Encoder(Path(tokenizer_file()).read_text("utf-8"))


def expected_pieces(rows, capacity, tokenizer_name="word_bpe_49k.json"):
    """Tokenize each text in full and yield (doc_id, piece, start, length, ids) for each chunk."""
    texts = [text or "" for _, text, *_ in rows]
    encodings = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, *_), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_valid_sequences(layout, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_bin_count(lengths, capacity):
    @cache
    def solve_subset(mask):
        """Return the minimum bin count for the items in the bitmask, and the minimum last-bin load at that count."""
        candidates = []
        for item, length in enumerate(lengths):
            if mask >> item & 1:
                n_bins, load = solve_subset(mask ^ 1 << item)
                candidates.append(
                    (n_bins, load + length)
                    if load + length <= capacity
                    else (n_bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 100) | st.integers(18, 52), max_size=11))
def test_bin_completion_finds_optimal_packing(lengths):
    bins = complete_bins(lengths, 100, max_retries=10**6)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(sum(contents) <= 100 for contents in bins)
    assert lower_bound(lengths, 100) <= len(bins) == min_bin_count(lengths, 100)


@pytest.mark.parametrize("copies", [1, 20])
def test_bin_completion_improves_on_best_fit_worst_case(copies):
    lengths = ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12) * copies
    assert len(best_fit_decreasing(lengths, 100)) == 11 * copies
    assert len(complete_bins(lengths, 100, max_retries=200)) == 9 * copies


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(odd_docs, name):
    assert collect_sorted(
        tokenize_and_chunk(odd_docs, 512, 1, tokenizer_file(name))
    ) == sort_rows(expected_pieces(EDGE_CASE_ROWS, 512, name))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aZsé '.!<7\n\xa0\u0301Σİ", "ll", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(parts):
    text, encoder = "".join(parts), word_encoder()
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.drops_spaces and encoder.has_plain_words
    assert encoder.encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)


def test_packing_preserves_all_pieces_with_heavily_duplicated_row(spark, small_limits):
    rows = [(k, generate_text(k % 60, k)) for k in range(300)] + [
        (None, generate_text(9, 0))
    ] * 150
    packed_df = pack_pieces(
        tokenize_and_chunk(make_documents(spark, rows), 64, 1).selectExpr(
            "*", "'extra' AS pool"
        ),
        64,
    )
    layout = packed_df.collect()
    expected = list(expected_pieces(rows, 64))
    assert (
        count_valid_sequences(layout, 64)
        <= 1.05 * sum(piece[3] for piece in expected) / 64
    )

    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        bounds = [4 * offset for offset in sequence.offsets] + [None]
        actual += [
            (doc_id, bytes(sequence.ids[a:b]))
            for doc_id, a, b in zip(sequence.doc_ids, bounds, bounds[1:])
        ]
    assert sort_rows(actual) == sort_rows((piece[0], piece[4]) for piece in expected)


def test_merges_partial_sequences_across_pools(spark, small_limits):
    pieces_df = spark.range(0, 1024, 1, 2).selectExpr("2L AS length")
    assert count_valid_sequences(pack_pieces(pieces_df, 64).collect(), 64) == 32


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark, no_docs):
    assert queries.sequence_layout(no_docs).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.range(1, 10).toDF("length"), 8)


def test_corpus_packing_is_near_optimal(spark, data_dir, stored):
    pieces = list(
        expected_pieces(
            [(doc["doc_id"], doc["text"]) for doc in stored("documents")], 4096
        )
    )
    layout = queries.packed_sequences(spark, data_dir).collect()
    assert sort_rows(row[:5] for row in layout) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert count_valid_sequences(layout, 4096) <= 1.002 * lower_bound(
        [piece[3] for piece in pieces], 4096
    )
