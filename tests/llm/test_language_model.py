import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from outskirts.llm import queries
from outskirts.llm.language_model import score_documents
from outskirts.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    ascii_lower,
    generate_text,
    collect_sorted,
    split_words,
)

SCORES = {
    b" ": -2,
    b" a": -1.5,
    b"a": -1,
    b"b": -1.2,
    b"ab": -2.5,
    b"bab": -3,
    b" abab": -4,
    "é".encode(): -6,
}
BASE_COLUMNS = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")


def piece_probabilities():
    """Return normalized piece probabilities, giving fallback bytes and the end token the lowest score."""
    weights = {bytes([byte]): math.exp(-6) for byte in range(256)} | {
        None: math.exp(-6)
    }
    weights |= {piece: math.exp(score) for piece, score in SCORES.items()}
    return {piece: weight / sum(weights.values()) for piece, weight in weights.items()}


def segmentations(suffix, probs):
    if not suffix:
        yield [], 1.0
    for end in range(1, len(suffix) + 1):
        if suffix[:end] in probs:
            for pieces, prob in segmentations(suffix[end:], probs):
                yield [suffix[:end], *pieces], prob * probs[suffix[:end]]


def assert_base_columns(scored_df, rows, is_held_out):
    tokenized = [
        (doc_id, is_held_out(doc_id), [*split_words(ascii_lower(text)), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    n_tokens, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized:
        base_score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                n_tokens,
                base_score,
            )
        )
    actual, expected = collect_sorted(
        scored_df, *BASE_COLUMNS, "base_score", "score"
    ), sort_rows(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_scores_marginalize_over_segmentations(spark, small_limits):
    texts = ["abab BABAB", "é?a ab", "", "b " * 9, "a b ab ba aa bb abab " * 2]
    probs = piece_probabilities()
    docs = make_documents(spark, enumerate(texts))
    scored_df = score_documents(
        docs, lit(None), Vocabulary.from_scores(SCORES), n_passes=0
    )
    for doc_id, score in collect_sorted(scored_df, "doc_id", "score"):
        encoded_words = [
            b" " + word.encode() for word in split_words(ascii_lower(texts[doc_id]))
        ]
        marginals = [
            sum(prob for _, prob in segmentations(word, probs))
            for word in encoded_words
        ]
        assert score == pytest.approx(math.log10(math.prod(marginals) * probs[None]))


def test_expected_counts_weight_segmentations_by_probability():
    vocabulary = Vocabulary.from_scores(SCORES)
    probs = piece_probabilities()
    counts = {b"ababab": 3, b"b": 1, b"xab": 2}
    expected = Counter()
    for word, count in counts.items():
        candidates = list(segmentations(b" " + word, probs))
        for pieces, prob in candidates:
            for piece in pieces:
                expected[piece] += count * prob / sum(prob for _, prob in candidates)
    with np.errstate(divide="ignore"):
        actual = Lattice(list(counts), vocabulary).expected_counts(
            np.log(vocabulary.prior), list(counts.values())
        )
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


def test_training_improves_held_out_scores_without_leakage(spark):
    rows = [(k, generate_text(300, k)) for k in range(60)]

    def compute_held_out_score(rows, n_passes):
        scored_df = score_documents(
            make_documents(spark, rows), col("doc_id") >= 50, n_passes=n_passes
        )
        return sum(
            score
            for doc_id, score in collect_sorted(scored_df, "doc_id", "score")
            if 50 <= doc_id < 60
        )

    trained_score = compute_held_out_score(rows, 1)
    assert trained_score > 0.7 * compute_held_out_score(rows, 0)
    assert compute_held_out_score([*rows, (99, "zyx " * 5000)], 1) == pytest.approx(
        trained_score
    )


def test_scores_edge_case_rows_and_preserves_duplicates(odd_docs, small_limits):
    assert_base_columns(
        score_documents(odd_docs, col("doc_id") == 8),
        EDGE_CASE_ROWS,
        lambda doc_id: doc_id == 8,
    )


def test_scores_are_defined_without_training_data(spark, no_docs):
    assert_base_columns(
        score_documents(make_documents(spark, EDGE_CASE_ROWS[:6]), lit(True)),
        EDGE_CASE_ROWS[:6],
        lambda doc_id: True,
    )
    assert score_documents(no_docs, lit(False)).isEmpty()


def test_corpus_base_scores_match_unigram_reference(spark, data_dir, stored):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    assert_base_columns(
        queries.document_likelihoods(spark, data_dir),
        rows,
        lambda k: zlib.crc32(str(k).encode()) % 7 == 2,
    )
