"""Compute document probabilities under a subword unigram model, marginalised over all segmentations.

Subword pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices. The
forward algorithm therefore runs once per distinct word in the corpus, and the results are summed per document.
Frequent words (the hot keys) are resolved from a size-bounded broadcast lookup; only rare words are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from outskirts.functions.columns import double
from outskirts.llm.lattice import Vocabulary
from outskirts.llm.rows import (
    LOOKUP_ROW_BYTES,
    broadcast,
    apply_text_udf,
    sum_vectors,
    to_utf8_bytes,
    values,
)
from outskirts.operators.partitioning import join_lookup
from outskirts.storage import discard, materialize

FREQUENT_WORDS = 250_000
_MAX_FREQUENT_WORD_BYTES = 64
_MAX_COUNTED_WORDS = 600_000
# Strength of the vocabulary prior, as a pseudo-count of training pieces.
_PRIOR_PIECES = 10_000
# Per-word terms summed for each document: a seen-in-training indicator, log10(count + 1), and the log10 probability.
_TERMS = ("n_known", "log_count", "log_probability")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary | None = None,
    n_passes: int = 2,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    The vocabulary is fixed and defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory. Piece weights
    are initialised from the vocabulary scores and fitted to the training words with ``n_passes`` of expectation
    maximisation (EM); 0 leaves them unchanged. Tokens are the ASCII-lowercased words plus one end-of-text token, so an
    empty or null text has one token. Duplicate rows are counted and returned once per occurrence. Texts and words are
    never truncated, other columns are ignored, and empty input produces empty output.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the ``train_tokens`` total,
    and two log10 probabilities: ``base_score`` from add-one smoothed word counts, and the model's ``score``.
    """
    vocabulary = vocabulary or Vocabulary.from_sentencepiece(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    vocabulary_bc = broadcast(docs, vocabulary)
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    n_train_docs = texts.filter("NOT held_out").count()
    word_counts = materialize(_count_words(texts))
    n_words, n_distinct, lexicon_bytes = word_counts.selectExpr(
        "coalesce(sum(n_train), 0)",
        "count_if(n_train > 0)",
        f"coalesce(sum(length(word) + {LOOKUP_ROW_BYTES}), 0)",
    ).first()

    weights = vocabulary.prior
    for _ in range(n_passes):
        weights = _run_em_step(word_counts, n_train_docs, vocabulary_bc, weights)
    lexicon = materialize(_score_words(word_counts, vocabulary_bc, weights))
    discard(word_counts)

    n_train_tokens = n_words + n_train_docs
    log_total = math.log10(n_train_tokens + n_distinct + (n_train_docs > 0) + 1)
    return _sum_terms(texts, lexicon, lexicon_bytes).selectExpr(
        "doc_id",
        "held_out",
        "n_words + 1 AS n_tokens",
        f"bigint(n_known) + {int(n_train_docs > 0)} AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        f"log_count + {double(math.log10(n_train_docs + 1))} - (n_words + 1) * {double(log_total)} AS base_score",
        f"log_probability + {double(math.log10(weights[0]))} AS score",
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in the training set (``n_train``) and the whole corpus (``n_rows``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train_counts = Counter()
        held_out_counts = Counter()
        for batch in batches:
            for text, is_held_out in zip(
                values(batch["text"]), values(batch["held_out"])
            ):
                (held_out_counts if is_held_out else train_counts).update(
                    text.lower().split()
                )
                if len(train_counts) + len(held_out_counts) > _MAX_COUNTED_WORDS:
                    yield from _flush_counters(train_counts, held_out_counts)
        yield from _flush_counters(train_counts, held_out_counts)

    partial_counts = texts.select(to_utf8_bytes().alias("text"), "held_out").mapInArrow(
        count_partition, "word binary, n_train long, n_rows long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_rows").alias("n_rows")
    )


def _flush_counters(
    train_counts: Counter, held_out_counts: Counter
) -> Iterator[pa.RecordBatch]:
    for counter, is_training in ((train_counts, 1), (held_out_counts, 0)):
        words = pa.array(list(counter), pa.binary())
        counts = np.fromiter(counter.values(), np.int64)
        counter.clear()
        yield pa.record_batch(
            {"word": words, "n_train": counts * is_training, "n_rows": counts}
        )


def _safe_log(weights: np.ndarray) -> np.ndarray:
    return np.log(weights, where=weights > 0, out=np.full(len(weights), -np.inf))


def _run_em_step(
    word_counts: DataFrame,
    n_train_docs: int,
    vocabulary_bc: Broadcast,
    weights: np.ndarray,
) -> np.ndarray:
    """Run one EM iteration over all training words and return the updated weights."""
    log_weights = _safe_log(weights)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows, lattice in vocabulary_bc.value.lattices(batch["word"]):
                yield lattice.expected_counts(
                    log_weights, batch["n_train"].to_numpy()[rows]
                )

    totals = sum_vectors(
        word_counts.filter("n_train > 0").select("word", "n_train"),
        len(weights),
        compute_expected_counts,
    )
    totals[0] = n_train_docs
    totals += _PRIOR_PIECES * vocabulary_bc.value.prior
    return totals / totals.sum()


def _score_words(
    word_counts: DataFrame, vocabulary_bc: Broadcast, weights: np.ndarray
) -> DataFrame:
    log_weights = _safe_log(weights)

    @arrow_udf("double")
    def log10_probability(words: pa.Array) -> pa.Array:
        scores = np.empty(len(words))
        for rows, lattice in vocabulary_bc.value.lattices(words):
            scores[rows] = lattice.log_probabilities(log_weights)
        return pa.array(scores / math.log(10))

    return word_counts.withColumn("log_probability", log10_probability("word"))


def _sum_terms(texts: DataFrame, lexicon: DataFrame, lexicon_bytes: int) -> DataFrame:
    """Compute ``n_words`` and the sum of each per-word term for every document."""
    term_exprs = (
        "double(n_train > 0) AS n_known",
        "log10(n_train + 1) AS log_count",
        "log_probability",
    )
    frequent_words = (
        lexicon.filter(f"n_rows > 1 AND length(word) <= {_MAX_FREQUENT_WORD_BYTES}")
        .filter(col("n_rows") > _rare_count_threshold(lexicon))
        .selectExpr("word", *term_exprs)
        .toArrow()
    )
    word_to_index = dict(
        zip(frequent_words["word"].to_pylist(), range(len(frequent_words)))
    )
    lookup_bc = broadcast(
        texts,
        (word_to_index, np.stack([frequent_words[t].to_numpy() for t in _TERMS], 1)),
    )

    def look_up_words(text: bytes) -> tuple:
        word_to_index, table = lookup_bc.value
        words = text.lower().split()
        indices = np.fromiter(
            map(word_to_index.get, words, repeat(-1)), np.int64, len(words)
        )
        return (
            len(words),
            *table[indices[indices >= 0]].sum(0).tolist(),
            list(compress(words, (indices < 0).tolist())),
        )

    schema = f"n_words bigint, {', '.join(f'{term} double' for term in _TERMS)}, rare array<binary>"
    looked_up = texts.select(
        "doc_id", "held_out", apply_text_udf(look_up_words, schema).alias("found")
    )
    partial_sums = materialize(
        looked_up.selectExpr(
            "doc_id", "held_out", "found.*", "monotonically_increasing_id() AS row_no"
        )
    )
    rare_words = partial_sums.selectExpr("row_no", "explode(rare) AS word")
    rare_sums = (
        join_lookup(rare_words, lexicon.drop("n_rows"), "word", lexicon_bytes, lexicon)
        .selectExpr("row_no", *term_exprs)
        .groupBy("row_no")
        .agg(*(F.sum(term).alias(f"rare_{term}") for term in _TERMS))
    )
    return partial_sums.join(rare_sums, "row_no", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_words",
        *(f"{term} + coalesce(rare_{term}, 0) AS {term}" for term in _TERMS),
    )


def _rare_count_threshold(lexicon: DataFrame) -> int:
    """Return the smallest count exceeded by at most ``FREQUENT_WORDS`` words.

    A corpus of N words has fewer than sqrt(2 N) distinct counts, so the unpartitioned window stays small.
    """
    histogram = lexicon.groupBy("n_rows").count()
    cumulative = histogram.selectExpr(
        "n_rows", "sum(count) OVER (ORDER BY n_rows DESC) AS n_words"
    )
    return (
        cumulative.filter(f"n_words > {FREQUENT_WORDS}").agg(F.max("n_rows")).first()[0]
        or 0
    )
