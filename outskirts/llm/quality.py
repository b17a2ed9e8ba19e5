"""Quality filtering in pure Spark SQL, using repetition rules and a likelihood ratio of trusted to raw text.

The model is a pair of multinomials over hashed unigrams and bigrams, as in data selection by importance
resampling (Xie et al., 2023), but with a fixed threshold instead of resampling.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from outskirts.functions.columns import make_unique_name
from outskirts.llm.rows import WORD, expand_struct

_SYMBOL = r"[#*$%&|<>]"
# Tokenize punctuation runs separately, so that noise attached to a word is not mistaken for a rare word.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Log-ratios are stored as fixed-point integers (thousandths of a nat), so that their sums are exact.
_UNITS_PER_NAT = 1000
_HASH_MULTIPLIER = 1_000_003


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log-ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: list[int]

    @classmethod
    def fit(
        cls, texts: DataFrame, n_buckets: int = 2**15, smoothing: float = 5.0
    ) -> LikelihoodRatio:
        """Fit the model on n-gram counts of ``text`` in the target (``in_target``) and raw corpus (``in_raw``).

        A text may belong to both, and a null flag is treated as false. Raw counts are scaled to the target's size
        before ``smoothing`` is added to both, so a bucket that is unseen only because the target is small stays
        neutral. If either side has no tokens, all buckets are neutral.
        """
        counts = (
            texts.select(
                "in_target",
                "in_raw",
                explode(_ngram_buckets(n_buckets)).alias("bucket"),
            )
            .groupBy("bucket")
            .agg(
                count_if("in_target").alias("in_target"),
                count_if("in_raw").alias("in_raw"),
            )
        )
        expected = "in_raw * try_divide(sum(in_target) OVER (), sum(in_raw) OVER ())"
        log_ratio = f"ln((in_target + {smoothing}) / ({expected} + {smoothing}))"
        ratios = dict(
            counts.selectExpr(
                "bucket", f"int(round({_UNITS_PER_NAT} * coalesce({log_ratio}, 0)))"
            ).collect()
        )
        return cls([ratios.get(bucket, 0) for bucket in range(n_buckets)])

    def per_ngram(self) -> Column:
        """Return the mean log-ratio of the n-grams in ``text``, in nats, or 0 if there are none."""
        lookup = from_json(
            lit(json.dumps(self.log_ratios, separators=",:")), "array<bigint>"
        )

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + lookup[bucket]
            )
            return total / greatest(size(buckets), lit(1)) / _UNITS_PER_NAT

        return _let(_ngram_buckets(len(self.log_ratios)), mean_log_ratio)


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text metrics, a ``log_ratio`` score and a ``kept`` flag to every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once). ``base_failed`` flags
    documents with too few words or too much repetition, including empty or null texts. The rest are kept if their
    mean log-ratio is at least ``min_log_ratio``. Identical texts get identical results, and texts are never
    truncated. Existing columns with the same names are replaced. Empty input produces an empty result.
    """
    existing_names = [name.lower() for name in docs.columns]
    temp_columns = [
        make_unique_name(name, existing_names) for name in ("words", "windows")
    ]
    words, trigrams = (col(f"`{name}`") for name in temp_columns)
    metrics = struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        regexp_count(_text_or_empty(), lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
        _count_duplicate_lines().cast("bigint").alias("n_dup_lines"),
        _count_repeated_words(words, trigrams).cast("bigint").alias("n_repeat_words"),
        model.per_ngram().alias("log_ratio"),
    )

    def with_filter_flags(stats: Column) -> Column:
        n_words = stats["n_words"]
        failed = (n_words < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * n_words
        )
        return stats.withField("base_failed", failed).withField(
            "kept", ~failed & (stats["log_ratio"] >= min_log_ratio)
        )

    # Separate columns get code generation, whereas lambdas are interpreted. The sort also runs on primitive values.
    prepared = docs.withColumn(
        temp_columns[0], regexp_extract_all(_text_or_empty(), lit(WORD), 0)
    )
    prepared = prepared.withColumn(temp_columns[1], sort_array(_hash_trigrams(words)))
    return expand_struct(prepared, _let(metrics, with_filter_flags)).drop(*temp_columns)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _ngram_buckets(n_buckets: int) -> Column:
    def with_bigrams(unigrams: Column) -> Column:
        def hash_bigram(second: Column, index: Column) -> Column:
            return (unigrams[index] * _HASH_MULTIPLIER + second) % n_buckets

        return concat(
            unigrams, transform(F.slice(unigrams, 2, size(unigrams)), hash_bigram)
        )

    tokens = regexp_extract_all(_text_or_empty(), lit(_TOKEN), 0)
    return _let(
        transform(tokens, lambda token: pmod(xxhash64(token), lit(n_buckets))),
        with_bigrams,
    )


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(
        split(_text_or_empty(), "\n"), lambda line: line.rlike(WORD)
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _hash_trigrams(words: Column) -> Column:
    """Pack each word trigram into a bigint, with its hash in the upper 32 bits and its position in the lower 32."""

    def pack_trigrams(hashes: Column) -> Column:
        def pack_trigram(third: Column, index: Column) -> Column:
            mixed = (
                shiftright(hashes[index], 32)
                .bitwiseXOR(shiftright(hashes[index + 1], 16))
                .bitwiseXOR(third)
            )
            return shiftleft(mixed, 32) + index

        return transform(F.slice(hashes, 3, size(hashes)), pack_trigram)

    return _let(transform(words, lambda word: xxhash64(word)), pack_trigrams)


def _count_repeated_words(words: Column, sorted_trigrams: Column) -> Column:
    """Count words in repeated trigrams. Only hash matches are sorted by their text, to rule out collisions."""

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("window"),
            pos.alias("at"),
        )

    def word_positions(trigram: Column) -> Column:
        return array(trigram["at"], trigram["at"] + 1, trigram["at"] + 2)

    candidates = array_distinct(
        _adjacent_duplicates(
            sorted_trigrams, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    by_text = sort_array(transform(candidates, unpack_trigram))
    duplicates = _let(
        by_text,
        lambda ordered: _adjacent_duplicates(
            ordered, lambda a, b: a["window"] == b["window"]
        ),
    )
    return size(array_distinct(flatten(transform(duplicates, word_positions))))


def _adjacent_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies ``is_match``."""
    right_indices = when(size(items) > 1, sequence(lit(1), size(items) - 1)).otherwise(
        array()
    )
    matched_indices = F.filter(
        right_indices, lambda right, left: is_match(items[left], items[right])
    )
    return flatten(
        transform(matched_indices, lambda right: array(items[right - 1], items[right]))
    )
