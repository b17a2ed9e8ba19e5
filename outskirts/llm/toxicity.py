"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching after normalizing obfuscated spellings."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, struct, xxhash64

from outskirts.llm.rows import (
    broadcast,
    apply_text_udf,
    with_sampled_labels,
    expand_struct,
)
from outskirts.storage import materialize, scratch_scope

# Common insults in English, German, French and Spanish. Training on labelled examples adds terms and tunes weights.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dickhead",
        "dumbass",
        "fuck you",
        "idiot",
        "idiots",
        "imbecile",
    ),
    *(
        "kill yourself",
        "loser",
        "moron",
        "morons",
        "piece of shit",
        "scum",
        "scumbag",
        "shut up",
        "stupid",
    ),
    *("arschloch", "dummkopf", "hurensohn", "vollidiot"),
    *("abruti", "connard", "crétin", "imbécile", "salope"),
    *("cabrón", "estúpido", "gilipollas", "idiota", "imbécil"),
)
# Allowlist of harmless phrases that contain a word often used as an insult.
EXCEPTIONS = (
    *(
        "bastard sword",
        "circus clown",
        "clown fish",
        "idiot proof",
        "idiot savant",
        "keep it simple stupid",
    ),
    *(
        "loser bracket",
        "pond scum",
        "shut up shop",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)
# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаԁеһіјорѕсухкмтΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ",
    "ABESIJKMHOPCTYXadehijopscyxkmtABEZHIKMNOPTYXaeikvoptux",
)
# Leetspeak digits. 1 can mean i or l, so all three normalize to the same letter.
_LEET_DIGITS = dict(zip(b"0134578l", b"oieastbi"))
# Leetspeak symbols, replaced only when a letter or digit follows.
_LEET_SYMBOLS = {b"@": b"a", b"$": b"s", b"!": b"i"}

_LEET_SYMBOL_PATTERN = re.compile(rb"[@$!](?=[@$!]?[A-Za-z0-9])")
_ASCII_FOLD = bytes(
    _LEET_DIGITS.get(byte, byte) if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_NON_LATIN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_INVISIBLE = regex.compile(r"[\p{Cf}\u0300-\u036f]+")
_SEPARATOR = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]+")

# A term's rate is its matches per 100 words, smoothed by adding _EXTRA_WORDS to the word count and capped at _MAX_RATE.
_EXTRA_WORDS = 100
_MAX_RATE = 2.0
_INSULT_WEIGHT, _BIAS = 5.0, -4.0
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_MAX_TERM_CHARS = 40


def fold(text: bytes) -> str:
    """Lowercase the text, replace homoglyphs and leetspeak, and surround each word with single spaces."""
    if not text.isascii():
        decoded = text.decode(errors="replace")
        if _NON_LATIN.search(decoded):
            visible = _INVISIBLE.sub("", unicodedata.normalize("NFKC", decoded))
            decoded = _SEPARATOR.sub(" ", visible.translate(_HOMOGLYPHS))
        text = decoded.lower().encode()
    words = (
        _LEET_SYMBOL_PATTERN.sub(lambda match: _LEET_SYMBOLS[match[0]], text)
        .translate(_ASCII_FOLD)
        .split()
    )
    return b" ".join([b"", *words, b""]).decode()


@dataclass
class Lexicon:
    """Weighted terms, with an allowlist of phrases inside which matches are ignored.

    A term is a word, a phrase, or a prefix followed by ``*``. A text's score is the logistic function
    of ``bias`` plus the weighted sum of its term rates.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, _INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = _BIAS

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, term in [
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if (pattern := _term_pattern(entry)).strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton

    def rates(self, normalized_text: str) -> dict[str, float]:
        """Return the rate of each term in the normalized text, ignoring matches inside allowlisted phrases."""
        matches = (
            list(self._automaton.iter(normalized_text)) if len(self._automaton) else []
        )
        # Sort by start offset, longest first: a match is ignored if an earlier allowlisted phrase covers its end.
        matches.sort(key=lambda match: (match[0] - match[1][0], -match[0]))
        counts, allowlisted_end = Counter(), -1
        for end, (_, term) in matches:
            if term is None:
                allowlisted_end = max(allowlisted_end, end)
            elif end > allowlisted_end:
                counts[term] += 1
        n_words = normalized_text.count(" ") - 1
        return {
            term: min(100 * count / (n_words + _EXTRA_WORDS), _MAX_RATE)
            for term, count in counts.items()
        }

    def judge(self, text: bytes) -> tuple[float, list[str]]:
        """Return the text's toxicity score and matched terms."""
        rates = self.rates(fold(text))
        log_odds = self.bias + sum(
            self.weights[term] * rate for term, rate in rates.items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2, sorted(rates)


def _term_pattern(term: str) -> str:
    return fold(term.encode())[: -1 if term.endswith("*") else None]


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_terms`` and ``is_toxic`` (score >= ``threshold``) columns.

    Scoring uses the full text and no other column. Text without matches, including empty or null text, is scored
    from the lexicon's bias alone. Duplicate rows are kept, existing columns with the same names are overwritten,
    and empty input produces empty output.
    """
    broadcast_lexicon = broadcast(docs, lexicon)

    def score_text(text: bytes) -> tuple:
        score, terms = broadcast_lexicon.value.judge(text)
        return score, terms, score >= threshold

    return expand_struct(
        docs,
        apply_text_udf(
            score_text, "toxicity double, toxic_terms array<string>, is_toxic boolean"
        ),
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Filter out rows that ``score_toxicity`` flags as toxic, preserving the input columns."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), "text"), lexicon, threshold
    )
    return scored.filter("NOT is_toxic").select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon | None = None,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend the ``base`` lexicon by training on documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Up to ``max_examples`` labelled documents are sampled and deduplicated. Their words and stems are counted per class,
    and up to ``max_terms`` associated with the toxic class become candidates. Individually significant candidates are
    added to the lexicon, and sparse logistic regression selects among the rest. The lexicon is returned unchanged
    unless both classes have examples.
    """
    base = base or Lexicon()
    with scratch_scope():
        sample = (
            with_sampled_labels(docs, labels, "toxic", max_examples)
            .filter("label IS NOT NULL")
            .distinct()
        )
        examples = materialize(
            sample.select("label", apply_text_udf(fold, "string").alias("text"))
        )
        n_toxic, n_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not n_toxic or not n_clean:
            return base
        known_patterns = set(map(_term_pattern, base.weights))
        candidates = _select_candidate_terms(
            examples, n_toxic / (n_toxic + n_clean), max_terms
        )
        priors = dict(base.weights) | {
            term: 0.0
            for term in candidates
            if _term_pattern(term) not in known_patterns
        }
        matrix, is_toxic = _rate_matrix(
            examples, Lexicon(priors, base.exceptions), max_examples
        )

    significant_terms = _drop_covered_terms(
        compress(priors, _is_significant(*matrix, is_toxic, len(priors)))
    )
    prior_weights = np.array(
        [
            weight or _INSULT_WEIGHT * (term in significant_terms)
            for term, weight in priors.items()
        ]
    )
    weights, bias = _fit_sparse_logistic_regression(
        *matrix, is_toxic, prior_weights, base.bias
    )
    return Lexicon(
        {term: weight for term, weight in zip(priors, weights.tolist()) if weight},
        base.exceptions,
        bias,
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> list[str]:
    """Return words and stems with over five times the baseline odds of toxicity, by descending density in toxic text.

    When terms match exactly the same words, only the most specific is kept, as the others only risk false positives.
    """
    words = examples.selectExpr("label", "split(trim(text), ' ') AS words").selectExpr(
        "label",
        f"1000000L div (size(words) + {_EXTRA_WORDS}) AS density",
        "explode_outer(words) AS word",
    )
    sums = [F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")]
    word_densities = words.selectExpr(
        "word", "label * density AS in_toxic", "(1 - label) * density AS in_clean"
    )
    stems = ", ".join(
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    terms = (
        word_densities.groupBy("word")
        .agg(*sums)
        .withColumn("term", expr(f"explode(array(word, {stems}))"))
        .filter(f"length(term) BETWEEN 1 AND {_MAX_TERM_CHARS}")
        .groupBy("term")
        .agg(*sums, bit_xor(xxhash64("word")).alias("words"))
        .filter(
            col("in_toxic") * (1 - toxic_fraction)
            > 5 * col("in_clean") * toxic_fraction
        )
        .groupBy("words", "in_toxic")
        .agg(
            expr("max_by(term, struct(NOT endswith(term, '*'), length(term))) AS term")
        )
    )
    return [
        row.term
        for row in terms.orderBy(desc("in_toxic"), "term").limit(max_terms).collect()
    ]


def _rate_matrix(
    examples: DataFrame, lexicon: Lexicon, max_examples: int
) -> tuple[tuple, np.ndarray]:
    """Return the term rates as a sparse matrix in COO format (example, term, rate), along with the labels."""
    broadcast_lexicon = broadcast(examples, lexicon)
    term_ids = {term: term_id for term_id, term in enumerate(lexicon.weights)}

    def compute_rates(normalized: bytes) -> list[tuple[int, float]]:
        return [
            (term_ids[term], rate)
            for term, rate in broadcast_lexicon.value.rates(normalized.decode()).items()
        ]

    rates_col = apply_text_udf(compute_rates, "array<struct<term int, rate double>>")
    rates_df = examples.select(
        xxhash64("text").alias("draw"), "label", rates_col.alias("rates")
    )
    # Reapply the limit: many distinct texts sharing one id could otherwise exceed max_examples.
    table = materialize(rates_df).orderBy("draw", "label").limit(max_examples).toArrow()
    rate_lists = table["rates"].combine_chunks()
    terms, rates = (column.to_numpy() for column in rate_lists.flatten().flatten())
    return (pc.list_parent_indices(rate_lists).to_numpy(), terms, rates), table[
        "label"
    ].to_numpy()


def _is_significant(
    rows: np.ndarray,
    terms: np.ndarray,
    rates: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Return a mask of terms that pass a likelihood-ratio test and get at least 95% of their rate from toxic text."""
    n_toxic = np.bincount(terms, labels[rows], n_terms)
    n_total = np.bincount(terms, minlength=n_terms)
    base_prob = labels.mean()
    term_prob = (n_toxic + 0.25) / (n_total + 0.5)
    log_ratio = n_toxic * np.log(term_prob / base_prob) + (n_total - n_toxic) * np.log(
        (1 - term_prob) / (1 - base_prob)
    )
    is_pure = np.bincount(terms, rates * labels[rows], n_terms) >= 0.95 * np.bincount(
        terms, rates, n_terms
    )
    return is_pure & (term_prob > base_prob) & (log_ratio > math.log(1e5))


def _drop_covered_terms(terms: Iterable[str]) -> set[str]:
    """Drop terms covered by another stem in the set, so that a word does not get multiple initial weights."""
    terms = set(terms)
    return {
        term
        for term in terms
        if not ({term[:length] + "*" for length in _STEM_LENGTHS} - {term}) & terms
    }


def _fit_sparse_logistic_regression(
    rows: np.ndarray,
    terms: np.ndarray,
    rates: np.ndarray,
    labels: np.ndarray,
    priors: np.ndarray,
    prior_bias: float,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression by coordinate descent, with non-negative weights regularized towards their priors.

    New terms must occur in at least two toxic examples and incur an L1 penalty, so a cluster of near-duplicates
    does not add all of its words to the lexicon.
    """
    # A term's gain from noise grows with the square root of the example count, so the penalty must scale to match.
    l1_penalty = max(0.5, math.sqrt(labels.sum()) / 10)
    l2_penalty = 0.02
    n_epochs = 40
    max_step = 1.0
    order = np.argsort(terms, kind="stable")
    splits = np.searchsorted(terms[order], np.arange(1, len(priors)))
    columns = [
        (term, term_rows, term_rates)
        for term, (term_rows, term_rates) in enumerate(
            zip(np.split(rows[order], splits), np.split(rates[order], splits))
        )
        if len(term_rows) and (priors[term] or labels[term_rows].sum() >= 2)
    ]
    weights, bias = priors.copy(), prior_bias
    weighted_sums = np.bincount(rows, rates * weights[terms], len(labels)).astype(float)

    def compute_newton_step(
        term_rows: np.ndarray | slice, term_rates: np.ndarray, penalty_gradient: float
    ) -> float:
        probs = (1 + np.tanh((bias + weighted_sums[term_rows]) / 2)) / 2
        gradient = (probs - labels[term_rows]) @ term_rates + penalty_gradient
        return max(
            -max_step,
            min(
                max_step,
                -gradient / ((probs * (1 - probs)) @ term_rates**2 + l2_penalty),
            ),
        )

    for epoch in range(n_epochs):
        for term, term_rows, term_rates in columns:
            # Zero-weight terms rarely become active again, so only update them every fourth epoch.
            if weights[term] or epoch % 4 == 0:
                penalty_gradient = l2_penalty * (weights[term] - priors[term]) + (
                    0 if priors[term] else l1_penalty
                )
                step = max(
                    compute_newton_step(term_rows, term_rates, penalty_gradient),
                    -weights[term],
                )
                weights[term] += step
                weighted_sums[term_rows] += step * term_rates
        bias += compute_newton_step(
            slice(None), np.ones(len(labels)), l2_penalty * (bias - prior_bias)
        )
    return weights, float(bias)
