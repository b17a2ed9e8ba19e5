"""Language identification for web pages, by Bayesian fusion of text, markup and URL signals.

    posterior ∝ P(text | language) · P(declared language | language) · P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards
its country's language and the crawl-wide distribution. Each level excludes the pages counted in the level below,
which avoids double-counting the evidence from a page or a large site.
"""

from __future__ import annotations

import html
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from outskirts.errors import InputError
from outskirts.functions.columns import double_array, name_at
from outskirts.llm.rows import (
    LOOKUP_ROW_BYTES,
    broadcast,
    sum_vectors,
    to_utf8_bytes,
    values,
)
from outskirts.operators.partitioning import join_lookup
from outskirts.settings import MAX_MODEL_BYTES
from outskirts.storage import materialize

UNDETERMINED = "und"
# Country-code TLDs where each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "hk", "tw"),
}
# Assumed accuracy of a country-code TLD or language declaration before observing the crawl.
_HINT_WEIGHT = 0.8
# Smoothing strength: each prior's pseudo-count, in pages, against the counts of the level below.
_PRIOR_PAGES = 10
# Keeps priors above zero so that strong text evidence can always override them.
_MIN_PRIOR = 1e-4

_BUCKET_BITS = 16
_NGRAM_BYTES = 4
_BYTES_PER_BATCH = 2**20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ")
    for byte in bytes(range(256)).lower()
)
# Matches HTML comments and elements that contain code or site boilerplate rather than page content.
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(-->|$)|" + "|".join(
    [rf"<{tag}\b.*?(</{tag}\s*>|$)" for tag in ("script", "style")]
    + [rf"<{tag}\b.*?</{tag}\s*>" for tag in ("aside", "footer", "nav")]
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Normalize the text to letters and spaces, and yield its byte 4-gram hash buckets in bounded batches."""
    normalized = b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
    ngrams = np.ndarray(
        max(0, len(normalized) - _NGRAM_BYTES + 1), "<u4", normalized, strides=1
    )
    for start in range(0, len(ngrams), _BYTES_PER_BATCH):
        yield ngrams[start : start + _BYTES_PER_BATCH] * np.uint32(
            2654435761
        ) >> np.uint32(32 - _BUCKET_BITS)


@dataclass(frozen=True)
class TextModel:
    """Per-language multinomial model over hashed byte n-grams, stored as ``log_shares[language, bucket]``."""

    languages: Sequence[str]
    log_shares: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> TextModel:
        """Fit the model by counting ``text`` n-grams per ``lang``, a language tag such as ``de`` or ``pt-BR``.

        Only the primary language subtag is used, and rows without one are dropped. If no rows remain, the model's
        only language is "und".
        """
        language = regexp_extract(lower("lang"), r"^([a-z]{2,3})(?![a-z])", 1).alias(
            "language"
        )
        tagged = docs.select(language, to_utf8_bytes().alias("text")).filter(
            "language != ''"
        )
        languages = sorted(
            row.language for row in tagged.select("language").distinct().collect()
        ) or [UNDETERMINED]
        shape = (len(languages), 2**_BUCKET_BITS)
        lang_to_idx = {lang: idx for idx, lang in enumerate(languages)}
        if 8 * shape[0] * shape[1] > MAX_MODEL_BYTES:
            raise InputError(
                f"a model of {len(languages)} languages is too large for a task; are these language tags?"
            )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            counts = np.zeros(shape)
            for batch in batches:
                for lang, text in zip(values(batch["language"]), values(batch["text"])):
                    for buckets in _hash_ngrams(text):
                        np.add.at(counts[lang_to_idx[lang]], buckets, 1.0)
            yield counts.ravel()

        counts = sum_vectors(tagged, shape[0] * shape[1], count_ngrams).reshape(shape)
        # Smooth so that unseen n-grams get the same probability in every language, regardless of training set size.
        probs = (
            0.99 * counts / np.maximum(counts.sum(1, keepdims=True), 1)
            + 0.01 / shape[1]
        )
        return cls(languages, np.log(probs).astype(np.float32))

    def likelihoods(self, text: bytes) -> list[float] | None:
        """Return per-language likelihoods normalized to sum to 1, or None if the text has too few letters.

        Each byte appears in four overlapping n-grams, so the log-likelihoods are divided by four.
        """
        batch_sums = [
            self.log_shares.take(buckets, axis=1).sum(1, float)
            for buckets in _hash_ngrams(text)
        ]
        if not batch_sums:
            return None
        log_likelihoods = np.sum(batch_sums, axis=0) / _NGRAM_BYTES
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
        return (likelihoods / likelihoods.sum()).tolist()


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict the ``language`` and its ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    Also returns ``host``, ``declared_language`` and ``text_language`` (the text-only prediction). Missing signals
    are null and excluded from the prediction; a page missing all three is "und" with confidence 0. Ties are broken
    alphabetically. Pages are neither deduplicated nor truncated, null IDs are preserved, extra columns are ignored,
    and empty input produces empty output.
    """
    languages = model.languages
    n = len(model.languages)
    signals = materialize(
        pages.select(
            "page_id",
            nullif(regexp_extract(lower("url"), _HOST, 1), lit("")).alias("host"),
            _declared_language().alias("declared"),
            _text_likelihoods(pages, model).alias("by_text"),
        )
    )
    votes = signals.selectExpr(
        "*", f"coalesce(by_text, {double_array([0] * n)}) AS votes", "1L AS n_rows"
    )
    declarations = _aggregate_votes(votes, "declared", n)
    smoothed_totals = np.array(declarations.agg(_sum_votes(n)).first()[0]) + 1
    host_priors = _host_priors(
        _aggregate_votes(votes, "host", n),
        languages,
        smoothed_totals / smoothed_totals.sum(),
    )
    markup_likelihoods = _declaration_likelihoods(
        declarations, languages, smoothed_totals - 1
    )

    joined = _join_votes(
        _join_votes(votes, host_priors, "host", n), markup_likelihoods, "declared", n
    )
    prior_sql = _posterior_mean(_subtract_votes("host_votes", "votes"), "domain_prior")
    joint_sql = f"transform({prior_sql}, (prior, k) -> (prior + {_MIN_PRIOR}D) * by_markup[k] * coalesce(by_text[k], 1))"
    has_no_signal = expr("by_text IS NULL AND host IS NULL AND declared IS NULL")
    return joined.withColumn("joint", expr(joint_sql)).select(
        "page_id",
        when(has_no_signal, UNDETERMINED)
        .otherwise(_most_likely_language("joint", languages))
        .alias("language"),
        when(has_no_signal, 0.0)
        .otherwise(expr(f"array_max(joint) / {_array_sum('joint')}"))
        .alias("confidence"),
        _most_likely_language("by_text", languages).alias("text_language"),
        col("declared").alias("declared_language"),
        "host",
    )


def _declared_language() -> Column:
    matches = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return lower(coalesce(*matches))


def _text_likelihoods(pages: DataFrame, model: TextModel) -> Column:
    broadcast_model = broadcast(pages, model)

    @arrow_udf("array<double>")
    def score_html(markup: pa.Array) -> pa.Array:
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(markup, _NON_CONTENT_PATTERN, " "),
            r"<[^<>]*>",
            " ",
        )
        likelihoods = [
            broadcast_model.value.likelihoods(html.unescape(text or "").encode())
            for text in values(texts)
        ]
        return pa.array(likelihoods, pa.list_(pa.float64()))

    return score_html(make_valid_utf8("html"))


def _host_priors(
    hosts: DataFrame, languages: Sequence[str], crawl_prior: np.ndarray
) -> DataFrame:
    """Return each host's votes and a leave-one-out prior estimated from the rest of its domain and TLD."""
    n = len(languages)
    domain = coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host")
    hosts = hosts.withColumn("domain", domain)
    domains = _aggregate_votes(hosts, "domain", n).withColumn(
        "suffix", substring_index("domain", ".", -1)
    )
    matches_suffix = F.array(
        *(
            col("suffix").isin(list(COUNTRY_SUFFIXES.get(lang, ())))
            for lang in languages
        )
    )
    suffixes = _aggregate_votes(domains, "suffix", n).withColumn(
        "is_named", matches_suffix
    )
    suffixes = suffixes.selectExpr(
        "suffix",
        "n_rows",
        "votes AS suffix_votes",
        f"{_apply_hint(double_array(crawl_prior))} AS country_prior",
    )
    suffix_prior_sql = _posterior_mean(
        _subtract_votes("suffix_votes", "votes"), "country_prior"
    )
    domains = _join_votes(domains, suffixes, "suffix", n).selectExpr(
        "domain",
        "n_rows",
        "votes AS domain_votes",
        f"{suffix_prior_sql} AS suffix_prior",
    )
    domain_prior_sql = _posterior_mean(
        _subtract_votes("domain_votes", "votes"), "suffix_prior"
    )
    # Pages with a null host are unrelated, so their votes are not pooled.
    host_votes_sql = f"if(host IS NULL, {double_array([0] * n)}, votes)"
    return materialize(
        _join_votes(hosts, materialize(domains), "domain", n).selectExpr(
            "host",
            "n_rows",
            f"{host_votes_sql} AS host_votes",
            f"{domain_prior_sql} AS domain_prior",
        )
    )


def _declaration_likelihoods(
    declarations: DataFrame, languages: Sequence[str], totals: np.ndarray
) -> DataFrame:
    """Estimate P(declared language | language) from the crawl, which downweights template defaults."""
    matches_declared = F.array(*(col("declared") == lang for lang in languages))
    prior_sql = _apply_hint(double_array([1 / len(languages)] * len(languages)))
    likelihood_sql = f"(votes[k] + {_PRIOR_PAGES} * expected) / ({double_array(totals)}[k] + {_PRIOR_PAGES}) + {_MIN_PRIOR}D"
    by_markup_sql = f"transform({prior_sql}, (expected, k) -> if(declared IS NULL, 1, {likelihood_sql})) AS by_markup"
    return declarations.withColumn("is_named", matches_declared).selectExpr(
        "declared", "n_rows", by_markup_sql
    )


def _aggregate_votes(df: DataFrame, key: str, n_languages: int) -> DataFrame:
    return materialize(
        df.groupBy(key).agg(_sum_votes(n_languages), F.sum("n_rows").alias("n_rows"))
    )


def _sum_votes(n_languages: int) -> Column:
    return expr(
        f"array({', '.join(f'coalesce(sum(votes[{k}]), 0)' for k in range(n_languages))}) AS votes"
    )


def _join_votes(
    df: DataFrame, lookup: DataFrame, key: str, n_languages: int
) -> DataFrame:
    row_bytes_sql = (
        f"coalesce(octet_length({key}), 0) + {LOOKUP_ROW_BYTES + 16 * n_languages}"
    )
    return join_lookup(
        df,
        lookup.drop("n_rows"),
        key,
        lookup.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0,
        lookup,
    )


def _apply_hint(prior: str) -> str:
    """Build SQL that shifts the prior towards the language flagged in ``is_named``, if any."""
    weighted_sql = f"zip_with({prior}, is_named, (p, named) -> {1 - _HINT_WEIGHT}D * p + if(named, {_HINT_WEIGHT}D, 0))"
    return f"if(array_contains(is_named, true), {weighted_sql}, {prior})"


def _posterior_mean(votes: str, prior: str) -> str:
    """Build SQL for the mean of the Dirichlet posterior."""
    mean_sql = f"zip_with({votes}, {prior}, (v, p) -> (v + {_PRIOR_PAGES} * p) / (n_votes + {_PRIOR_PAGES}))"
    return f"transform(array({_array_sum(votes)}), n_votes -> {mean_sql})[0]"


def _subtract_votes(votes: str, excluded_votes: str) -> str:
    return f"zip_with({votes}, {excluded_votes}, (a, b) -> greatest(a - b, 0))"


def _array_sum(array: str) -> str:
    return f"aggregate({array}, 0D, (so_far, amount) -> so_far + amount)"


def _most_likely_language(scores: str, languages: Sequence[str]) -> Column:
    return name_at(
        languages, expr(f"int(array_position({scores}, array_max({scores}))) - 1")
    )
