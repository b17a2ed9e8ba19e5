"""Detect and redact PII: high-recall patterns generate candidate spans, and boosted trees classify them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, size, struct, when, xxhash64

from outskirts.errors import InputError
from outskirts.llm.boosting import BoostedTrees
from outskirts.llm.pii_examples import generate_annotated_sentences
from outskirts.llm.pii_spans import (
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
    span_sort_key,
    may_contain_pii,
)
from outskirts.llm.rows import broadcast, apply_text_udf, expand_struct

_SPANS_TYPE = "array<struct<kind string, start int, end int, probability double, is_certain boolean>>"
_CANDIDATES_PER_BATCH = 4096


@dataclass(frozen=True)
class SpanClassifier:
    """Calibrated boosted trees with a probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_examples: int = 10_000, miss_cost: float = 2.0
    ) -> SpanClassifier:
        """Train on at most ``max_examples`` rows of ``text`` annotated with ``spans`` of kind, start and end."""
        sampled = (
            annotated.select("text", "spans")
            .dropna()
            .orderBy(xxhash64("text", "spans"))
            .limit(max_examples)
        )
        examples = [
            (text, [Span(s.kind, s.start, s.end) for s in spans])
            for text, spans in sampled.collect()
        ]
        return cls.from_examples(examples, miss_cost)

    @classmethod
    def from_examples(
        cls, examples: Sequence[tuple[str, list[Span]]], miss_cost: float = 2.0
    ) -> SpanClassifier:
        """Fit the trees on three quarters of the examples, and calibrate them on the rest.

        Each kind gets the threshold with the lowest held-out cost, where a false negative costs ``miss_cost`` times
        as much as a false positive. Ties go to the threshold closest to the optimum under perfect calibration.
        """
        n_held_out = len(examples) // 4
        _, *training = _labelled_candidates(examples[n_held_out:])
        kinds, held_out, labels = _labelled_candidates(examples[:n_held_out])
        trees = BoostedTrees.fit(*training).calibrated(held_out, labels)

        thresholds = np.array(
            sorted(
                np.arange(2, 19) / 20,
                key=lambda threshold: abs(threshold - 1 / (1 + miss_cost)),
            )
        )
        is_redacted = trees.probabilities(held_out) >= thresholds[:, None]
        costs = np.where(labels, miss_cost * ~is_redacted, is_redacted)
        return cls(
            trees,
            {
                kind: float(thresholds[costs[:, kinds == kind].sum(1).argmin()])
                for kind in KINDS
            },
        )

    def spans(self, text: str) -> list[tuple[Span, float, bool]]:
        """Return ``(span, probability, is_certain)`` for each detection, sorted by start and then by kind.

        Candidates that meet their threshold are selected greedily by descending probability, skipping any that
        overlap a selected span. Fully enclosing a strict match does not count as overlapping it.
        """
        if not may_contain_pii(text):
            return []
        detections = [(span, 1.0, True) for span in find_strict_spans(text)]
        strict_mask = bytearray(len(text) + 1)
        selected_mask = bytearray(len(text))
        for span, *_ in detections:
            strict_mask[span.start : span.end] = b"\1" * (span.end - span.start)

        positives = []
        candidates = (
            span
            for span in find_candidate_spans(text)
            if strict_mask.find(0, span.start, span.end) >= 0
        )
        for spans in batched(candidates, _CANDIDATES_PER_BATCH):
            probs = self.trees.probabilities(
                np.array([features(text, span) for span in spans], float)
            ).tolist()
            positives += [
                (span, prob)
                for span, prob in zip(spans, probs)
                if prob >= self.thresholds[span.kind]
            ]
        for span, prob in sorted(
            positives, key=lambda pair: (-pair[1], pair[0].start - pair[0].end)
        ):
            splits_strict_span = any(
                strict_mask[pos - 1] and strict_mask[pos]
                for pos in (span.start, span.end)
            )
            if (
                not splits_strict_span
                and selected_mask.find(1, span.start, span.end) < 0
            ):
                selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                detections.append((span, prob, False))
        return sorted(detections, key=lambda detection: span_sort_key(detection[0]))


def _labelled_candidates(
    examples: Iterable[tuple[str, list[Span]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kinds, features and labels of all candidates. Only exact matches of an annotation are positive."""
    candidates = (
        (text, span, span in true_spans)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    )
    rows = [
        (span.kind, features(text, span), label) for text, span, label in candidates
    ]
    if not rows:
        raise InputError(
            "too few annotated examples hold anything that looks like personal data"
        )
    kinds, feature_vectors, labels = zip(*rows)
    return np.array(kinds), np.array(feature_vectors, float), np.array(labels)


@cache
def default_classifier(n_sentences: int = 5000) -> SpanClassifier:
    """Return a classifier trained deterministically on ``n_sentences`` synthetic sentences."""
    return SpanClassifier.from_examples(list(generate_annotated_sentences(n_sentences)))


def detect_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Scan each row's full text, and add the detected PII ``spans`` and the ``redacted`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``, and ``is_certain``,
    which marks strict format matches: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. Strict matches are always kept and may overlap; the classifier adds further spans.
    Empty or null texts have no spans and are returned unchanged. Duplicate rows are preserved, existing ``spans``
    and ``redacted`` columns are replaced, and empty input produces empty output.
    """
    classifier_bc = broadcast(docs, classifier or default_classifier())

    def detect_and_redact(text_bytes: bytes) -> tuple:
        text = text_bytes.decode(errors="replace")
        detections = classifier_bc.value.spans(text)
        # Return null for unchanged texts to avoid serialising them back to the JVM.
        redacted = (
            _redact_spans(text, [span for span, *_ in detections])
            if detections
            else None
        )
        return [
            (*span, prob, is_certain) for span, prob, is_certain in detections
        ], redacted

    with_spans = expand_struct(
        docs, apply_text_udf(detect_and_redact, f"spans {_SPANS_TYPE}, redacted string")
    )
    return with_spans.withColumn("redacted", coalesce("redacted", "text"))


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    with_spans = detect_pii(docs.select(struct("*").alias("row"), "text"), classifier)
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_length = length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(size("spans") > 0, redacted_length).otherwise(col("row.n_chars")),
        )
    return with_spans.select(row.alias("row")).select("row.*")


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
