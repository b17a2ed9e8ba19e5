"""Detect definite and candidate PII spans, and extract the features used to classify the candidates.

Every pattern runs in time linear in the text length: ``(*SKIP)`` prevents a failed run from being retried at
each of its characters, and the other patterns are anchored at a boundary or have a bounded length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def span_sort_key(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


_DIGITS = regex.compile(r"[0-9]+")


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet := group.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for group in _DIGITS.findall(value)
    )


# Patterns that indicate PII regardless of context, each paired with a validator that a match must pass.
_STRICT_MATCHERS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        lambda value: 12 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[\[({] ?at ?[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)"
_SPELLED_OUT = r" (?:dot |at [\w-]{1,63}+\.[\w-])"
_KEY_ARMOUR = r"[A-Z ]{0,24}PRIVATE KEY-----"
# Loose patterns that generate candidates, each with a cheap prefilter for something that every match contains.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(prefilter), regex.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "email",
            rf"(?i)@|at ?[\])}}]|dot ?[\])}}]|{_SPELLED_OUT}",
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}",
        ),
        ("ip", ":", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
        (
            "iban",
            "[0-9]",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "secret",
            "[0-9]",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+",
        ),
        ("secret", "[:=]", r"""[:=](?<=\w["']? ?[:=]) ?["']?\K[^\s"',;:=/]{6,}+"""),
        ("secret", "eyJ", r"(?<![\w-])eyJ[\w-]{8,}+(?:\.[\w-]{8,}+){2}"),
        (
            "secret",
            "-----BEGIN",
            rf"-----BEGIN {_KEY_ARMOUR}[A-Za-z0-9+/=\s\\]++-----END {_KEY_ARMOUR}",
        ),
    )
]
_NUMBER = regex.compile(r"\+?\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
# Minimum and maximum digit count for each numeric PII kind.
_DIGIT_COUNT_RANGES = {"phone": (7, 15), "card": (12, 19), "national_id": (9, 9)}
_MAX_GROUPS = 6
_TRIGGER = regex.compile(r"[0-9@:=\[({]")
_SPELLED_OUT_TRIGGER = regex.compile(f"(?i){_SPELLED_OUT}")
# Prefixes of well-known access keys, JWTs and private keys.
_SECRET_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_", "xox", "eyJ", "-----BEGIN")

# Context words for each kind in English, German, French and Spanish, followed by words that suggest a false positive.
CUES = {
    "email": ("email", "mail", "contact", "write", "reach", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "item",
        "ticket",
        "version",
        "build",
        "commit",
    ),
    *(
        "checksum",
        "sha256",
        "md5",
        "uuid",
        "date",
        "timestamp",
        "total",
        "price",
        "population",
    ),
)
_CUE_SETS = {kind: frozenset(cues) for kind, cues in CUES.items()}
_CONTEXT_CHARS = 48
_CONTEXT_WORD = regex.compile(r"[^\W_]+")
_YEAR = r"(?:19|20)\d\d"
_DATE = regex.compile(
    rf"{_YEAR}[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-]{_YEAR}\b|{_YEAR}-{_YEAR}$"
)


def may_contain_pii(text: str) -> bool:
    """Run a cheap prefilter for PII. Most prose returns False and needs no further scanning."""
    return bool(
        _TRIGGER.search(text)
        or "eyJ" in text
        or "-----BEGIN" in text
        or _SPELLED_OUT_TRIGGER.search(text)
    )


def find_strict_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_MATCHERS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Each run of consecutive digit groups is tried as every numeric kind."""
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if prefilter.search(text):
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for number in _NUMBER.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *number.span())]
        for first_group, (start, _) in enumerate(groups):
            start = start - (start > 0 and text[start - 1] in "+(")
            n_digits = 0
            for group_start, end in groups[first_group : first_group + _MAX_GROUPS]:
                n_digits += end - group_start
                for kind, (min_digits, max_digits) in _DIGIT_COUNT_RANGES.items():
                    if min_digits <= n_digits <= max_digits:
                        yield Span(
                            kind,
                            start + (text[start] == "(" and ")" not in text[start:end]),
                            end,
                        )


def features(text: str, span: Span) -> list[float]:
    """Build a span's feature vector from its kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 3]
    words_before = _CONTEXT_WORD.findall(before.lower())[::-1]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, value),
        _cue_proximity(words_before, _CUE_SETS[span.kind]),
        _cue_proximity(words_before, NON_PII_CUES),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.rstrip(" ()./-")[-1:].isdigit(),
        after.lstrip(" ()./-")[:1].isdigit(),
        before.rstrip(" \"'").endswith((":", "=")),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    char_counts = Counter(value)
    return [
        min(len(value), 64),
        min(sum(group_sizes), 24),
        min(len(group_sizes), 12),
        *(
            min(length, 20)
            for length in (
                group_sizes[0],
                group_sizes[-1],
                min(group_sizes),
                max(group_sizes),
            )
        ),
        any(map(str.isupper, char_counts)),
        any(map(str.islower, char_counts)),
        *(min(char_counts[separator], 8) for separator in " -./(+:@"),
        "[" in char_counts or "{" in char_counts or " dot " in value.lower(),
        round(
            -sum(
                count / len(value) * math.log2(count / len(value))
                for count in char_counts.values()
            ),
            1,
        ),
        value.startswith("0"),
        bool(_DATE.match(value)),
        value.startswith(_SECRET_PREFIXES),
        (
            iban_remainder(value) == 1
            if kind == "iban"
            else kind == "card" and passes_luhn(_extract_digits(value))
        ),
    ]


def _cue_proximity(words: list[str], cues: frozenset[str] | tuple[str, ...]) -> int:
    """Score the nearest cue from 4 (first word) to 1 (fourth word), or return 0 if none of the four is a cue."""
    return next((4 - index for index, word in enumerate(words[:4]) if word in cues), 0)
