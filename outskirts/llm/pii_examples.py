"""Generate synthetic training sentences for the span classifier when no annotated corpus is available.

All values are randomly generated, not taken from real people. Each sentence contains PII or a hard negative.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from outskirts.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    Span,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: # is a digit, % a digit from 2 to 9, ~ a hex digit, ^ an uppercase letter or digit,
# * any letter or digit, and & a filler word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Templates identifiable as PII by format alone.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "& [at] & [dot] com",
        "&(at)&.org",
        "&.& at & dot net",
        "&## {at} &.de",
        "& @ &.com",
        "&é@&.fr",
    ),
    "ip": (
        "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2a0#:~~~~:~~::~~~",
    ),
    "card": (
        "%###############",
        "################",
        "%### #### #### ####",
        "%###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (###) %##-####",
            "+%# ## #### ####",
        ),
        *("0# ## ## ## ##", "0## #### ####", "0### #######", "1-8##-%##-####"),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00" + "#" * 18,
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "FR00" + "#" * 23,
    ),
    "secret": (
        *(
            "AKIA#" + "^" * 15,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-##########-" + "*" * 24,
        ),
        f"eyJ{'*' * 33}.eyJ{'*' * 60}.{'*' * 43}",
        f"-----BEGIN PRIVATE KEY-----\n{'*' * 64}\n{'*' * 22}==\n-----END PRIVATE KEY-----",
    ),
}
_HASH_TEMPLATES = (
    "~" * 32,
    "~" * 40,
    "~" * 64,
    "^" * 40,
    "#" + "*" * 23,
    "#" + "*" * 43,
)
# Templates that count as PII only when preceded by a cue word.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "email": ("& at &.com", "&.& at &.org"),
    "card": ("%###############", "%### #### #### ####"),
    "phone": ("%#########", "%##-####", "%## ### ###", "0##########"),
    "national_id": ("#########", "### ## ####"),
    "secret": (*_HASH_TEMPLATES, "&##!", "*" * 8, "*" * 12, "*" * 16),
}
_NON_PII_TEMPLATES = (
    *_HASH_TEMPLATES,
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-1#-2# 1#:3#:0#",
        "19##-20##",
        "1#:2#:4#",
        "%.##.####",
        "%.#.##",
    ),
    *(
        "#######",
        "#########",
        "%#########",
        "1############",
        "%###############",
        "978-#-###-#####-#",
        "% ### ###",
    ),
    *(
        "%.###.###",
        "%##.###.###",
        "%.#######",
        "%#.###### %#.######",
        "## ## ### # ####",
        "19## 19## 20## 20##",
    ),
    *(
        "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        "&-&-&-20##-&-&",
        "&_&_v#_&_&",
        "&/&/20##/&/&",
        "& at &.com",
        "&&",
        "&",
    ),
)
_FILLER_WORDS = (
    *(
        "the",
        "and",
        "of",
        "to",
        "in",
        "is",
        "for",
        "with",
        "we",
        "you",
        "please",
        "see",
        "report",
        "today",
        "new",
    ),
    *(
        "und",
        "der",
        "nicht",
        "les",
        "pour",
        "que",
        "los",
        "river",
        "garden",
        "window",
        "people",
        "morning",
        "note",
    ),
)


def generate_annotated_sentences(
    n_sentences: int, seed: int = 42
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences with their PII spans."""
    rng = Random(seed)
    for _ in range(n_sentences):
        text, spans = _random_filler(rng), []
        for mention_index in range(rng.choice((1, 1, 1, 2))):
            kind, cue, value = _random_mention(rng)
            text += " " * mention_index + cue
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + '"' * cue.endswith('"')
        yield text + rng.choice((" ", " ", " ", ", ", "\n", "; ")) + _random_filler(
            rng
        ), spans


def _random_filler(rng: Random) -> str:
    return "".join(
        word + " " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(8))
    )


def _random_mention(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)``, where the cue precedes the value and kind is None for non-PII."""
    separator = rng.choice(
        (" ", ": ", " is ", " number ", " me at ", " = ", ' = "', "=", ': "')
    )
    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _with_check_digits(
            kind, _filled(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
        )
        return kind, rng.choice(("", "", rng.choice(CUES[kind]) + separator)), value
    if draw < 0.55:
        kind = rng.choice(list(_CONTEXT_DEPENDENT_TEMPLATES))
        return (
            kind,
            rng.choice(CUES[kind]) + separator,
            _filled(rng.choice(_CONTEXT_DEPENDENT_TEMPLATES[kind]), rng),
        )
    cue = rng.choice(
        (
            "",
            rng.choice(NON_PII_CUES) + separator,
            rng.choice(_FILLER_WORDS) + separator,
        )
    )
    return None, cue, _filled(rng.choice(_NON_PII_TEMPLATES), rng)


def _filled(template: str, rng: Random) -> str:
    return "".join(
        rng.choice(_FILLER_WORDS if char == "&" else _ALPHABETS.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits[:-1] + check_digit)
        )
    return value
