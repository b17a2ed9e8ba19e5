"""Legacy code page detection: score candidate decodings by their surprisal in bits."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Latin-script languages by code page, most common first, each with its non-ASCII letters.
_ACCENTED_LETTERS = {
    "cp1252": {
        "French": "éèàêçôîùûâëïœ",
        "German": "äöüß",
        "Spanish": "áéíóúñü¿¡",
        "Portuguese": "ãçáéíóõêâúàô",
        "Italian": "àèéìòù",
        "Nordic": "åäöæøé",
    },
    "cp1250": {
        "Polish": "ąćęłńóśźż",
        "Czech": "áčďéěíňóřšťúůýž",
        "Hungarian": "áéíóöőúüű",
        "Croatian": "čćđšž",
        "Romanian": "ăâîşţ",
    },
    "cp1254": {"Turkish": "çğıİöşü"},
    "cp1257": {"Lithuanian": "ąčęėįšųūž", "Latvian": "āčēģīķļņšūž"},
}
# Non-Latin alphabets by code page, each with its most frequent letters.
_ALPHABETS = {
    "cp1251": ("Russian", "оеаинтсрвлкмдпу"),
    "koi8-r": ("Russian", "оеаинтсрвлкмдпу"),
    "cp866": ("Russian", "оеаинтсрвлкмдпу"),
    "cp1253": ("Greek", "αοτεινσρπκημυςλίάέό"),
    "cp1255": ("Hebrew", "יוהלארתבמשנע"),
    "cp1256": ("Arabic", "اليمونرتبةعد"),
    "cp874": ("Thai", "านรอกเงมยลวดทสต่้ัีิ"),
}
# Maps each less common code page to the one above that covers the same languages.
_CODE_PAGE_VARIANTS = {
    "iso8859-15": "cp1252",
    "cp850": "cp1252",
    "mac-roman": "cp1252",
    "iso8859-2": "cp1250",
    "cp852": "cp1250",
    "iso8859-5": "cp1251",
    "mac-cyrillic": "cp1251",
    "iso8859-7": "cp1253",
}
CODE_PAGES = (
    *_ACCENTED_LETTERS,
    *_ALPHABETS,
    *_CODE_PAGE_VARIANTS,
    "cp932",
    "euc-jp",
    "cp949",
    "gbk",
    "cp950",
)
# The ~50 most frequent characters of each CJK script, used to distinguish code pages with the same byte layout.
_KANJI = "日一国会人年大十二本中長出三同時政事自行社見月分議後前民生連五発間対上部東者党地合市業内相方四定今回新"
_HANGUL = "이다는의에을고가하지한로서기은사도를자리어대인시그아나일수있들정적니해것상으전게부주라제국과보장요습"
_SIMPLIFIED = "的一是不了在人有我他这个们中来上大为和国地到以说时要就出会可也你对生能而子那得于着下自之年过发后作里"
_TRADITIONAL = "的一是不了在人有我他這個們中來上大為和國地到以說時要就出會可也你對生能而子那得於著下自之年過發後作裡"
_CJK_PUNCTUATION = "　、。，・：；？！（）「」ー〜～"

# Bytes below 0x40 are never part of a double-byte character, so they separate words in every code page.
_NON_ASCII_WORD = re.compile(rb"(?<![\x40-\xff])[\x40-\x7f]*+[\x80-\xff][\x40-\xff]*")
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x19]")
_HIGH_BYTE = re.compile(rb"[\x80-\xff]")
# Accented letters usually appear next to ASCII letters, while other scripts appear in non-ASCII runs.
_ADJACENT_TO_ASCII = re.compile(r"(?<=[A-Za-z])[^\x00-\x7f]|[^\x00-\x7f](?=[A-Za-z])")
_CONSECUTIVE_NON_ASCII = re.compile(r"(?<=[^\x00-\x7f])[^\x00-\x7f]")

_ASCII_BITS = 4.5
_CAPITAL_BITS = 2.5
_RARE_LETTER_BITS = 7
_STRAY_BITS = 13
_NEIGHBOUR_BITS = 4
_NOISE_BITS = 9.5
# Expected fraction of letters outside the most frequent set, for non-Latin alphabets and for other scripts.
_RARE_IN_ALPHABET, _RARE_ELSEWHERE = 0.25, 0.05


class DecodingCandidate(NamedTuple):
    """A scored decoding. Of its ``n_letters`` non-ASCII characters, ``n_odd`` are unexplained by the language model.

    Candidates that decode to the same text have the same ``digest``.
    """

    encoding: str | None
    language: str | None = None
    bits: float = 0.0
    n_letters: int = 0
    n_odd: float = 0.0
    digest: int = 0


def _double_byte_chars(codec: str, first_lead: int, last_lead: int) -> str:
    """Return the characters in an inclusive lead-byte range. Each standard puts its common characters in one range."""
    pairs = (
        bytes([lead, trail])
        for lead in range(first_lead, last_lead + 1)
        for trail in range(0x40, 0xFF)
    )
    decoded = (pair.decode(codec, "replace") for pair in pairs)
    return "".join(text for text in decoded if "\ufffd" not in text)


def _costs(*groups: tuple[str, float]) -> dict[str, float]:
    """Compute bits per character from (characters, total frequency) groups. Later groups override earlier ones."""
    return {
        character: math.log2(len(group) / frequency)
        for group, frequency in groups
        for character in group
    }


def _count_inner_capitals(text: str) -> int:
    """Count lowercase-to-uppercase transitions, ignoring all-ASCII pairs. A wrong code page scrambles letter case."""
    cases = {
        ord(c): ("sS" if c.islower() else "cC" if c.isupper() else "  ")[
            not c.isascii()
        ]
        for c in set(text)
    }
    return sum(map(text.translate(cases).count, ("sC", "Sc", "SC")))


class CodePageModel:
    """Per-character cost model for each (code page, language) pair."""

    def __init__(self) -> None:
        punctuation = (_CJK_PUNCTUATION, 0.05)
        kana = _double_byte_chars("euc-jp", 0xA4, 0xA5)
        half_width_kana = _double_byte_chars("euc-jp", 0x8E, 0x8E)
        kanji = _double_byte_chars("euc-jp", 0xB0, 0xCF)
        # Tables hold names and terms rather than sentences, so kana are rarer than in prose.
        japanese = _costs(
            (kana, 0.15),
            (kanji, 0.6),
            (_KANJI, 0.17),
            (half_width_kana, 0.03),
            punctuation,
        )
        self.languages = {
            **{
                page: {
                    name: _costs((letters, 1))
                    for name, letters in _ACCENTED_LETTERS[page].items()
                }
                for page in _ACCENTED_LETTERS
            },
            **{
                page: {name: _costs((letters, 0.8))}
                for page, (name, letters) in _ALPHABETS.items()
            },
            "cp932": {"Japanese": japanese},
            "euc-jp": {"Japanese": japanese},
            "cp949": {
                "Korean": _costs(
                    (_double_byte_chars("euc-kr", 0xB0, 0xC8), 0.45), (_HANGUL, 0.55)
                )
            },
            "gbk": {
                "Chinese": _costs(
                    (_double_byte_chars("gb2312", 0xB0, 0xD7), 0.65),
                    (_SIMPLIFIED, 0.3),
                    punctuation,
                )
            },
            "cp950": {
                "Chinese": _costs(
                    (_double_byte_chars("big5", 0xA4, 0xC5), 0.65),
                    (_TRADITIONAL, 0.3),
                    punctuation,
                )
            },
        }
        self.languages |= {
            page: self.languages[base_page]
            for page, base_page in _CODE_PAGE_VARIANTS.items()
        }

    def readings(
        self, data: bytes, is_start: bool = True
    ) -> Iterator[DecodingCandidate]:
        """Yield a candidate for each language of each code page that can decode the bytes.

        Repeated words count once, and the penalty for a rare code page applies only at the start of a file.
        """
        words = self._distinct_words(data)
        control_bits = _STRAY_BITS * len(set(_CONTROL_BYTE.findall(data)))
        for rank, (page, languages) in enumerate(self.languages.items()):
            try:
                text = words.decode(page)
            except UnicodeDecodeError:
                continue
            counts = Counter(character for character in text if not character.isascii())
            base_page = _CODE_PAGE_VARIANTS.get(page, page)
            n_misplaced = len(
                (
                    _CONSECUTIVE_NON_ASCII
                    if base_page in _ACCENTED_LETTERS
                    else _ADJACENT_TO_ASCII
                ).findall(text)
            )
            n_misplaced += _count_inner_capitals(text)
            base_bits = (
                control_bits
                + _ASCII_BITS * (len(text) - counts.total())
                + _NEIGHBOUR_BITS * n_misplaced
            )
            if is_start:
                base_bits += math.log2(1 + min(rank, len(_ACCENTED_LETTERS))) + 2 * (
                    page in _CODE_PAGE_VARIANTS
                )
            n_tolerated = counts.total() * (
                _RARE_IN_ALPHABET if base_page in _ALPHABETS else _RARE_ELSEWHERE
            )
            # Consecutive accented letters do occur in valid text, so penalize them less.
            n_tolerated -= n_misplaced * (0.25 if base_page in _ACCENTED_LETTERS else 1)
            for language, costs in languages.items():
                bits = sum(
                    n * self._bits(character, costs, page)
                    for character, n in counts.items()
                )
                n_unexpected = (
                    sum(
                        n
                        for character, n in counts.items()
                        if character.lower() not in costs
                    )
                    - n_tolerated
                )
                yield DecodingCandidate(
                    page,
                    language,
                    base_bits + bits,
                    counts.total(),
                    n_unexpected,
                    zlib.crc32(text.encode()),
                )

    def bits_as_noise(self, data: bytes) -> float:
        """Return the baseline cost in bits of treating the bytes as noise rather than text."""
        words = self._distinct_words(data)
        n_high = len(_HIGH_BYTE.findall(words))
        return _STRAY_BITS + _NOISE_BITS * n_high + _ASCII_BITS * (len(words) - n_high)

    @staticmethod
    def _distinct_words(data: bytes) -> bytes:
        return b" ".join(sorted({word[0] for word in _NON_ASCII_WORD.finditer(data)}))

    @staticmethod
    def _bits(character: str, costs: dict[str, float], page: str) -> float:
        if character in costs:
            return costs[character]
        if _CODE_PAGE_VARIANTS.get(page, page) in _ALPHABETS and character.isalpha():
            fallback_bits = _RARE_LETTER_BITS
        else:
            fallback_bits = _STRAY_BITS + _RARE_LETTER_BITS * (
                len(character.encode(page, "replace")) - 1
            )
        return (
            costs.get(character.lower(), fallback_bits)
            + _CAPITAL_BITS * character.isupper()
        )
