"""SQL expressions that parse free-form dates field by field, without a fixed format.

Weekday names and the time of day are stripped, leaving three fields with arbitrary separators. A large
number is the year, a month name is the month, and a number above 12 can only be the day. Time zones are ignored,
because only the wall-clock time matters.
"""

from __future__ import annotations

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Maps Japanese era names and initials to their offset: the Gregorian year before the era began.
_ERAS = {"令和": 2018, "r": 2018, "平成": 1988, "h": 1988, "昭和": 1925, "s": 1925}
_FULL_WIDTH = "０１２３４５６７８９／－．：（）　元"
_HALF_WIDTH = "0123456789/-.:() 1"
# Field order used to parse an ambiguous date such as 03/04/05.
MONTH_FIRST, DAY_FIRST, YEAR_FIRST = FREE_FORMS = (
    "any, month first",
    "any, day first",
    "any, year first",
)
_MORNING = ("am", "午前", "오전")
_AFTERNOON = ("pm", "午後", "오후")

_WEEKDAY = r"\b(?:mon|tue|wed|thu|fri|sat|sun)(?:s|nes|rs|ur)?(?:day)?\b\.?|\([月火水木金土日]\)|[月火水木金土日]曜日?"
_MERIDIEM = f"({'|'.join(_MORNING + _AFTERNOON)})?"
_BEFORE_HOUR = r"(?:^|(?<=\d)t|(?<=\d{4}):|[\s,]|(?<=[日일]))(?:at )?"
_AFTER_HOUR = r"(?::[0-5]\d(?::[0-5]\d(?:\.\d+)?)?|[時시](?: ?\d\d?[分분]|半)?(?: ?\d\d?[秒초])?|(?= ?[ap]m))"
_ZONE = r"(?: ?(?:z|utc|gmt|[bijk]st|ces?t|[ecmp][sd]t))?(?: ?[+-]\d\d(?::?\d\d)?)?"
# Capture groups: leading AM/PM marker, hour, trailing AM/PM marker, and all text after the time.
_TIME = rf"(?s){_BEFORE_HOUR}{_MERIDIEM} ?(\d\d?){_AFTER_HOUR} ?{_MERIDIEM}{_ZONE}(?![^\s,])(?: on)?(.*)"
_STANDARD = r"^\d{4}[-/]\d\d?[-/]\d\d?(?: \d\d?:[0-5]\d(?::[0-5]\d)?)?\z"
_MONTH_NAME = (
    rf"(?:{'|'.join(_MONTHS)})(?:uary|ruary|ch|il|e|y|ust|t|tember|ober|ember)?"
)
# Patterns for compact formats, mapped to replacements that insert separators.
_COMPACT = {
    r"^\s*+(\d{8})t?(\d\d)([0-5]\d)(?:[0-5]\d(?:\.\d+)?)?(?!\d)": "$1 $2:$3",
    r"^\s*+(\d{4})(\d\d)(\d\d)(?!\d)": "$1-$2-$3",
    rf"(\d)({_MONTH_NAME})(\d)": "$1 $2 $3",
}
_FIELD = rf"(\d{{1,4}}|{_MONTH_NAME})"
_FIELD_SEPARATOR = r"(?:st|nd|rd|th)?(?: of)?[-/.,\s年月년월]++"
# Capture groups: optional era and the three date fields.
_DATE = rf"^[\s,]*+({'|'.join(_ERAS)})?{_FIELD}{_FIELD_SEPARATOR}{_FIELD}{_FIELD_SEPARATOR}(\d{{1,4}})[\s,.()日일]*+\z"
_SHORT_FIELDS = r"^\s*+(\d\d)[-/.](?:0?\d|1[0-2])[-/.](\d\d?)(?!\d)"


def parse_free_form(column: str, order: str, min_year: int, max_year: int) -> str:
    """Return SQL that parses a string as a timestamp truncated to the hour, or null. ``order`` is one of ``FREE_FORMS``."""
    normalized = f"regexp_replace(lower(translate({column}, '{_FULL_WIDTH}', '{_HALF_WIDTH}')), r'{_WEEKDAY}', ' ')"
    for pattern, replacement in _COMPACT.items():
        normalized = f"regexp_replace({normalized}, r'{pattern}', '{replacement}')"
    year_month_day = _let(
        "field", _fields("text"), _parse_year_month_day("text", "field", order)
    )
    timestamp = (
        f"try_make_timestamp_ntz(ymd[0], ymd[1], ymd[2], {_parse_hour('text')}, 0, 0)"
    )
    valid_timestamp = f"if(ymd[0] BETWEEN {min_year} AND {max_year}, {timestamp}, NULL)"
    free_form_expr = _let(
        "text", normalized, _let("ymd", year_month_day, valid_timestamp)
    )
    # Fast path: most values are in the standard format, which a much cheaper cast can parse.
    is_standard = f"{column} RLIKE r'{_STANDARD}' AND left({column}, 4) BETWEEN '{min_year}' AND '{max_year}'"
    standard_expr = f"try_cast(replace(substring_index({column}, ':', 1), '/', '-') AS timestamp_ntz)"
    return f"CASE WHEN {is_standard} THEN {standard_expr} WHEN {is_date_candidate(column)} THEN {free_form_expr} END"


def is_date_candidate(column: str) -> str:
    """Return a cheap SQL prefilter that accepts all free-form dates, even padded, and rejects most codes and prose."""
    multi_field_pattern = (
        r"(?U)\d[^\dA-Za-z]|[^\dA-Za-z]\d|^\d{8}|^\d++[A-Za-z]{3,9}\d++\z"
    )
    token_limit_pattern = r"(?U)^(?:[^\w]*+(?:\d++|[^\W\d]{1,9}+)){1,32}+[^\w]*+\z"
    return f"({column} RLIKE r'{multi_field_pattern}' AND {column} RLIKE r'{token_limit_pattern}')"


def day_first_vote(column: str) -> str:
    """Return SQL that evaluates to 1 if the string starts like 25/04/2024, -1 if like 04/25/2024, and 0 otherwise."""
    day = "(?:1[3-9]|2[0-9]|3[01])"
    any_field = "[0-9][0-9]?"
    separator = "[-/. ]"
    day_first, month_first = (
        f"^[^0-9]*{a}{separator}{b}{separator}"
        for a, b in ((day, any_field), (any_field, day))
    )
    return f"(int({column} RLIKE '{day_first}') - int({column} RLIKE '{month_first}'))"


def extract_outer_fields(column: str) -> list[str]:
    """Return SQL expressions for the first and last fields of a date such as 24/04/05; null for any other string.

    Either could be the year. Across a column, the year is the field with lower cardinality.
    """
    return [
        f"try_cast(regexp_extract({column}, r'{_SHORT_FIELDS}', {group}) AS int)"
        for group in (1, 2)
    ]


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _fields(text: str) -> str:
    """Return SQL for an array of the era and the three raw date fields, or null if the text is not a date."""
    date = f"regexp_replace({text}, r'{_TIME}', '$4')"
    return _let(
        "d",
        date,
        f"if(d RLIKE r'{_DATE}', split(regexp_replace(d, r'{_DATE}', '$1 $2 $3 $4'), ' '), NULL)",
    )


def _parse_year_month_day(text: str, fields: str, order: str) -> str:
    months = ", ".join(f"'{name}'" for name in _MONTHS)
    numbers = ", ".join(
        f"coalesce(try_cast({fields}[{k}] AS int), int(array_position(array({months}), left({fields}[{k}], 3))))"
        for k in (1, 2, 3)
    )
    first_as_year, last_as_year = (
        f"CASE length({fields}[{k + 1}]) WHEN 4 THEN n[{k}] WHEN 2 THEN n[{k}] + if(n[{k}] < 69, 2000, 1900) END"
        for k in (0, 2)
    )
    era_cases = " ".join(
        f"WHEN '{era}' THEN {offset} + n[0]" for era, offset in _ERAS.items()
    )
    first_is_name = f"{fields}[1] >= 'a'"
    second_is_name = f"{fields}[2] >= 'a'"
    is_year_first = (
        rf"{fields}[0] != '' OR n[0] > 31 OR {text} RLIKE r'\d[年년]\s*+\d\d?[月월]'"
    )
    if order == YEAR_FIRST:
        is_year_first += f" OR {text} RLIKE r'{_SHORT_FIELDS}'"
    is_day_first = f"{second_is_name} OR NOT {first_is_name} AND (n[0] > 12 OR n[1] <= 12 AND {order == DAY_FIRST})"
    return _let(
        "n",
        f"array({numbers})",
        f"""CASE WHEN {first_is_name} AND {second_is_name} THEN NULL
                 WHEN {is_year_first} THEN array(CASE {fields}[0] {era_cases} ELSE {first_as_year} END, n[1], n[2])
                 WHEN {is_day_first} THEN array({last_as_year}, n[1], n[0])
                 ELSE array({last_as_year}, n[0], n[1]) END""",
    )


def _parse_hour(text: str) -> str:
    """Null for an hour that does not exist in its half of the day."""
    raw_hour = f"coalesce(try_cast(regexp_extract({text}, r'{_TIME}', 2) AS int), 0)"
    meridiem = f"regexp_extract({text}, r'{_TIME}', 1) || regexp_extract({text}, r'{_TIME}', 3)"
    hour = f"""CASE WHEN half = '' THEN h
                    WHEN half IN {_MORNING} AND h <= 12 THEN h % 12
                    WHEN half IN {_AFTERNOON} AND h < 24 THEN h % 12 + 12 END"""
    return _let("h", raw_hour, _let("half", meridiem, hour))
