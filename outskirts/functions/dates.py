"""SQL expressions that parse date strings and extract calendar features."""

from __future__ import annotations

from outskirts.functions.free_form_dates import (
    DAY_FIRST,
    FREE_FORMS,
    MONTH_FIRST,
    day_first_vote,
    parse_free_form,
)

# Fixed date formats, in the order they are tried.
DATE_FORMATS = (
    "Y-M-D",
    "Y-M-D h:m",
    "Y-M-D h:m:s",
    "Y/M/D",
    "Y/M/D h:m",
    "Y/M/D h:m:s",
)
# Years outside this range indicate sentinel values, such as 9999/12/31, rather than real dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261
# Maps each calendar feature's suffix to its SQL function. Monday is day 0 of the week.
DATE_PARTS = {
    "year": "year",
    "month": "month",
    "day": "dayofmonth",
    "hour": "hour",
    "dayofweek": "weekday",
}


def parse_date(column: str, date_format: str) -> str:
    """Return SQL that parses a string as ``timestamp_ntz``; null unless it is a valid date fully matching the format."""
    if date_format in FREE_FORMS:
        return parse_free_form(column, date_format, FIRST_YEAR, LAST_YEAR)
    pattern = "".join(
        "[0-9]{4}" if c == "Y" else "[0-9]{1,2}" if c.isalpha() else c
        for c in date_format
    )
    is_match = rf"{column} RLIKE r'^{pattern}\z' AND left({column}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    return (
        f"if({is_match}, try_cast(replace({column}, '/', '-') AS timestamp_ntz), NULL)"
    )


def matches_date_format(column: str, date_format: str) -> str:
    """Return SQL that checks whether a string parses as a date and is consistent with the format's day/month order."""
    order_checks = {
        MONTH_FIRST: f"{day_first_vote(column)} <= 0",
        DAY_FIRST: f"{day_first_vote(column)} >= 0",
    }
    return f"({parse_date(column, date_format)} IS NOT NULL AND {order_checks.get(date_format, 'true')})"


def date_part(timestamp: str, part: str) -> str:
    return f"{DATE_PARTS[part]}({timestamp})"
