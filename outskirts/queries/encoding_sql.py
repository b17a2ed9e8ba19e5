"""Independent DuckDB reference queries for the encoding and imputation jobs."""

from outskirts.queries.encoding import (
    DATE_LAYOUTS,
    FREQUENCY_COLUMNS,
    LABEL_COLUMNS,
    MODE_COLUMNS,
)
from outskirts.queries.profiling_sql import (
    PAYMENT_ROLES,
    parse_date_sql,
    nan_to_null_sql,
)


def _select_per_payment(template: str, columns, source: str = "payments") -> str:
    return f"SELECT payment_id, {', '.join(template.format(c=column) for column in columns)} FROM {source}"


PAYMENTS_AND_FEED = (
    "SELECT * FROM payments UNION ALL BY NAME SELECT * FROM payment_feed"
)

BOOLEAN_CODES = f"""
WITH {PAYMENT_ROLES}
SELECT row_key AS payment_id, column_name, number::INT AS code
FROM cells JOIN roles USING (column_name) WHERE role = 'boolean'"""

_PARSED_DATES = ", ".join(
    f"{parse_date_sql(c, repr(fmt))} AS {c}" for c, fmt in DATE_LAYOUTS.items() if fmt
)

DATE_PARTS = _select_per_payment(
    """year({c})::INT AS {c}_year, month({c})::INT AS {c}_month, day({c})::INT AS {c}_day,
       hour({c})::INT AS {c}_hour, (isodow({c}) - 1)::INT AS {c}_dayofweek""",
    DATE_LAYOUTS,
    f"(SELECT * REPLACE ({_PARSED_DATES}) FROM payments)",
)

LABEL_CODES = _select_per_payment(
    "dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS {c}", LABEL_COLUMNS
)

FREQUENCY_CODES = _select_per_payment(
    "count({c}) OVER (PARTITION BY {c}) / greatest(count({c}) OVER (), 1) AS {c}",
    FREQUENCY_COLUMNS,
)

MODE_FILLED = _select_per_payment(
    """coalesce({c}, (SELECT {c} FROM payments WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
                'UNKNOWN') AS {c}""",
    MODE_COLUMNS,
)

FILLED_CHANNELS = f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, reading_id, COLUMNS('^s[0-9]+$') FROM sensor_readings),
measured AS (
    SELECT row_no, reading_id, channel, {nan_to_null_sql("value")} AS value
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR channel IN (COLUMNS('^s[0-9]+$')))
),
medians AS (SELECT channel, median(value) AS fill FROM measured GROUP BY channel HAVING 2 * count(value) >= count(*)),
filled AS MATERIALIZED (
    SELECT row_no, reading_id, channel, coalesce(value, fill) AS filled_value, value IS NULL AS was_missing,
           filled_value - fill AS centred
    FROM measured JOIN medians USING (channel)
)"""

MEDIAN_FILLED = f"WITH {FILLED_CHANNELS} SELECT reading_id, channel, filled_value, was_missing FROM filled"

STANDARD_SCORES = f"""
WITH {FILLED_CHANNELS}
SELECT reading_id, channel, coalesce((centred - avg(centred) OVER w) / nullif(stddev_pop(centred) OVER w, 0), 0) AS z
FROM filled WINDOW w AS (PARTITION BY channel)"""
