"""DuckDB SQL reference queries for independently verifying the profiling jobs."""


def nan_to_null_sql(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def _missing_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS n_rows,
           count(*) FILTER (cell.text IS NULL OR cell.type = 'DOUBLE' AND cell.text LIKE '%nan') AS n_missing,
           n_missing / n_rows AS missing_ratio,
           count(*) FILTER (cell.type = 'DOUBLE' AND cell.text LIKE '%inf') AS n_infinite
    FROM (UNPIVOT (SELECT {{type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}} FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name"""


def unpivot_sql(table: str, key: str) -> str:
    """Build SQL that unpivots a table to one row per cell: row key, column name, and text and numeric values."""
    return f"""
    SELECT {key} AS row_key, column_name, cell.text, cell.number
    FROM (UNPIVOT (SELECT {key}, {{text: COLUMNS(* EXCLUDE {key})::VARCHAR,
                                  number: {nan_to_null_sql(f"try_cast(COLUMNS(* EXCLUDE {key}) AS DOUBLE)")}}} FROM {table})
          ON COLUMNS(* EXCLUDE {key}) INTO NAME column_name VALUE cell)"""


def parse_date_sql(expr: str, date_format: str) -> str:
    pattern = f"replace(regexp_replace({date_format}, '[MDhms]', '[0-9]{{1,2}}', 'g'), 'Y', '[0-9]{{4}}')"
    padded = f"replace({expr}, '/', '-') || CASE length({date_format}) WHEN 5 THEN ' 0:0:0' WHEN 9 THEN ':0' ELSE '' END"
    return f"""CASE WHEN regexp_full_match({expr}, {pattern}) AND {expr}[:4] BETWEEN '1678' AND '2261'
                    THEN try_strptime({padded}, '%Y-%m-%d %H:%M:%S') END"""


PAYMENT_ROLES = f"""
payment_columns AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS column_no FROM (DESCRIBE payments)
),
cells AS MATERIALIZED ({unpivot_sql("payments", "payment_id")}),
column_counts AS (
    SELECT column_name, column_type, column_no, count(*) AS n_rows, count(DISTINCT text) AS n_distinct,
           count(*) - if(column_type = 'DOUBLE', count(number), count(text)) AS n_missing,
           bool_and(number IN (0, 1)) AS is_flag
    FROM cells JOIN payment_columns USING (column_name)
    GROUP BY column_name, column_type, column_no
),
leading_values AS MATERIALIZED (
    SELECT column_name, text FROM cells JOIN payment_columns USING (column_name)
    WHERE column_type = 'VARCHAR' AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY row_key) <= 100
),
layouts AS MATERIALIZED (
    SELECT column_name, layout
    FROM (SELECT *, unnest(['Y-M-D', 'Y-M-D h:m', 'Y-M-D h:m:s', 'Y/M/D', 'Y/M/D h:m', 'Y/M/D h:m:s']) AS layout
          FROM leading_values)
    GROUP BY column_name, layout
    HAVING count({parse_date_sql("text", "layout")}) = count(*)
),
roles AS MATERIALIZED (
    SELECT column_name, column_no - 1 AS column_no, layout,
           CASE WHEN 2 * n_missing > n_rows THEN 'sparse'
                WHEN column_type = 'TIMESTAMP' OR layout IS NOT NULL THEN 'date'
                WHEN column_type != 'VARCHAR' THEN if(is_flag, 'boolean', 'numeric')
                WHEN 2 * n_distinct <= n_rows THEN 'label'
                ELSE 'frequency' END AS role
    FROM column_counts LEFT JOIN layouts USING (column_name)
)"""

MISSING_RATIO = " UNION ALL ".join(
    map(_missing_counts_sql, ("payments", "payment_feed", "sensor_readings"))
)

CARDINALITY = f"""
WITH {PAYMENT_ROLES}
SELECT column_name, n_distinct, n_distinct / n_rows AS distinct_ratio,
       if(2 * n_distinct <= n_rows, 'label', 'frequency') AS encoder
FROM column_counts WHERE column_type = 'VARCHAR'"""

DATE_COLUMNS = f"""
WITH {PAYMENT_ROLES},
misfits AS (
    SELECT column_name, layout, count(text) - count({parse_date_sql("text", "layout")}) AS n_unparsed
    FROM cells JOIN layouts USING (column_name) GROUP BY column_name, layout
)
SELECT column_name, layout IS NOT NULL AS is_date, layout, n_unparsed
FROM payment_columns LEFT JOIN misfits USING (column_name) WHERE column_type = 'VARCHAR'"""

COLUMN_ROLES = f"WITH {PAYMENT_ROLES} SELECT column_name, column_no, role FROM roles"

SPARSE_COLUMNS = f"""
WITH {PAYMENT_ROLES}
SELECT column_name, column_no, missing_ratio, missing_ratio > 0.5 AS dropped
FROM payment_columns JOIN ({_missing_counts_sql("payments")}) USING (column_name)"""
