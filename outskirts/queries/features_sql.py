"""Independent DuckDB reference queries for the feature jobs."""

from outskirts.queries.encoding_sql import FILLED_CHANNELS
from outskirts.queries.features import CORRELATION_LIMITS, VARIANCE_LIMITS
from outskirts.queries.profiling_sql import (
    PAYMENT_ROLES,
    unpivot_sql,
    parse_date_sql,
    nan_to_null_sql,
)

_CHANNEL_STATISTICS = f"""
{FILLED_CHANNELS},
variances AS (SELECT channel, var_samp(centred) AS variance FROM filled GROUP BY channel),
pairs AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b,
           {nan_to_null_sql("abs(corr(a.centred, b.centred))")} AS abs_correlation
    FROM filled a JOIN filled b ON a.row_no = b.row_no AND a.channel < b.channel GROUP BY ALL
)"""

CHANNEL_CORRELATIONS = f"WITH {_CHANNEL_STATISTICS} SELECT * FROM pairs"

FLAT_CHANNELS = f"WITH {_CHANNEL_STATISTICS} SELECT *, coalesce(variance < 0.01, false) AS dropped FROM variances"

REDUNDANT_CHANNELS = f"""
WITH {_CHANNEL_STATISTICS},
varying AS (SELECT channel FROM variances WHERE variance >= 0.01)
SELECT channel, max(abs_correlation) AS max_abs_correlation, coalesce(max_abs_correlation > 0.95, false) AS dropped,
       min(channel_a) FILTER (abs_correlation > 0.95) AS partner
FROM varying LEFT JOIN (SELECT * FROM pairs WHERE channel_a IN (FROM varying)) ON channel = channel_b
GROUP BY channel"""


def _encode_cells_sql(cells_table: str) -> str:
    """Build SQL for the encoded, unimputed value of each row and feature. ``place`` is the feature sort key."""
    return f"""
    SELECT row_key, c.column_name AS feature, column_no AS place,
           CASE role WHEN 'label' THEN code WHEN 'frequency' THEN coalesce(share, 0) ELSE number END AS value
    FROM {cells_table} c JOIN roles USING (column_name)
    LEFT JOIN label_codes l ON c.column_name = l.column_name AND coalesce(c.text, 'nan') = l.category
    LEFT JOIN shares s ON c.column_name = s.column_name AND c.text = s.text
    WHERE role NOT IN ('sparse', 'date')
    UNION ALL
    SELECT row_key, column_name || unnest(['_year', '_month', '_day', '_hour', '_dayofweek']),
           1000 + 5 * column_no + unnest(range(5)), unnest([year(t), month(t), day(t), hour(t), isodow(t) - 1])
    FROM (SELECT *, if(layout IS NULL, try_cast(text AS TIMESTAMP), {parse_date_sql("text", "layout")}) AS t
          FROM {cells_table} JOIN roles USING (column_name) WHERE role = 'date')"""


_PAYMENT_FEATURES = f"""
{PAYMENT_ROLES},
label_codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, coalesce(text, 'nan') AS category FROM cells)
),
shares AS (
    SELECT column_name, text, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM cells WHERE text IS NOT NULL GROUP BY column_name, text
),
encoded AS MATERIALIZED ({_encode_cells_sql("cells")}),
fills AS (SELECT feature, median(value) AS fill FROM encoded GROUP BY feature),
filled AS MATERIALIZED (
    SELECT row_key, feature, place, coalesce(value, fill) AS feature_value FROM encoded JOIN fills USING (feature)
),
candidates AS (
    SELECT feature, place, avg(feature_value) AS mean, var_samp(feature_value) AS variance,
           stddev_pop(feature_value) AS deviation, min(feature_value) AS low, max(feature_value) AS high
    FROM filled GROUP BY feature, place
),
pairs AS (
    SELECT b.feature, var_samp(a.feature_value) AS earlier_variance, abs(corr(a.feature_value, b.feature_value)) AS r
    FROM filled a JOIN filled b ON a.row_key = b.row_key AND a.place < b.place GROUP BY a.feature, b.feature
),
kept AS (
    SELECT *, (row_number() OVER (ORDER BY place) - 1)::INT AS feature_no FROM candidates
    WHERE variance >= 0.01 AND feature NOT IN (SELECT feature FROM pairs WHERE earlier_variance >= 0.01 AND r > 0.95)
)"""

FEATURE_VARIANCES = f"""
WITH {_PAYMENT_FEATURES}
SELECT feature, (row_number() OVER (ORDER BY place) - 1)::INT AS feature_no, mean, variance FROM candidates"""

FEATURES_BY_LIMITS = f"""
WITH {_PAYMENT_FEATURES},
trials AS (
    SELECT *, unnest({list(CORRELATION_LIMITS)}::DOUBLE[]) AS correlation_limit
    FROM (SELECT *, unnest({list(VARIANCE_LIMITS)}::DOUBLE[]) AS variance_limit FROM candidates)
),
verdicts AS (
    SELECT *, variance < variance_limit AS is_flat,
           NOT is_flat AND EXISTS (FROM pairs WHERE pairs.feature = trials.feature
                                   AND earlier_variance >= variance_limit AND r > correlation_limit) AS is_redundant
    FROM trials
)
SELECT variance_limit, correlation_limit, count_if(is_flat)::INT AS n_low_variance,
       count_if(is_redundant)::INT AS n_correlated,
       coalesce(list(feature ORDER BY place) FILTER (NOT is_flat AND NOT is_redundant), []) AS kept_features
FROM verdicts GROUP BY variance_limit, correlation_limit"""

PREPARED_PAYMENTS = f"""
WITH {_PAYMENT_FEATURES}
SELECT row_key AS payment_id, feature, feature_no, feature_value FROM filled JOIN kept USING (feature)"""

_MESSAGE_FEATURES = f"""
{_PAYMENT_FEATURES},
messages AS (SELECT DISTINCT * FROM payment_feed UNION ALL BY NAME SELECT * FROM payments WHERE false),
message_cells AS ({unpivot_sql("messages", "message_id")}),
message_features AS (
    SELECT row_key AS message_id, feature, value, low, high, coalesce(value, fill) AS feature_value,
           (feature_value - mean) / deviation AS z
    FROM ({_encode_cells_sql("message_cells")}) JOIN fills USING (feature) JOIN kept USING (feature)
)"""

PREPARED_MESSAGES = f"WITH {_MESSAGE_FEATURES} SELECT message_id, feature, feature_value, z FROM message_features"

FEATURE_SHIFT = f"""
WITH {_MESSAGE_FEATURES}
SELECT feature, avg(z) AS mean_z, stddev_pop(z) AS stddev_z, count(*) - count(value) AS n_filled,
       count(*) FILTER (feature_value NOT BETWEEN low AND high) AS n_outside
FROM message_features GROUP BY feature"""
