"""DuckDB reference queries that compute the expected results of the streaming and merge jobs in a single batch."""

from outskirts.queries.encoding_sql import FILLED_CHANNELS
from outskirts.queries.incremental import FIRST_DELIVERY_ENDS, LOOKUP_COLUMNS
from outskirts.queries.scoring_sql import SCORED_READINGS, cutoff_sql

DAILY_ALERT_RATES = f"""
WITH {SCORED_READINGS}
SELECT machine_id, measured_at::DATE AS measured_day, count(*) AS n_readings,
       count(*) FILTER (anomaly_score > 0.5) AS n_alerts, n_alerts / n_readings AS alert_rate,
       max(anomaly_score) AS max_score
FROM (SELECT DISTINCT * FROM scored) GROUP BY machine_id, measured_day"""

CHANNEL_PROFILE = f"""
WITH {FILLED_CHANNELS}
SELECT channel, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
       2 * n_missing > n_rows AS is_sparse, avg(value) FILTER (isfinite(value)) AS mean,
       var_samp(value) FILTER (isfinite(value)) AS variance
FROM measured GROUP BY channel"""

MERGED_RESULTS = f"""
WITH {SCORED_READINGS},
stored AS (SELECT DISTINCT *, received_at < '{FIRST_DELIVERY_ENDS}' AS came_first FROM scored)
SELECT reading_id, anomaly_score, (anomaly_score > {cutoff_sql("stored", 0.05)})::INT AS is_anomaly,
       if(came_first, (anomaly_score > {cutoff_sql("stored WHERE came_first", 0.05)})::INT, NULL) AS was_anomaly
FROM stored"""

_COLUMNS = ", ".join(LOOKUP_COLUMNS)

MERGED_LOOKUP = f"""
WITH seen AS (
    SELECT false AS from_feed, {_COLUMNS} FROM payments
    UNION ALL SELECT true, {_COLUMNS} FROM (SELECT DISTINCT * FROM payment_feed)
),
counts AS (
    SELECT column_name, coalesce(text, 'nan') AS category, bool_and(from_feed) AS is_new, count(*) AS n_rows
    FROM seen UNPIVOT INCLUDE NULLS (text FOR column_name IN ({_COLUMNS})) GROUP BY ALL
)
SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY is_new, category) - 1 AS code,
       is_new, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM counts"""
