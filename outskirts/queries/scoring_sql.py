"""DuckDB SQL reference queries for independently verifying scoring with the saved forest."""

from outskirts.queries.datasets import CHANNELS
from outskirts.queries.profiling_sql import nan_to_null_sql
from outskirts.queries.scoring import CONTAMINATIONS


def _average_path_length_sql(size: str) -> str:
    harmonic = f"(ln(greatest({size} - 1, 1)) + 0.5772156649015329)"
    return f"if({size} <= 2, {size} - 1, 2 * {harmonic} - 2 * ({size} - 1) / {size})"


def cutoff_sql(scores_table: str, contamination: float) -> str:
    """Build SQL for the interpolated quantile cutoff. Decimal arithmetic keeps the quantile position exact."""
    return f"""(
    SELECT s[k + 1] + (position - k)::DOUBLE * (s[least(k + 2, len(s))] - s[k + 1])
    FROM (SELECT list(anomaly_score ORDER BY anomaly_score) AS s, (1 - {contamination}) * (count(*) - 1) AS position,
                 floor(position)::BIGINT AS k
          FROM {scores_table}))"""


SCORED_READINGS = f"""
RECURSIVE readings AS MATERIALIZED (
    SELECT DISTINCT reading_id, [{", ".join(CHANNELS)}] AS channels FROM sensor_readings
),
splits AS MATERIALIZED (
    SELECT tree_id, node_no, feature[2:]::INT AS channel_no, threshold, fill_value
    FROM saved_trees JOIN saved_features USING (feature) WHERE threshold IS NOT NULL
),
walk AS (
    SELECT reading_id, unnest((SELECT list(tree_id) FROM saved_trees WHERE node_no = 1)) AS tree_id,
           1::BIGINT AS node_no, 0 AS steps
    FROM readings
    UNION ALL
    SELECT reading_id, tree_id,
           2 * node_no + (coalesce({nan_to_null_sql("channels[channel_no]")}, fill_value) > threshold)::INT, steps + 1
    FROM walk JOIN splits USING (tree_id, node_no) JOIN readings USING (reading_id)
),
lengths AS (
    SELECT reading_id, avg(steps + {_average_path_length_sql("n_samples")} ORDER BY tree_id) AS path_length
    FROM walk JOIN saved_trees USING (tree_id, node_no) WHERE feature IS NULL OR threshold IS NULL GROUP BY reading_id
),
scored AS MATERIALIZED (
    SELECT reading_id, machine_id, measured_at, received_at, path_length,
           pow(2, -path_length / (SELECT max({_average_path_length_sql("n_samples")}) FROM saved_trees)) AS anomaly_score
    FROM sensor_readings JOIN lengths USING (reading_id)
),
flagged AS (
    SELECT *, (anomaly_score > cutoff)::INT AS is_anomaly
    FROM (SELECT *, {cutoff_sql("scored", 0.05)} AS cutoff FROM scored)
)"""

READING_SCORES = (
    f"WITH {SCORED_READINGS} SELECT reading_id, path_length, anomaly_score FROM scored"
)

READING_FLAGS = f"WITH {SCORED_READINGS} SELECT reading_id, anomaly_score, cutoff, is_anomaly FROM flagged"

LOAD_BY_CONTAMINATION = f"WITH {SCORED_READINGS} " + " UNION ALL ".join(
    f"""SELECT {contamination}::DOUBLE AS contamination, max(c) AS cutoff, count(*) FILTER (anomaly_score > c) AS n_flagged,
               count(DISTINCT machine_id) FILTER (anomaly_score > c) AS n_machines
        FROM (SELECT *, {cutoff_sql("scored", contamination)} AS c FROM scored)"""
    for contamination in CONTAMINATIONS
)
