"""DuckDB SQL reference queries for independently verifying evaluation against the technicians' labels."""

from outskirts.queries.scoring_sql import SCORED_READINGS

_REVIEWED = f"""
{SCORED_READINGS},
verdicts AS (
    SELECT reading_id, arg_max(is_fault, review_id) AS is_fault
    FROM reading_reviews WHERE is_fault IS NOT NULL GROUP BY reading_id
),
reviewed AS (
    SELECT DISTINCT reading_id, anomaly_score, is_anomaly, is_fault FROM flagged JOIN verdicts USING (reading_id)
)"""

# ROC AUC is computed from the rank sum of the faults (Mann-Whitney U), using the mean rank for tied scores.
DETECTION_QUALITY = f"""
WITH {_REVIEWED},
ranked AS (
    SELECT *, rank() OVER (ORDER BY anomaly_score) + (count(*) OVER (PARTITION BY anomaly_score) - 1) / 2 AS mean_rank
    FROM reviewed
)
SELECT count(*) AS n_reviewed, count(*) FILTER (is_fault) AS n_faults, count(*) FILTER (is_anomaly = 1) AS n_flagged,
       count(*) FILTER (is_fault AND is_anomaly = 1) AS n_hits,
       n_hits / nullif(n_flagged, 0) AS flag_precision, n_hits / nullif(n_faults, 0) AS flag_recall,
       (sum(mean_rank) FILTER (is_fault) - n_faults * (n_faults + 1) / 2)
           / nullif(n_faults * (n_reviewed - n_faults), 0) AS roc_auc
FROM ranked"""

BEST_CUTOFF = f"""
WITH {_REVIEWED},
candidates AS (SELECT anomaly_score AS cutoff FROM reviewed UNION SELECT 0),
best AS (
    SELECT cutoff,
           2 * count(*) FILTER (is_fault) / (count(reading_id) + (SELECT count_if(is_fault) FROM reviewed)) AS f1
    FROM candidates LEFT JOIN reviewed ON anomaly_score > cutoff
    WHERE EXISTS (FROM reviewed WHERE is_fault)
    GROUP BY cutoff ORDER BY f1 DESC, cutoff DESC LIMIT 1
)
SELECT cutoff, f1, (SELECT avg((anomaly_score > best.cutoff)::INT) FROM scored) AS contamination FROM best"""
