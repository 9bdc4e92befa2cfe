"""DuckDB reference queries for the jobs in ``remote``."""

from itertools import combinations

from skysieve.plans.shared_sql import summary_stats_sql, flag_sql, smoothed_flag_sql

_EPOCH_SCORES = f"""
SELECT receiver_id, time,
       max(score) FILTER (detector = 'forest') AS forest,
       max(score) FILTER (detector = 'lstm') AS lstm,
       max(score) FILTER (detector = 'cnn') AS cnn,
       {flag_sql("max(score) FILTER (detector = 'rule') = 1")} AS rule_spoofed,
       3 - count(DISTINCT detector) FILTER (detector IN ('lstm', 'cnn', 'rule'))::INT AS n_filled
FROM remote_scores WHERE isfinite(score) GROUP BY receiver_id, time HAVING forest IS NOT NULL"""


def _min_max_scale_sql(expr: str) -> str:
    return f"({expr} - min({expr}) OVER ()) / (max({expr}) OVER () - min({expr}) OVER () + 1e-8)"


# Defines the ``judged`` CTE: every epoch with all thresholds, scaled scores and unsmoothed flags.
_FLAGGED_SCORES_CTE = f"""
WITH scaled AS (
    SELECT *, quantile_cont(forest, 0.98e0) OVER () AS forest_cut,
           avg(lstm) OVER () + 2 * stddev_pop(lstm) OVER () AS lstm_cut,
           avg(cnn) OVER () + 2 * stddev_pop(cnn) OVER () AS cnn_cut,
           {_min_max_scale_sql("forest")} AS iso_score,
           {_min_max_scale_sql("coalesce(lstm, 0)")} AS lstm_score,
           {_min_max_scale_sql("coalesce(cnn, 0)")} AS cnn_score
    FROM ({_EPOCH_SCORES})
), blended AS (
    SELECT *, 0.3e0 * iso_score + 0.4e0 * lstm_score + 0.2e0 * cnn_score + 0.1e0 * rule_spoofed
                  AS fusion
    FROM scaled
), judged AS (
    SELECT *, {flag_sql("forest > forest_cut")} AS forest_spoofed,
           {flag_sql("lstm > lstm_cut")} AS lstm_spoofed,
           {flag_sql("cnn > cnn_cut")} AS cnn_spoofed,
           {flag_sql("fusion > fusion_cut")} AS above
    FROM (
        SELECT *, avg(fusion) OVER () + 2 * stddev_samp(fusion) OVER () AS fusion_cut FROM blended
    )
)"""


def _flagged_runs_sql(epochs_query: str, flag_col: str) -> str:
    """Build a query for the flagged epochs, where consecutive ones share a ``run`` ID."""
    return f"""
    SELECT *, sum(1 - {flag_col}) OVER (PARTITION BY receiver_id ORDER BY time) AS run
    FROM ({epochs_query}) QUALIFY {flag_col} = 1"""


ALIGNED_SCORES = f"""
SELECT receiver_id, time, forest AS forest_score, coalesce(lstm, 0) AS lstm_score,
       coalesce(cnn, 0) AS cnn_score, rule_spoofed, n_filled
FROM ({_EPOCH_SCORES})"""

FOREST_OR_RULE = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, greatest(forest_spoofed, rule_spoofed) AS spoofed,
       1 / (1 + exp(-10 * (forest - forest_cut))) AS confidence
FROM judged"""

FOREST_OR_LSTM = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, greatest(forest_spoofed, lstm_spoofed) AS spoofed,
       (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS confidence
FROM (SELECT *, forest + coalesce(lstm, 0) AS x FROM judged)"""

MAJORITY_VOTE = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, forest_spoofed, lstm_spoofed, cnn_spoofed,
       forest_spoofed + lstm_spoofed + cnn_spoofed AS vote_sum,
       {flag_sql("vote_sum >= 2")} AS spoofed, vote_sum / 3 AS confidence
FROM judged"""

WEIGHTED_FUSION = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, iso_score, lstm_score, cnn_score, rule_spoofed::DOUBLE AS rule_score,
       fusion AS fusion_score
FROM judged"""

FUSED_DETECTIONS = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, {smoothed_flag_sql("above")} AS spoofed,
       1 / (1 + exp(-10 * (fusion - fusion_cut))) AS confidence
FROM judged"""

ANOMALY_SEGMENTS = f"""
SELECT receiver_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_epochs,
       max(confidence) AS peak_confidence
FROM ({_flagged_runs_sql(FUSED_DETECTIONS, "spoofed")}) GROUP BY receiver_id, run"""

DETECTOR_THRESHOLDS = _FLAGGED_SCORES_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS detector, count({name}) AS n_scores, any_value({name}_cut) AS threshold,
           count(*) FILTER ({name} > {name}_cut) AS n_above
    FROM judged""" for name in ("forest", "lstm", "cnn", "fusion"))

DETECTOR_AGREEMENT = _FLAGGED_SCORES_CTE + " UNION ALL ".join(f"""
    SELECT '{a}' AS detector_a, '{b}' AS detector_b,
           count(*) FILTER ({a}_spoofed + {b}_spoofed = 2) AS n_both,
           count(*) FILTER ({a}_spoofed > {b}_spoofed) AS n_only_a,
           count(*) FILTER ({a}_spoofed < {b}_spoofed) AS n_only_b,
           count(*) FILTER ({a}_spoofed + {b}_spoofed = 0) AS n_neither
    FROM judged""" for a, b in combinations(("cnn", "forest", "lstm", "rule"), 2))

FUSION_THRESHOLD_SWEEP = _FLAGGED_SCORES_CTE + " UNION ALL ".join(f"""
    SELECT {k} AS k, any_value(cut) AS threshold, count(*) FILTER (fusion > cut) AS n_above,
           count(*) FILTER (alarm = 1) AS n_smoothed
    FROM (
        SELECT *, {smoothed_flag_sql(flag_sql("fusion > cut"))} AS alarm
        FROM (SELECT *, avg(fusion) OVER () + {k} * stddev_samp(fusion) OVER () AS cut FROM judged)
    )""" for k in (1, 2, 3, 4))

_ENSEMBLES = {
    "forest_or_rule": FOREST_OR_RULE,
    "forest_or_lstm": FOREST_OR_LSTM,
    "vote": MAJORITY_VOTE,
    "fusion": FUSED_DETECTIONS,
}

FLAG_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS ensemble, count(*) FILTER (spoofed = 1) AS n_flagged,
           count(*) FILTER (spoofed = 0) AS n_clean
    FROM ({detections_query})""" for name, detections_query in _ENSEMBLES.items())

CONFIDENCE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS ensemble, count(confidence) AS n_values, {summary_stats_sql("confidence")}
    FROM ({detections_query})""" for name, detections_query in _ENSEMBLES.items())

FUSION_SCORE_HISTOGRAM = f"""{_FLAGGED_SCORES_CTE}, span AS (
    SELECT min(fusion) - CASE WHEN min(fusion) = max(fusion) THEN 0.5 ELSE 0 END AS low,
           max(fusion) + CASE WHEN min(fusion) = max(fusion) THEN 0.5 ELSE 0 END AS high
    FROM judged HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / 100) AS lower_edge,
           low + bin_no * ((high - low) / 100) AS upper_edge
    FROM (SELECT *, unnest(range(1, 101)) AS bin_no FROM span)
)
SELECT bins.*, count(fusion) AS n_epochs
FROM bins LEFT JOIN judged ON fusion >= lower_edge AND (fusion < upper_edge OR bin_no = 100)
GROUP BY ALL"""

SCORE_TIMELINE = f"""{_FLAGGED_SCORES_CTE}
SELECT receiver_id, time, row_number() OVER (PARTITION BY receiver_id ORDER BY time) AS epoch_no,
       fusion AS fusion_score, {smoothed_flag_sql("above")} AS spoofed
FROM judged"""

FIRST_FLAGGED_EPOCHS = f"""{_FLAGGED_SCORES_CTE}
SELECT row_number() OVER (ORDER BY time, receiver_id)::INT AS alarm_no, receiver_id, time,
       forest AS forest_score
FROM judged WHERE forest_spoofed = 1 QUALIFY alarm_no <= 50"""

ALARM_CLUSTERING = f"""{_FLAGGED_SCORES_CTE}, runs AS (
    SELECT receiver_id, count(*) AS length FROM ({_flagged_runs_sql("FROM judged", "above")})
    GROUP BY receiver_id, run
)
SELECT receiver_id, n_epochs,
       coalesce(sum(length), 0)::BIGINT AS n_flagged, count(length) AS n_runs,
       count(*) FILTER (length = 1) AS n_isolated, coalesce(max(length), 0) AS longest_run
FROM (SELECT receiver_id, count(*) AS n_epochs FROM judged GROUP BY receiver_id)
LEFT JOIN runs USING (receiver_id) GROUP BY receiver_id, n_epochs"""
