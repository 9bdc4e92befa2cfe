"""DuckDB reference queries for the isolation forest jobs in ``stored_models``."""

from skysieve.plans.features_sql import EPOCH_FEATURES_FROM_LOGS
from skysieve.plans.ingest_sql import LOG_READINGS
from skysieve.plans.rule_sql import RULE_FLAG, RULE_FLAGS
from skysieve.plans.shared_sql import VECTORS, flag_sql, scaled_vectors_sql, vectors


def _expected_path_length_sql(sample_size: str) -> str:
    return f"""CASE WHEN {sample_size} <= 2 THEN {sample_size} - 1
        ELSE 2 * (ln({sample_size} - 1) + 0.5772156649e0) - 2 * ({sample_size} - 1) / {sample_size} END"""


def _path_scores_sql(vectors_query: str) -> str:
    return f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT receiver_id, time, unnest(features) AS x,
               generate_subscripts(features, 1) - 1 AS feature_no
        FROM ({vectors_query})
    ), walk AS (
        SELECT receiver_id, time,
               unnest((SELECT list(DISTINCT tree_id) FROM forest_nodes)) AS tree_id,
               1::BIGINT AS node_no, 0 AS moves
        FROM cells WHERE feature_no = 0
        UNION ALL
        SELECT receiver_id, time, tree_id, 2 * node_no + (x > split_value)::INT, moves + 1
        FROM walk
        JOIN forest_nodes USING (tree_id, node_no) JOIN cells USING (receiver_id, time, feature_no)
    )
    SELECT receiver_id, time,
           pow(2, -avg(moves + {_expected_path_length_sql("sample_size")}) / {_expected_path_length_sql("256")})
               AS path_score
    FROM walk JOIN forest_nodes USING (tree_id, node_no)
    WHERE feature_no = -1 GROUP BY receiver_id, time"""


PATH_SCORES = _path_scores_sql(VECTORS)

STORED_FOREST_SCORES = f"""
SELECT *, {flag_sql("anomaly_score > 0")} AS forest_spoofed,
       1 / (1 + exp(-10 * anomaly_score)) AS confidence
FROM (
    SELECT *, path_score - quantile_cont(path_score, 0.98e0) OVER () AS anomaly_score
    FROM ({PATH_SCORES})
)"""

SCREENED_LOGS = f"""
WITH history AS (SELECT quantile_cont(path_score, 0.98e0) FROM ({PATH_SCORES}))
SELECT *, greatest(rule_spoofed, forest_spoofed) AS spoofed
FROM (
    SELECT receiver_id, time, sym_mean, cn0_mean, path_score, {RULE_FLAG} AS rule_spoofed,
           {flag_sql("path_score > (FROM history)")} AS forest_spoofed
    FROM ({EPOCH_FEATURES_FROM_LOGS})
    JOIN ({_path_scores_sql(vectors(LOG_READINGS))}) USING (receiver_id, time)
)"""

AUTOENCODER_INPUTS = scaled_vectors_sql(
    f"""
    SELECT receiver_id, time,
           features || [rule_spoofed, greatest(rule_spoofed, forest_spoofed)] AS features
    FROM ({VECTORS})
    JOIN ({RULE_FLAGS}) USING (receiver_id, time)
    JOIN ({STORED_FOREST_SCORES}) USING (receiver_id, time)""",
    "avg(x)",
    "stddev_pop(x)",
)
