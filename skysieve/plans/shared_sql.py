"""DuckDB SQL fragments shared by the reference queries.

The SQL modules define each job's expected output as simply as possible. They are not optimized for
scale and share no code with the Spark plans. The tests compare the two implementations.
"""

from skysieve.schema import CHANNELS, MEASURES, REAL_MEASURES

MEASURE_LIST = ", ".join(MEASURES)
FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in REAL_MEASURES
)
READINGS = (
    f"SELECT receiver_id, time, channel, prn, {FINITE_MEASURES} FROM observations"
)

STATISTICS = """
    avg(cn0) AS cn0_mean, stddev_samp(cn0) AS cn0_std,
    avg(pseudorange_m) AS range_mean, stddev_samp(pseudorange_m) AS range_std,
    avg(carrier_doppler_hz) AS doppler_mean, stddev_samp(carrier_doppler_hz) AS doppler_std,
    avg(tcd) AS tcd_mean, stddev_samp(tcd) AS tcd_std,
    avg(abs(ec - lc)) AS sym_mean, stddev_samp(abs(ec - lc)) AS sym_std"""
STATISTIC_LIST = """[cn0_mean, cn0_std, range_mean, range_std, doppler_mean, doppler_std,
    tcd_mean, tcd_std, sym_mean, sym_std]"""

CHANNEL_ARRAYS = ", ".join(
    "["
    + ", ".join(
        f"max(CASE WHEN channel = {channel} THEN {m}::DOUBLE END)" for m in MEASURES
    )
    + f"] AS ch{channel}"
    for channel in CHANNELS
)
SNAPSHOT = "ch0 || ch1 || ch2 || ch3 || ch4 || ch5 || ch6 || ch7"


def complete_readings_sql(readings_query: str) -> str:
    """Build a query that keeps only the readings that belong to complete epochs."""
    return f"""
    SELECT * FROM ({readings_query}) SEMI JOIN (
        SELECT receiver_id, time FROM ({readings_query}) GROUP BY ALL
        HAVING count(*) = 8 AND count(DISTINCT channel) FILTER (channel BETWEEN 0 AND 7) = 8
    ) USING (receiver_id, time)"""


def packed_features_sql(readings_query: str) -> str:
    """Build a query for each complete epoch's per-channel arrays and ten statistics."""
    return f"""
    SELECT receiver_id, time, {CHANNEL_ARRAYS}, {STATISTICS}
    FROM ({complete_readings_sql(readings_query)}) GROUP BY receiver_id, time"""


def vectors(readings_query: str) -> str:
    """Build a query for each complete epoch's vector of 114 features, filling nulls with 0."""
    return f"""
    SELECT receiver_id, time, [coalesce(x, 0) FOR x IN {SNAPSHOT} || {STATISTIC_LIST}] AS features
    FROM ({packed_features_sql(readings_query)})"""


def scaled_vectors_sql(vectors_query: str, center_expr: str, scale_expr: str) -> str:
    """Build a query that centers and scales each feature using aggregates over its values ``x``."""
    return f"""
    WITH cells AS (
        SELECT receiver_id, time, unnest(features) AS x, generate_subscripts(features, 1) AS i
        FROM ({vectors_query})
    ), fitted AS (SELECT i, {center_expr} AS centre, {scale_expr} AS spread FROM cells GROUP BY i)
    SELECT receiver_id, time,
           list((x - centre) / CASE WHEN spread = 0 THEN 1 ELSE spread END ORDER BY i) AS features
    FROM cells JOIN fitted USING (i) GROUP BY receiver_id, time"""


def flag_sql(condition: str) -> str:
    """Build an expression that is 1 when ``condition`` is true and 0 otherwise."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def smoothed_flag_sql(flag_expr: str) -> str:
    """Build a per-receiver rolling max over a centered five-epoch window (0 for partial windows)."""
    window = "OVER (PARTITION BY receiver_id ORDER BY time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
    return f"CASE WHEN count(*) {window} = 5 THEN max({flag_expr}) {window} ELSE 0 END"


def summary_stats_sql(expr: str) -> str:
    """Build aggregates for the mean, sample standard deviation, min, quartiles and max."""
    return f"""
    avg({expr}) AS mean_value, stddev_samp({expr}) AS std_value, min({expr}) AS min_value,
    quantile_cont({expr}, 0.25e0) AS p25, quantile_cont({expr}, 0.5e0) AS p50,
    quantile_cont({expr}, 0.75e0) AS p75, max({expr}) AS max_value"""


COMPLETE_READINGS = complete_readings_sql(READINGS)
VECTORS = vectors(READINGS)
