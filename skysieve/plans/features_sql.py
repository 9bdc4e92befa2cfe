"""DuckDB reference queries for the jobs in ``features``."""

from skysieve.plans.ingest_sql import LOG_READINGS
from skysieve.plans.shared_sql import (
    CHANNEL_ARRAYS,
    COMPLETE_READINGS,
    MEASURE_LIST,
    READINGS,
    SNAPSHOT,
    STATISTIC_LIST,
    STATISTICS,
    VECTORS,
    flag_sql,
    packed_features_sql,
    scaled_vectors_sql,
)

_DIFFERENCES = """
    carrier_doppler_hz - lag(carrier_doppler_hz) OVER series AS doppler_diff,
    (carrier_doppler_hz - lag(carrier_doppler_hz) OVER series)
        - (lag(carrier_doppler_hz) OVER series - lag(carrier_doppler_hz, 2) OVER series)
        AS doppler_diff2,
    pseudorange_m - lag(pseudorange_m) OVER series AS range_diff,
    carrier_phase - lag(carrier_phase) OVER series AS phase_diff"""

_SIGNAL_FORMULAS = {
    "corr_symmetry": "abs(ec - lc)",
    "ec_pc_diff": "abs(ec - pc)",
    "lc_pc_diff": "abs(lc - pc)",
    "power_ratio": "pip / nullif(pqp + 1e-6, 0)",
    "power_total": "pip + pqp",
    "power_log_ratio": "ln(nullif(greatest(pip / nullif(pqp + 1e-6, 0) + 1e-6, 0), 0))",
    "time_gap": "rx_time - tow",
    "ec_ratio": "ec / nullif(pc + 1e-6, 0)",
    "lc_ratio": "lc / nullif(pc + 1e-6, 0)",
}
_SIGNALS = ", ".join(
    f"CASE WHEN isfinite({formula}) THEN {formula} END AS {name}"
    for name, formula in _SIGNAL_FORMULAS.items()
)

SIGNAL_FEATURES = (
    f"SELECT receiver_id, time, channel, {_SIGNALS} FROM ({COMPLETE_READINGS})"
)

CHANNEL_DIFFERENCES = f"""
SELECT receiver_id, time, channel, {_DIFFERENCES} FROM ({COMPLETE_READINGS})
WINDOW series AS (PARTITION BY receiver_id, channel ORDER BY time)"""

ROLLING_CHANNEL_STATS = f"""
SELECT receiver_id, time, channel,
       CASE WHEN count(pseudorange_m) OVER five = 5
            THEN avg(pseudorange_m) OVER five END AS range_roll_mean,
       CASE WHEN count(pseudorange_m) OVER five = 5
            THEN stddev_samp(pseudorange_m) OVER five END AS range_roll_std,
       CASE WHEN count(carrier_doppler_hz) OVER five = 5
            THEN stddev_samp(carrier_doppler_hz) OVER five END AS doppler_roll_std
FROM ({COMPLETE_READINGS})
WINDOW five AS (PARTITION BY receiver_id, channel ORDER BY time ROWS 4 PRECEDING)"""

JUMP_FLAGS = f"""
SELECT receiver_id, time, channel,
       {flag_sql("abs(range_diff) > 3 * range_roll_std")} AS range_jump,
       {flag_sql("abs(doppler_diff) > 3 * doppler_roll_std")} AS doppler_jump,
       {flag_sql("abs(range_diff) > 2 * range_roll_std")} AS range_jump_k2,
       {flag_sql("abs(doppler_diff) > 2 * doppler_roll_std")} AS doppler_jump_k2
FROM ({CHANNEL_DIFFERENCES}) JOIN ({ROLLING_CHANNEL_STATS}) USING (receiver_id, time, channel)"""

SATELLITE_DIFFERENCES = f"""
SELECT receiver_id, prn, time, channel, lag(time) OVER series AS previous_time, {_DIFFERENCES}
FROM (
    SELECT * FROM ({COMPLETE_READINGS}) WHERE prn > 0
    QUALIFY channel = min(channel) OVER (PARTITION BY receiver_id, time, prn)
)
WINDOW series AS (PARTITION BY receiver_id, prn ORDER BY time)"""

_ENRICHED_LIST = f"""{MEASURE_LIST}, doppler_diff, doppler_diff2, range_diff, phase_diff,
    range_roll_mean, range_roll_std, doppler_roll_std, range_jump, doppler_jump,
    {", ".join(_SIGNAL_FORMULAS)}"""

ENRICHED_OBSERVATIONS = f"""
SELECT receiver_id, time, channel, {_ENRICHED_LIST}
FROM ({COMPLETE_READINGS})
JOIN ({CHANNEL_DIFFERENCES}) USING (receiver_id, time, channel)
JOIN ({ROLLING_CHANNEL_STATS}) USING (receiver_id, time, channel)
JOIN ({JUMP_FLAGS}) USING (receiver_id, time, channel)
JOIN ({SIGNAL_FEATURES}) USING (receiver_id, time, channel)"""

PIVOTED_CHANNELS = f"""
SELECT receiver_id, time, {CHANNEL_ARRAYS}
FROM ({READINGS}) WHERE time IS NOT NULL GROUP BY receiver_id, time"""

CROSS_CHANNEL_STATS = f"""
SELECT receiver_id, time, {STATISTICS} FROM ({COMPLETE_READINGS}) GROUP BY receiver_id, time"""

EPOCH_FEATURES = packed_features_sql(READINGS)

EPOCH_FEATURES_FROM_LOGS = packed_features_sql(LOG_READINGS)

SNAPSHOT_VECTORS = (
    f"SELECT receiver_id, time, {SNAPSHOT} AS snapshot FROM ({EPOCH_FEATURES})"
)

EXTENDED_FEATURE_MATRIX = f"""
SELECT receiver_id, time, [coalesce(x, 0) FOR x IN channels || {STATISTIC_LIST}] AS features
FROM (
    SELECT receiver_id, time, flatten(list([{_ENRICHED_LIST}] ORDER BY channel)) AS channels
    FROM ({ENRICHED_OBSERVATIONS}) GROUP BY receiver_id, time
) JOIN ({CROSS_CHANNEL_STATS}) USING (receiver_id, time)"""

ROBUST_SCALED_FEATURES = scaled_vectors_sql(
    VECTORS,
    "quantile_cont(x, 0.5e0)",
    "quantile_cont(x, 0.75e0) - quantile_cont(x, 0.25e0)",
)

STANDARD_SCALED_FEATURES = scaled_vectors_sql(VECTORS, "avg(x)", "stddev_pop(x)")

SLIDING_SEQUENCES = f"""
SELECT receiver_id, time,
       min(time) OVER twenty AS first_time, max(time) OVER twenty AS last_time,
       list(features) OVER twenty AS vectors
FROM ({STANDARD_SCALED_FEATURES})
WINDOW twenty AS (
    PARTITION BY receiver_id ORDER BY time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER twenty = 20"""
