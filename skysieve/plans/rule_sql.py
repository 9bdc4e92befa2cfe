"""DuckDB reference queries for the jobs in ``rule``."""

from skysieve.plans.features_sql import CROSS_CHANNEL_STATS
from skysieve.plans.shared_sql import COMPLETE_READINGS, flag_sql, smoothed_flag_sql

_SYM_THRESHOLD = "quantile_cont(abs(ec - lc), 0.98e0)"
_CN0_THRESHOLD = "quantile_cont(cn0, 0.98e0)"

# Flags an epoch if either of its two means exceeds its threshold from the stored observations.
RULE_FLAG = flag_sql(
    f"sym_mean > (SELECT {_SYM_THRESHOLD} FROM ({COMPLETE_READINGS}))"
    f" OR cn0_mean > (SELECT {_CN0_THRESHOLD} FROM ({COMPLETE_READINGS}))"
)

RULE_THRESHOLDS = f"""
WITH readings AS ({COMPLETE_READINGS})
SELECT 'corr_symmetry' AS quantity, count(ec - lc) AS n_values, {_SYM_THRESHOLD} AS threshold
FROM readings
UNION ALL SELECT 'cn0', count(cn0), {_CN0_THRESHOLD} FROM readings"""

RULE_FLAGS = f"""
SELECT receiver_id, time, sym_mean, cn0_mean, {RULE_FLAG} AS rule_spoofed
FROM ({CROSS_CHANNEL_STATS})"""

RULE_FLAGS_PER_RECEIVER = f"""
SELECT receiver_id, time, sym_mean, cn0_mean, sym_cut, cn0_cut,
       {flag_sql("sym_mean > sym_cut OR cn0_mean > cn0_cut")} AS rule_spoofed
FROM ({CROSS_CHANNEL_STATS}) JOIN (
    SELECT receiver_id, {_SYM_THRESHOLD} AS sym_cut, {_CN0_THRESHOLD} AS cn0_cut
    FROM ({COMPLETE_READINGS}) GROUP BY receiver_id
) USING (receiver_id)"""

SMOOTHED_RULE_ALARMS = f"""
SELECT receiver_id, time, rule_spoofed, {smoothed_flag_sql("rule_spoofed")} AS spoofed FROM ({RULE_FLAGS})"""

FLAGGED_OBSERVATIONS = f"""
SELECT readings.* FROM ({COMPLETE_READINGS}) AS readings JOIN ({RULE_FLAGS}) USING (receiver_id, time)
WHERE rule_spoofed = 1"""

FLAGGED_SPREAD = f"""
SELECT receiver_id, time, cn0_std, range_std
FROM ({SMOOTHED_RULE_ALARMS}) JOIN ({CROSS_CHANNEL_STATS}) USING (receiver_id, time)
WHERE spoofed = 1 ORDER BY time, receiver_id LIMIT 10"""

CROSS_SATELLITE_CONSISTENCY = f"""
SELECT receiver_id, rule_spoofed, count(*) AS n_epochs,
       avg(cn0_std) AS cn0_spread, avg(range_std) AS range_spread,
       avg(doppler_std) AS doppler_spread, avg(tcd_std) AS tcd_spread
FROM ({RULE_FLAGS}) JOIN ({CROSS_CHANNEL_STATS}) USING (receiver_id, time) GROUP BY ALL"""

SATELLITE_PROFILES = f"""
SELECT prn, count(*) AS n_rows, count(DISTINCT receiver_id) AS n_receivers,
       count(*) FILTER (rule_spoofed = 1) AS n_flagged_rows,
       avg(cn0) AS cn0_mean, stddev_samp(cn0) AS cn0_std,
       avg(abs(ec - lc)) AS sym_mean, stddev_samp(abs(ec - lc)) AS sym_std
FROM ({COMPLETE_READINGS}) JOIN ({RULE_FLAGS}) USING (receiver_id, time) WHERE prn > 0 GROUP BY prn"""
