"""DuckDB reference queries for the rule-based jobs in ``injection``."""

from skysieve.plans.rule_sql import RULE_FLAG
from skysieve.plans.shared_sql import READINGS, STATISTICS, complete_readings_sql


def _sum_finite_sql(offset_col: str) -> str:
    return f"sum({offset_col}) FILTER (isfinite({offset_col})) AS {offset_col}"


INJECTED_READINGS = f"""
WITH covered AS (
    SELECT receiver_id, time, 1 AS injected, {_sum_finite_sql("cn0_offset")}, {_sum_finite_sql("ec_offset")},
           {_sum_finite_sql("range_offset")}, {_sum_finite_sql("doppler_offset")}
    FROM (SELECT DISTINCT receiver_id, time FROM observations)
    JOIN injection_plans USING (receiver_id)
    WHERE time BETWEEN start_time AND end_time GROUP BY receiver_id, time
)
SELECT readings.* REPLACE (
           cn0 + coalesce(cn0_offset, 0) AS cn0,
           ec + coalesce(ec_offset, 0) AS ec,
           pseudorange_m + coalesce(range_offset, 0) AS pseudorange_m,
           carrier_doppler_hz + coalesce(doppler_offset, 0) AS carrier_doppler_hz
       ),
       coalesce(injected, 0) AS injected
FROM ({READINGS}) AS readings LEFT JOIN covered USING (receiver_id, time)"""

INJECTION_PLAN_HITS = f"""
WITH epochs AS (
    SELECT receiver_id, time, {RULE_FLAG} AS hit
    FROM (
        SELECT receiver_id, time, {STATISTICS}
        FROM ({complete_readings_sql(INJECTED_READINGS)}) GROUP BY receiver_id, time
    )
)
SELECT plan_id, count(time) AS n_epochs, count(*) FILTER (hit = 1) AS n_hit,
       count(*) FILTER (hit = 0) AS n_missed, min(time) FILTER (hit = 1) AS first_hit_time
FROM injection_plans AS plans
LEFT JOIN epochs ON epochs.receiver_id = plans.receiver_id AND time BETWEEN start_time AND end_time
GROUP BY plan_id"""
