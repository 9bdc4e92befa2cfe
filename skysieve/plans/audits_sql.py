"""DuckDB reference queries for the jobs in ``audits``."""

from skysieve.plans.shared_sql import (
    COMPLETE_READINGS,
    MEASURE_LIST,
    READINGS,
    SNAPSHOT,
    STATISTIC_LIST,
    summary_stats_sql,
    packed_features_sql,
)
from skysieve.schema import FEATURES, MEASURES

EPOCH_SIZE_COUNTS = """
SELECT n_rows, count(*) AS n_epochs
FROM (SELECT count(*) AS n_rows FROM observations WHERE time IS NOT NULL GROUP BY receiver_id, time)
GROUP BY n_rows"""

KEY_MULTIPLICITY = """
SELECT multiplicity, count(*) AS n_keys
FROM (
    SELECT count(*) AS multiplicity FROM observations
    WHERE time IS NOT NULL AND channel IS NOT NULL GROUP BY receiver_id, time, channel
) GROUP BY multiplicity"""

FAULTY_EPOCHS = """
WITH shared AS (
    SELECT receiver_id, time, list(prn ORDER BY prn) AS prns
    FROM (
        SELECT receiver_id, time, prn FROM observations WHERE prn > 0 AND channel BETWEEN 0 AND 7
        GROUP BY ALL HAVING count(DISTINCT channel) > 1
    ) GROUP BY receiver_id, time
), epochs AS (
    SELECT receiver_id, time, count(*) AS n_rows, list(channel) AS seen,
           count(*) FILTER (channel IS NULL OR channel NOT BETWEEN 0 AND 7) AS n_bad_channel
    FROM observations WHERE time IS NOT NULL GROUP BY receiver_id, time
), judged AS (
    SELECT receiver_id, time, n_rows,
           [c::INT FOR c IN range(8) IF len([s FOR s IN seen IF s = c]) = 0] AS missing_channels,
           [c::INT FOR c IN range(8) IF len([s FOR s IN seen IF s = c]) > 1] AS repeated_channels,
           n_bad_channel, coalesce(prns, []) AS shared_prns
    FROM epochs LEFT JOIN shared USING (receiver_id, time)
)
SELECT * FROM judged
WHERE len(missing_channels) + len(repeated_channels) + len(shared_prns) + n_bad_channel > 0"""

FEATURE_NULL_COUNTS = f"""
WITH cells AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest({SNAPSHOT} || {STATISTIC_LIST}) AS x, time
    FROM ({packed_features_sql(READINGS)})
)
SELECT feature, count(time) FILTER (x IS NULL) AS n_missing
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN cells USING (feature) GROUP BY feature"""

EIGHT_ROW_EPOCHS = f"""
SELECT * FROM ({READINGS}) WHERE time IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY receiver_id, time) = 8"""

STAGE_SHAPES = f"""
WITH epochs AS (
    SELECT row_number() OVER (PARTITION BY receiver_id ORDER BY time) AS place
    FROM (SELECT DISTINCT receiver_id, time FROM ({COMPLETE_READINGS}))
)
SELECT 'raw' AS stage, count(*) AS n_rows, 13 AS n_values FROM observations
UNION ALL SELECT 'eight_row', count(*), 13 FROM ({EIGHT_ROW_EPOCHS})
UNION ALL SELECT 'enriched', count(*), 31 FROM ({COMPLETE_READINGS})
UNION ALL SELECT 'epoch_features', count(*), 114 FROM epochs
UNION ALL SELECT 'sequences', count(*), 2320 FROM epochs WHERE place > 20"""

MEASURE_SUMMARY = f"WITH readings AS ({READINGS}) " + " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count({name}) AS n_values, count(*) - count({name}) AS n_missing,
           {summary_stats_sql(f"{name}::DOUBLE")}
    FROM readings""" for name in MEASURES)

PREVIEW_RECEIVER_LOGS = f"""
SELECT receiver_id,
       row_number() OVER (
           PARTITION BY receiver_id ORDER BY time, channel, {MEASURE_LIST}
       )::INT AS row_no,
       time, channel, {MEASURE_LIST}
FROM ({READINGS}) QUALIFY row_no <= 5"""
