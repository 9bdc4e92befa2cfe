"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from skysieve.plans.features_sql import CHANNEL_DIFFERENCES, ROLLING_CHANNEL_STATS
from skysieve.plans.ingest_sql import VALIDATED_LINES
from skysieve.plans.shared_sql import COMPLETE_READINGS, MEASURE_LIST

HOURLY_COMPLETENESS = f"""
SELECT receiver_id, time - (time % 3600 + 3600) % 3600 AS hour_start, count(*) AS n_rows,
       count(DISTINCT time) AS n_epochs, count(DISTINCT time) FILTER (is_complete) AS n_complete,
       max(floor(epoch(received_at))::BIGINT - time) AS max_delay_s
FROM observations
LEFT JOIN (SELECT DISTINCT receiver_id, time, true AS is_complete FROM ({COMPLETE_READINGS}))
    USING (receiver_id, time)
WHERE time IS NOT NULL GROUP BY ALL"""

CHANNEL_FEATURES = f"""
SELECT * FROM ({CHANNEL_DIFFERENCES})
JOIN ({ROLLING_CHANNEL_STATS}) USING (receiver_id, time, channel)"""

CURRENT_READINGS = f"""
SELECT receiver_id, time, channel, {MEASURE_LIST}, file_id
FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY receiver_id, time, channel ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
) = 1"""
