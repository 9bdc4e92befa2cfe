"""DuckDB reference queries for the jobs in ``ingest``."""

from skysieve.plans.shared_sql import (
    COMPLETE_READINGS,
    FINITE_MEASURES,
    MEASURE_LIST,
    READINGS,
    packed_features_sql,
)
from skysieve.schema import LOG_COLUMNS, LOG_MEASURES, MEASURES

_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _field_sql(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _parse_double_sql(name: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({_field_sql(name)}, '{_DECIMAL}')
          AND isfinite(try_cast({_field_sql(name)} AS DOUBLE))
         THEN try_cast({_field_sql(name)} AS DOUBLE) END AS {name.lower()}"""


_FILES = rf"""
SELECT *, CASE WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
               WHEN list_sort([n FOR n IN header IF n IN {LOG_COLUMNS}]) = {sorted(LOG_COLUMNS)}
               THEN 'ok' ELSE 'bad_header' END AS status
FROM (
    SELECT *, [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header
    FROM (
        SELECT file_id, receiver_id, uploaded_at,
               [line
                FOR line IN string_split_regex(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n')
                IF trim(line, ' ') != ''] AS lines
        FROM log_files
    )
)"""

VALIDATED_LINES = f"""
SELECT file_id, receiver_id, uploaded_at, line_no,
       CASE WHEN len(cells) != len(header) THEN 'bad_fields'
            WHEN NOT regexp_full_match({_field_sql("time")}, '[0-9]{{1,18}}') THEN 'bad_time'
            WHEN NOT regexp_full_match({_field_sql("channel")}, '(ch)?[0-7]') THEN 'bad_channel'
            ELSE 'accepted' END AS verdict,
       try_cast({_field_sql("time")} AS BIGINT) AS time,
       try_cast(replace({_field_sql("channel")}, 'ch', '') AS INT) AS channel,
       CASE WHEN regexp_full_match({_field_sql("PRN")}, '[0-9]{{1,9}}')
            THEN try_cast({_field_sql("PRN")} AS INT) END AS prn,
       {", ".join(map(_parse_double_sql, LOG_MEASURES[1:]))}
FROM (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
    FROM (
        SELECT file_id, receiver_id, uploaded_at, header,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM ({_FILES}) WHERE status = 'ok'
    ) WHERE line_no > 1
)"""

LOG_READINGS = f"""
SELECT file_id, receiver_id, time, channel, {MEASURE_LIST}
FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'"""

LOG_FILE_ACCOUNTS = f"""
SELECT file_id, files.receiver_id, status, greatest(len(lines) - 1, 0) AS n_lines,
       count(*) FILTER (verdict = 'bad_fields') AS n_bad_fields,
       count(*) FILTER (verdict = 'bad_time') AS n_bad_time,
       count(*) FILTER (verdict = 'bad_channel') AS n_bad_channel,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       coalesce(sum({" + ".join(f"({name} IS NULL)::INT" for name in MEASURES)})
                FILTER (verdict = 'accepted'), 0)::BIGINT AS n_null_measures
FROM ({_FILES}) AS files LEFT JOIN ({VALIDATED_LINES}) USING (file_id) GROUP BY ALL"""

_LATEST_CORRECTIONS = f"""
SELECT receiver_id, time, channel, prn, {FINITE_MEASURES}, correction_id
FROM corrections WHERE time IS NOT NULL AND channel BETWEEN 0 AND 7
QUALIFY row_number() OVER (
    PARTITION BY receiver_id, time, channel ORDER BY received_at DESC, correction_id DESC
) = 1"""

MERGED_OBSERVATIONS = f"""
SELECT *, NULL::BIGINT AS correction_id
FROM ({READINGS}) ANTI JOIN ({_LATEST_CORRECTIONS}) USING (receiver_id, time, channel)
UNION ALL ({_LATEST_CORRECTIONS})"""

REFRESHED_EPOCH_FEATURES = f"""
SELECT receiver_id, time,
       CASE WHEN was_complete IS NULL THEN 'inserted'
            WHEN is_named THEN 'updated' ELSE 'kept' END AS outcome,
       features.* EXCLUDE (receiver_id, time)
FROM ({packed_features_sql(MERGED_OBSERVATIONS)}) AS features
LEFT JOIN (SELECT DISTINCT receiver_id, time, true AS was_complete FROM ({COMPLETE_READINGS}))
    USING (receiver_id, time)
LEFT JOIN (SELECT DISTINCT receiver_id, time, true AS is_named FROM ({_LATEST_CORRECTIONS}))
    USING (receiver_id, time)"""
