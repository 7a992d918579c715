"""DuckDB SQL for the snapshot and storage plans."""

from ranktide.plans.common_sql import (
    CALLS_CTE,
    HEADER,
    LINES_CTE,
    RECORDS_CTE,
    SERIES_KEY,
    records,
)

_VALUE_COLUMNS = """position::DOUBLE AS position, clicks, impressions, ctr::DOUBLE AS ctr,
       period_start, period_end, checked_at"""

SNAPSHOT_READ = f"""
WITH {RECORDS_CTE}
SELECT file_path, line_no, run_date, {SERIES_KEY}, volume, {_VALUE_COLUMNS} FROM records"""

SNAPSHOT_QUARANTINE = f"""
WITH {RECORDS_CTE}
SELECT file_path, line_no,
       CASE WHEN lines.run_date IS NULL THEN 'bad_name' WHEN content = '' THEN 'blank'
            WHEN fields.domain IS NULL THEN 'bad_layout' ELSE 'bad_value' END AS reason,
       line
FROM lines ANTI JOIN records USING (file_path, line_no) LEFT JOIN fields USING (file_path, line_no)
WHERE content <> '{HEADER}'"""

SNAPSHOT_CATALOG = f"""
WITH {RECORDS_CTE}
SELECT file_path, lines.run_date, min(checked_at)::DATE AS snapshot_date, count(*) AS line_count,
       count(checked_at) AS record_count,
       count(DISTINCT ({SERIES_KEY})) FILTER (checked_at IS NOT NULL) AS series_count,
       min(checked_at) AS first_check, max(checked_at) AS last_check
FROM lines LEFT JOIN records USING (file_path, line_no)
GROUP BY 1, 2"""

SNAPSHOT_LAYOUT_UPGRADE = f"""
WITH {LINES_CTE},
old_lines AS (
    FROM lines WHERE file_path IN (
        SELECT file_path FROM lines
        WHERE line_no = 1 AND content = '{HEADER.replace("volume,", "")}'
    )
),
{records("old_lines", with_volume=False)}
SELECT run_date, {SERIES_KEY}, volume, {_VALUE_COLUMNS}
FROM (SELECT * REPLACE (ctr * 100 AS ctr) FROM records)"""

FACTS_INGEST = """
SELECT date,
       CASE WHEN impressions <= 0 THEN 'no_impressions' WHEN position IS NULL THEN 'no_position'
            WHEN position < 1 THEN 'bad_position'
            WHEN clicks NOT BETWEEN 0 AND impressions THEN 'bad_clicks'
            ELSE 'accepted' END AS verdict,
       count(*) AS fact_rows, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, max(loaded_at) AS last_loaded_at
FROM search_facts GROUP BY 1, 2"""

HISTORY_LOAD = f"""
WITH {RECORDS_CTE}
SELECT {SERIES_KEY}, volume, {_VALUE_COLUMNS}, run_date FROM rankings ANTI JOIN records USING (run_date)
UNION ALL SELECT {SERIES_KEY}, volume, {_VALUE_COLUMNS}, run_date FROM records"""

HISTORY_UPSERT = f"""
WITH {RECORDS_CTE},
candidates AS (
    SELECT {SERIES_KEY}, run_date, position, clicks, impressions, checked_at, false AS incoming
    FROM rankings
    UNION ALL SELECT {SERIES_KEY}, run_date, position, clicks, impressions, checked_at, true
    FROM records
)
SELECT {SERIES_KEY}, run_date, position::DOUBLE AS position, clicks, impressions, checked_at,
       CASE WHEN bool_and(incoming) OVER (PARTITION BY {SERIES_KEY}, run_date) THEN 'inserted'
            WHEN incoming THEN 'updated' ELSE 'kept' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY {SERIES_KEY}, run_date
    ORDER BY checked_at DESC, incoming DESC, position, impressions DESC, clicks DESC
) = 1"""

HISTORY_EXPORT = f"SELECT {SERIES_KEY}, {_VALUE_COLUMNS} FROM rankings"

API_USAGE_UPDATE = f"""
WITH {CALLS_CTE},
counted AS (
    SELECT checked_at::DATE AS date, count(*) AS api_calls,
           count(*) FILTER (status <> 'error') AS successful_calls,
           count(*) FILTER (status = 'error') AS failed_calls
    FROM calls GROUP BY 1
)
SELECT *, 'lookups' AS source FROM counted
UNION ALL SELECT *, 'stored' FROM api_usage ANTI JOIN counted USING (date)"""
