"""DuckDB reference queries for the watchlist and collector plans."""

from ranktide.plans.common_sql import (
    CALLS_CTE,
    ENTRIES_CTE,
    MOVE_COLUMNS,
    NEWEST_RUN_CTE,
    OUTCOMES_CTE,
    PERIODS_CTE,
    POSITIONS_CTE,
    RECORDS_CTE,
    SERIES_KEY,
    STATUS_EXPR,
    divide_half_up,
)

WATCHLIST_LOAD = f"""
WITH {ENTRIES_CTE}
SELECT store_id, store_no, keyword_no, {SERIES_KEY}, volume
FROM entries
JOIN (SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_no FROM store_configs)
USING (store_id)"""

WATCHLIST_COUNTS = """
SELECT store_id, coalesce(domain, '') AS domain, coalesce(country, '') AS country,
       coalesce(len(keywords), 0) AS keywords, count(*) OVER () AS total_stores,
       (sum(coalesce(len(keywords), 0)) OVER ())::BIGINT AS total_keywords
FROM store_configs"""

WATCHLIST_VALIDATE = f"""
WITH {ENTRIES_CTE}
SELECT store_id, 0 AS keyword_no, 'bad_domain' AS problem FROM store_configs
WHERE NOT regexp_matches(coalesce(domain, ''), '(?s)^sc-domain:.')
UNION ALL SELECT store_id, 0, 'bad_country' FROM store_configs
WHERE NOT regexp_full_match(coalesce(country, ''), '[a-z][a-z][a-z]')
UNION ALL SELECT store_id, 0, 'no_keywords' FROM store_configs WHERE coalesce(len(keywords), 0) = 0
UNION ALL SELECT store_id, keyword_no, 'blank_keyword' FROM entries
WHERE regexp_full_match(keyword, ' *')
UNION ALL SELECT store_id, keyword_no, 'bad_volume' FROM elements
WHERE element.volume IS NULL OR element.volume < 0
UNION ALL SELECT store_id, keyword_no, 'repeated_entry' FROM entries
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY store_id, keyword_no) > 1"""

COLLECT_SNAPSHOT = f"""
WITH {OUTCOMES_CTE}, {NEWEST_RUN_CTE}
SELECT {SERIES_KEY}, volume, position::DOUBLE AS position, clicks, impressions,
       {divide_half_up("100 * clicks", "impressions", 2)}::DOUBLE AS ctr,
       run_date - 10 AS period_start, run_date - 3 AS period_end, checked_at
FROM outcomes SEMI JOIN newest_run USING (run_id)
WHERE status = 'ok'"""

COLLECT_FROM_RESPONSES = f"""
WITH {CALLS_CTE}
SELECT run_date, {SERIES_KEY}, volume, written_position::DOUBLE AS position, clicks, impressions,
       written_ctr::DOUBLE AS ctr, run_date - 10 AS period_start, run_date - 3 AS period_end,
       checked_at
FROM calls WHERE status = 'ok'"""

COLLECT_APPEND_TO_DAY = f"""
WITH {RECORDS_CTE}, {CALLS_CTE},
afterwards AS (
    SELECT run_date, {SERIES_KEY}, 0 AS added FROM records
    UNION ALL SELECT run_date, {SERIES_KEY}, 1 FROM calls WHERE status = 'ok'
)
SELECT run_date, sum(copies - added)::BIGINT AS rows_before, sum(added)::BIGINT AS rows_added,
       sum(copies)::BIGINT AS rows_after, count(*) AS series_count,
       count(*) FILTER (copies > 1) AS repeated_series
FROM (SELECT run_date, {SERIES_KEY}, count(*) AS copies, sum(added) AS added
      FROM afterwards GROUP BY ALL)
GROUP BY run_date"""

COLLECT_RESUME = f"""
WITH {ENTRIES_CTE}, {PERIODS_CTE}, {CALLS_CTE}, {NEWEST_RUN_CTE},
stored AS (
    FROM calls SEMI JOIN newest_run USING (run_id) WHERE status <> 'error'
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY checked_at DESC, lookup_id DESC) = 1
)
SELECT {SERIES_KEY}, 'stored' AS source, status, written_position::DOUBLE AS position, clicks,
       impressions
FROM stored SEMI JOIN tracked USING ({SERIES_KEY})
UNION ALL
SELECT {SERIES_KEY}, 'fresh', if(position IS NULL, 'no_data', 'ok'), position::DOUBLE, clicks,
       impressions
FROM tracked ANTI JOIN stored USING ({SERIES_KEY})
LEFT JOIN (FROM periods SEMI JOIN newest_run USING (run_date)) USING ({SERIES_KEY})"""

COLLECT_BACKFILL = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, run_date, store_id, keyword_no, {SERIES_KEY}, volume, status, error,
       if(status = 'ok', position::DOUBLE, NULL) AS position,
       if(status = 'ok', clicks, NULL) AS clicks,
       if(status = 'ok', impressions, NULL) AS impressions,
       if(status = 'ok', ctr::DOUBLE, NULL) AS ctr
FROM outcomes"""

COLLECT_RUN_SUMMARY = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, run_date, count(*) FILTER (status = 'ok') AS with_data,
       count(*) FILTER (status = 'no_data') AS no_data,
       count(*) FILTER (status = 'error') AS errors, count(status) AS total_checked
FROM check_runs LEFT JOIN outcomes USING (run_id, run_date)
GROUP BY run_id, run_date"""

COLLECT_DAILY_USAGE = f"""
WITH {OUTCOMES_CTE}
SELECT checked_at::DATE AS date, count(*) AS calls, count(*) FILTER (status <> 'error') AS success,
       count(*) FILTER (status = 'error') AS failed,
       {divide_half_up("100 * count(*)", "1200", 1)}::DOUBLE AS quota_used, 1200 - count(*) AS remaining
FROM outcomes GROUP BY 1"""

COLLECT_THEN_DIFF = f"""
WITH {OUTCOMES_CTE}, {NEWEST_RUN_CTE}, {POSITIONS_CTE},
collected AS (
    SELECT DISTINCT {SERIES_KEY}, position AS new_pos
    FROM outcomes SEMI JOIN newest_run USING (run_id) WHERE status = 'ok'
),
earlier AS (
    SELECT {SERIES_KEY}, position AS old_pos FROM positions
    WHERE run_date = (SELECT max(run_date) FROM rankings
                      WHERE run_date < (SELECT run_date FROM newest_run))
)
SELECT {SERIES_KEY}, {STATUS_EXPR} AS status, {MOVE_COLUMNS}
FROM earlier FULL JOIN collected USING ({SERIES_KEY})
WHERE coalesce(abs(earlier.old_pos - collected.new_pos) >= 1, true)"""

DECODE_RESPONSES = f"""
WITH {CALLS_CTE}
SELECT lookup_id, run_id, {SERIES_KEY}, status, error, position, clicks, impressions, ctr FROM calls"""

STORE_LOOKUP_FAILURES = f"""
WITH {NEWEST_RUN_CTE}
SELECT domain, if(error SIMILAR TO '(?s)status [0-9][0-9][0-9]:.*', error[8:10], 'other') AS code,
       count(DISTINCT (run_id, keyword, country)) AS failed_lookups,
       count(DISTINCT run_id) AS run_count, min(run_date) AS first_date, max(run_date) AS last_date,
       bool_or(run_id = (SELECT run_id FROM newest_run)) AS ongoing
FROM fetch_errors JOIN check_runs USING (run_id)
GROUP BY 1, 2"""

QUOTA_LOOKUP_PLAN = f"""
WITH {ENTRIES_CTE},
seen AS (SELECT {SERIES_KEY}, max(checked_at) AS last_seen FROM rankings GROUP BY ALL),
queue AS (
    SELECT *, row_number() OVER (ORDER BY last_seen NULLS FIRST, volume DESC, {SERIES_KEY}) - 1 AS ahead
    FROM tracked LEFT JOIN seen USING ({SERIES_KEY})
)
SELECT {SERIES_KEY}, volume, last_seen, ahead // 1200 + 1 AS day_no, ahead % 1200 + 1 AS slot
FROM queue"""

COLLECT_MISSES = f"""
WITH {OUTCOMES_CTE}, {NEWEST_RUN_CTE}
SELECT store_id, keyword_no, {SERIES_KEY}, volume, status, error
FROM outcomes SEMI JOIN newest_run USING (run_id)
WHERE status <> 'ok'"""
