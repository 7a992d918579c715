"""DuckDB SQL for the expected contents of the streaming tables after all input is processed."""

from ranktide.plans.common_sql import (
    CALLS_CTE,
    ENTRIES_CTE,
    PERIODS_CTE,
    RECORDS_CTE,
    SERIES_KEY,
    STATUS_EXPR,
    divide_half_up,
)

_CHECKS_CTE = f"""
checks AS (
    SELECT {SERIES_KEY}, checked_at, min(position) AS new_pos,
           row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY checked_at) AS check_no
    FROM rankings GROUP BY {SERIES_KEY}, checked_at
)"""

STREAM_PERIOD_METRICS = f"""
WITH {ENTRIES_CTE}, {PERIODS_CTE}
SELECT run_date, {SERIES_KEY}, position::DOUBLE AS position, clicks, impressions, ctr::DOUBLE AS ctr
FROM periods SEMI JOIN tracked USING ({SERIES_KEY})"""

STREAM_SNAPSHOTS_TO_HISTORY = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT run_date, {SERIES_KEY}, volume, position::DOUBLE AS position, clicks, impressions,
       ctr::DOUBLE AS ctr, period_start, period_end, checked_at
FROM records"""

STREAM_CURRENT_POSITIONS = f"""
WITH {_CHECKS_CTE},
moves AS (
    SELECT *, lag(new_pos) OVER (PARTITION BY {SERIES_KEY} ORDER BY check_no) AS old_pos
    FROM checks QUALIFY check_no = count(*) OVER (PARTITION BY {SERIES_KEY})
)
SELECT {SERIES_KEY}, checked_at, new_pos::DOUBLE AS position, old_pos::DOUBLE AS previous_position,
       (old_pos - new_pos)::DOUBLE AS change, {STATUS_EXPR} AS status
FROM moves"""

STREAM_MOVE_ALERTS = f"""
WITH RECURSIVE {_CHECKS_CTE},
walk AS (
    SELECT *, new_pos AS old_pos FROM checks WHERE check_no = 1
    UNION ALL
    SELECT checks.*, if(abs(walk.new_pos - walk.old_pos) >= 3, walk.new_pos, walk.old_pos)
    FROM walk JOIN checks USING ({SERIES_KEY}) WHERE checks.check_no = walk.check_no + 1
)
SELECT {SERIES_KEY}, checked_at, old_pos::DOUBLE AS baseline, new_pos::DOUBLE AS position,
       (old_pos - new_pos)::DOUBLE AS change
FROM walk WHERE abs(new_pos - old_pos) >= 3"""

STREAM_QUOTA_USAGE = f"""
WITH {CALLS_CTE}
SELECT checked_at::DATE AS date, count(*) AS calls, count(*) FILTER (status <> 'error') AS success,
       count(*) FILTER (status = 'error') AS failed,
       {divide_half_up("100 * count(*)", "1200", 1)}::DOUBLE AS quota_used, 1200 - count(*) AS remaining
FROM calls GROUP BY 1"""

STREAM_ERROR_BURSTS = f"""
WITH {CALLS_CTE},
failures AS (
    SELECT *, checked_at - lag(checked_at) OVER (PARTITION BY domain ORDER BY checked_at) AS pause
    FROM calls WHERE status = 'error'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
                  OVER (PARTITION BY domain ORDER BY checked_at) AS burst
    FROM failures
)
SELECT domain, min(checked_at) AS first_at, max(checked_at) AS last_at, count(*) AS failures,
       count(DISTINCT keyword) AS keywords
FROM numbered GROUP BY domain, burst HAVING count(*) >= 3"""

STREAM_FAILURE_RECOVERY = f"""
WITH {CALLS_CTE}
SELECT lookup_id, {SERIES_KEY}, checked_at AS failed_at,
       (SELECT min(s.checked_at) FROM calls s
        WHERE s.status <> 'error' AND s.domain = f.domain AND s.keyword = f.keyword
          AND s.country = f.country AND s.checked_at > f.checked_at
          AND s.checked_at <= f.checked_at + INTERVAL 96 HOUR) AS recovered_at
FROM calls f WHERE status = 'error'"""
