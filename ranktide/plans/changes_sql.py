"""DuckDB reference queries for the comparison plans."""

from datetime import date

from ranktide.plans.common import (
    MAIN_STORE,
    NEW_SNAPSHOT,
    OLD_SNAPSHOT,
    WEEK_OLD_SNAPSHOT,
)
from ranktide.plans.common_sql import (
    ENTRIES_CTE,
    MOVE_COLUMNS,
    POSITIONS_CTE,
    RECORDS_CTE,
    SERIES_KEY,
    STATUS_EXPR,
    STEPS_CTE,
    divide_half_up,
)


def _build_snapshot_ctes(old_date: date = OLD_SNAPSHOT, only: str = "true") -> str:
    return f"""{RECORDS_CTE},
earlier AS (FROM records WHERE run_date = DATE '{old_date}' AND {only}),
later AS (FROM records WHERE run_date = DATE '{NEW_SNAPSHOT}' AND {only})"""


def _build_pair_ctes(
    old_order_by: str, new_order_by: str, keep_later_copies: bool
) -> str:
    return f"""
old_side AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY {old_order_by}) AS copy_no
    FROM earlier QUALIFY copy_no = 1
),
new_side AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY {new_order_by}) AS copy_no
    FROM later QUALIFY copy_no = 1 OR {keep_later_copies}
),
pairs AS (
    SELECT {SERIES_KEY}, o.position AS old_pos, n.position AS new_pos, {STATUS_EXPR} AS status,
           coalesce(if(n.position IS NULL, o.volume, n.volume), 0) AS volume,
           coalesce(n.clicks, o.clicks) AS clicks,
           coalesce(n.impressions, o.impressions) AS impressions, old_pos - new_pos AS gain
    FROM old_side o FULL JOIN new_side n USING ({SERIES_KEY}, copy_no)
)"""


def _build_diff_select(min_change: int, order_by: str) -> str:
    return f"""
SELECT {SERIES_KEY}, status, volume, {MOVE_COLUMNS}, clicks, impressions,
       rank() OVER (PARTITION BY status ORDER BY if(gain IS NULL, -volume, {order_by})) AS place
FROM pairs WHERE gain IS NULL OR abs(gain) >= {min_change}"""


def _build_mean_move_expr(predicate: str) -> str:
    sum_expr = f"sum(abs(gain) * 100) FILTER ({predicate})"
    count_expr = f"100 * count(*) FILTER ({predicate})"
    return f"{divide_half_up(sum_expr, count_expr, 2)}::DOUBLE"


_NEWEST_FIRST_ORDER = (
    "checked_at DESC, position, impressions DESC, clicks DESC, coalesce(volume, 0) DESC"
)
_NEWEST_PAIRS_CTE = _build_pair_ctes(
    _NEWEST_FIRST_ORDER, _NEWEST_FIRST_ORDER, keep_later_copies=False
)
_FILE_PAIRS_CTE = _build_pair_ctes(
    "file_path DESC, line_no DESC", "file_path, line_no", keep_later_copies=True
)

DIFF_SNAPSHOTS = (
    f"WITH {_build_snapshot_ctes()}, {_FILE_PAIRS_CTE} {_build_diff_select(1, '-gain')}"
)

DIFF_LARGE_MOVES_BY_VOLUME = f"""
WITH {_build_snapshot_ctes(WEEK_OLD_SNAPSHOT)}, {_FILE_PAIRS_CTE} {_build_diff_select(3, "-volume")}"""

DIFF_STORE_VERBOSE = f"""
WITH {_build_snapshot_ctes(only=f"domain = '{MAIN_STORE}'")}, {_FILE_PAIRS_CTE} {_build_diff_select(0, "new_pos")}"""

DIFF_NEWEST_CHECKS = f"WITH {_build_snapshot_ctes()}, {_NEWEST_PAIRS_CTE} {_build_diff_select(1, '-gain')}"

DIFF_NEW_KEYWORDS = f"""
WITH {_build_snapshot_ctes()}, {_FILE_PAIRS_CTE}
SELECT {SERIES_KEY}, volume, new_pos::DOUBLE AS position, clicks, impressions
FROM pairs WHERE status = 'new'"""

DIFF_NEW_SERIES = f"""
WITH {_build_snapshot_ctes()}
SELECT {SERIES_KEY}, volume, position::DOUBLE AS position, clicks, impressions
FROM later ANTI JOIN earlier USING ({SERIES_KEY})
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY file_path DESC, line_no DESC) = 1"""

DIFF_GONE_KEYWORDS = f"""
WITH {_build_snapshot_ctes()}, {_FILE_PAIRS_CTE}
SELECT {SERIES_KEY}, volume, old_pos::DOUBLE AS position, clicks, impressions
FROM pairs WHERE status = 'gone'"""

DIFF_SUMMARY = f"""
WITH {_build_snapshot_ctes()}, {_FILE_PAIRS_CTE}
SELECT count(*) FILTER (gain >= 1) AS improved, count(*) FILTER (gain <= -1) AS declined,
       count(*) FILTER (status = 'new') AS new_keywords,
       count(*) FILTER (status = 'gone') AS gone_keywords,
       {_build_mean_move_expr("gain >= 1")} AS avg_improvement, {_build_mean_move_expr("gain <= -1")} AS avg_decline
FROM pairs"""

DIFF_LATEST_RUNS = f"""
WITH {POSITIONS_CTE},
last_run AS (FROM run_dates WHERE next_date IS NULL),
earlier AS (FROM rankings WHERE run_date = (SELECT previous_date FROM last_run)),
later AS (FROM rankings WHERE run_date = (SELECT run_date FROM last_run)),
{_NEWEST_PAIRS_CTE} {_build_diff_select(1, "-gain")}"""

DIFF_ALL_RUNS = f"""
WITH {STEPS_CTE}
SELECT run_date, previous_date, domain, count(*) FILTER (gain >= 1) AS improved,
       count(*) FILTER (gain <= -1) AS declined, count(*) FILTER (abs(gain) < 1) AS steady,
       count(*) FILTER (old_pos IS NULL) AS new_keywords,
       count(*) FILTER (new_pos IS NULL) AS gone_keywords,
       {_build_mean_move_expr("gain >= 1")} AS avg_improvement, {_build_mean_move_expr("gain <= -1")} AS avg_decline
FROM (SELECT *, change AS gain FROM steps)
GROUP BY run_date, previous_date, domain"""

DIFF_GONE_REASONS = f"""
WITH {STEPS_CTE}, {ENTRIES_CTE},
failed AS (SELECT DISTINCT run_date, {SERIES_KEY} FROM fetch_errors JOIN check_runs USING (run_id))
SELECT run_date, previous_date, {SERIES_KEY}, old_pos::DOUBLE AS old_pos,
       CASE WHEN failed.domain IS NOT NULL THEN 'lookup_failed'
            WHEN tracked.domain IS NULL THEN 'untracked' ELSE 'no_data' END AS reason
FROM steps LEFT JOIN failed USING (run_date, {SERIES_KEY}) LEFT JOIN tracked USING ({SERIES_KEY})
WHERE new_pos IS NULL"""

_KEYWORD_PAIRS_CTE = f"""{_build_snapshot_ctes()},
pairs AS (
    SELECT keyword, earlier.position AS old_pos, later.position AS new_pos,
           replace({STATUS_EXPR}, 'gone', 'lost') AS status, abs(old_pos - new_pos) AS distance
    FROM earlier FULL JOIN later USING (keyword)
)"""

COMPARE_BY_KEYWORD = f"""
WITH {_KEYWORD_PAIRS_CTE}
SELECT keyword, status, {MOVE_COLUMNS},
       rank() OVER (PARTITION BY status ORDER BY distance DESC, if(distance > 0, '', keyword))
           AS place
FROM pairs"""

COMPARE_NEW_KEYWORDS = f"""
WITH {_KEYWORD_PAIRS_CTE}
SELECT keyword, new_pos::DOUBLE AS position FROM pairs WHERE status = 'new'"""

COMPARE_LOST_KEYWORDS = f"""
WITH {_KEYWORD_PAIRS_CTE}
SELECT keyword, old_pos::DOUBLE AS position FROM pairs WHERE status = 'lost'"""

COMPARE_SUMMARY = f"""
WITH {_KEYWORD_PAIRS_CTE}
SELECT count(*) FILTER (status = 'improved') AS improved,
       count(*) FILTER (status = 'declined') AS declined,
       count(*) FILTER (status = 'unchanged') AS unchanged,
       count(*) FILTER (status = 'new') AS new_keywords,
       count(*) FILTER (status = 'lost') AS lost_keywords
FROM pairs"""
