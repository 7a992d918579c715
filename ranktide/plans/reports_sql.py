"""DuckDB SQL for the reports and saved queries."""

from ranktide.plans.common import (
    BUNDLE_PATTERN,
    MAIN_KEYWORD,
    MAIN_STORE,
    REPORT_DAY,
    TREND_PATTERN,
)
from ranktide.plans.common_sql import (
    ENTRIES_CTE,
    LATEST_CHECK_CTE,
    SERIES_KEY,
    divide_half_up,
    format_one_decimal,
)

_STORE_EXPR = "domain[11:] AS store"
_POSITION_EXPR = f"{format_one_decimal('position')} AS pos"
_CTR_EXPR = f"{format_one_decimal('ctr * 100')} || '%' AS ctr"
_DATE_EXPR = "checked_at::DATE AS date"
_LOWERCASE_KEYWORD_EXPR = (
    "translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_MAIN_SERIES_PREDICATE = f"domain = '{MAIN_STORE}' AND keyword = '{MAIN_KEYWORD}'"

REPORT_LATEST_RANKINGS = f"""
WITH {LATEST_CHECK_CTE}
SELECT {_STORE_EXPR}, keyword, {_POSITION_EXPR}, impressions AS impr, clicks, {_CTR_EXPR}, {_DATE_EXPR},
       rank() OVER (ORDER BY position) AS place
FROM latest"""

REPORT_POSITION_CHANGES = f"""
WITH moves AS (
    SELECT *, lead(position) OVER newest AS earlier, abs(position - earlier) AS distance
    FROM rankings WINDOW newest AS (PARTITION BY {SERIES_KEY} ORDER BY checked_at DESC, position)
    QUALIFY row_number() OVER newest = 1
)
SELECT {_STORE_EXPR}, keyword, {format_one_decimal("position")} AS "current",
       {format_one_decimal("earlier")} AS previous,
       CASE WHEN earlier IS NULL THEN 'NEW'
            WHEN position < earlier THEN '↑ ' || {format_one_decimal("distance")}
            WHEN position > earlier THEN '↓ ' || {format_one_decimal("distance")}
            ELSE '→ 0' END AS change,
       {_DATE_EXPR}, rank() OVER (ORDER BY coalesce(distance, 999) DESC) AS place
FROM moves"""

REPORT_BEST_PERFORMERS = f"""
WITH {LATEST_CHECK_CTE}
SELECT row_number() OVER (ORDER BY position, {SERIES_KEY}, impressions, clicks, ctr) AS place,
       {_STORE_EXPR}, keyword, {_POSITION_EXPR}, impressions, clicks, {_CTR_EXPR}
FROM latest QUALIFY place <= 10"""

REPORT_WORST_PERFORMERS = f"""
WITH {LATEST_CHECK_CTE}
SELECT {_STORE_EXPR}, keyword, {_POSITION_EXPR}, impressions, clicks,
       rank() OVER (ORDER BY position DESC) AS place
FROM latest WHERE position > 10"""

REPORT_KEYWORD_TRENDS = f"""
SELECT row_number() OVER (ORDER BY checked_at DESC, {SERIES_KEY}, position, impressions, clicks, ctr)
           AS place,
       {_DATE_EXPR}, {_STORE_EXPR}, {_POSITION_EXPR}, impressions, clicks, {_CTR_EXPR}
FROM rankings WHERE {_LOWERCASE_KEYWORD_EXPR} LIKE '%{TREND_PATTERN.lower()}%' QUALIFY place <= 20"""

REPORT_STORE_OVERVIEW = f"""
WITH {LATEST_CHECK_CTE}
SELECT {_STORE_EXPR}, count(*) AS keywords,
       {divide_half_up("sum(position) * 100", "100 * count(*)", 1)}::VARCHAR AS avg_pos,
       {format_one_decimal("min(position)")} AS best_pos, {format_one_decimal("max(position)")} AS worst_pos,
       sum(impressions)::BIGINT AS total_impr, sum(clicks)::BIGINT AS total_clicks,
       {divide_half_up("sum(ctr) * 1000000", "10000 * count(*)", 1)} || '%' AS avg_ctr,
       rank() OVER (ORDER BY (sum(position) * 100)::HUGEINT * 1000000000000000000 // count(*))
           AS place
FROM latest GROUP BY domain"""

REPORT_API_QUOTA = f"""
SELECT date, api_calls AS calls, successful_calls AS success, failed_calls AS failed,
       {divide_half_up("100 * api_calls", "1200", 1)} || '%' AS quota_used, 1200 - api_calls AS remaining
FROM api_usage WHERE date >= DATE '{REPORT_DAY}' - 7"""

REPORT_NO_DATA_KEYWORDS = f"""
WITH {ENTRIES_CTE}, {LATEST_CHECK_CTE}
SELECT store_id, keyword_no, {SERIES_KEY}, volume, last_seen
FROM entries ANTI JOIN latest USING ({SERIES_KEY})
LEFT JOIN (SELECT {SERIES_KEY}, max(checked_at) AS last_seen FROM rankings GROUP BY ALL)
USING ({SERIES_KEY})"""

REPORT_BUNDLE = f"""
WITH {ENTRIES_CTE}, {LATEST_CHECK_CTE}
SELECT 1 AS report_no, 'latest_rankings' AS report, count(*) AS row_count FROM latest
UNION ALL SELECT 2, 'position_changes', count(DISTINCT ({SERIES_KEY})) FROM rankings
UNION ALL SELECT 3, 'best_performers', least(count(*), 10) FROM latest
UNION ALL SELECT 4, 'worst_performers', count(*) FROM latest WHERE position > 10
UNION ALL SELECT 5, 'keyword_trends', least(count(*), 20) FROM rankings
WHERE contains({_LOWERCASE_KEYWORD_EXPR}, '{BUNDLE_PATTERN}')
UNION ALL SELECT 6, 'store_overview', count(DISTINCT domain) FROM latest
UNION ALL SELECT 7, 'api_quota', count(*) FROM api_usage WHERE date >= DATE '{REPORT_DAY}' - 7
UNION ALL SELECT 8, 'no_data_keywords', count(*) FROM entries ANTI JOIN latest USING ({SERIES_KEY})
UNION ALL SELECT 9, 'export', count(*) FROM rankings"""

SAVED_RECENT_CHECKS = f"""
SELECT row_number() OVER (ORDER BY checked_at DESC, {SERIES_KEY}, position, impressions) AS place,
       domain, keyword, position::DOUBLE AS position, impressions, checked_at
FROM rankings QUALIFY place <= 10"""

SAVED_KEYWORD_HISTORY = f"""
SELECT keyword, position::DOUBLE AS position, impressions, checked_at
FROM rankings WHERE {_MAIN_SERIES_PREDICATE}"""

SAVED_STORE_RANKINGS = f"""
WITH {LATEST_CHECK_CTE}
SELECT keyword, position::DOUBLE AS position, clicks, impressions, ctr::DOUBLE AS ctr
FROM latest WHERE domain = '{MAIN_STORE}'"""

SAVED_POSITION_TREND = f"""
SELECT {_DATE_EXPR}, keyword, position::DOUBLE AS position, impressions
FROM rankings WHERE {_MAIN_SERIES_PREDICATE}"""
