"""DuckDB SQL for the plans that compute exact metrics over search facts."""

from ranktide.plans.common_sql import (
    ENTRIES_CTE,
    LATEST_CHECK_CTE,
    NEWEST_RUN_CTE,
    PERIODS_CTE,
    SERIES_KEY,
    USABLE_FACTS_CTE,
    divide_half_up,
    mean_position,
)

PERIOD_METRICS_ALL_QUERIES = f"""
WITH {PERIODS_CTE}
SELECT * REPLACE (position::DOUBLE AS position, ctr::DOUBLE AS ctr) FROM periods"""

LATE_FACT_RESTATEMENT = f"""
WITH {ENTRIES_CTE}, {USABLE_FACTS_CTE}
SELECT run_id, {SERIES_KEY}, count(*) FILTER (loaded_at > checked_at) AS late_rows,
       coalesce(sum(impressions) FILTER (loaded_at <= checked_at), 0)::BIGINT AS impressions_then,
       {mean_position("loaded_at <= checked_at")}::DOUBLE AS position_then,
       sum(impressions)::BIGINT AS impressions_now, {mean_position()}::DOUBLE AS position_now
FROM usable SEMI JOIN tracked USING ({SERIES_KEY})
JOIN check_runs ON date BETWEEN run_date - 10 AND run_date - 3
GROUP BY run_id, {SERIES_KEY} HAVING late_rows > 0"""

FACT_ARRIVAL_LAGS = f"""
WITH {USABLE_FACTS_CTE},
lagged AS (SELECT domain, (loaded_at::DATE - date)::INT AS days_late, impressions FROM usable)
SELECT domain, days_late, count(*) AS fact_rows, sum(impressions)::BIGINT AS impressions,
       (SELECT sum(if(f.days_late <= l.days_late, f.impressions, 0)) / sum(f.impressions)
        FROM lagged f WHERE f.domain = l.domain) AS share_arrived
FROM lagged l GROUP BY domain, days_late"""

DAILY_ROLLING_POSITION = f"""
WITH {ENTRIES_CTE}, {USABLE_FACTS_CTE},
seen AS (SELECT DISTINCT {SERIES_KEY}, date AS today FROM usable SEMI JOIN tracked USING ({SERIES_KEY}))
SELECT {SERIES_KEY}, today AS date, (sum(impressions) FILTER (date = today))::BIGINT AS impressions,
       {mean_position("date = today")}::DOUBLE AS position,
       sum(impressions)::BIGINT AS rolling_impressions,
       {mean_position()}::DOUBLE AS rolling_position
FROM seen JOIN usable USING ({SERIES_KEY})
WHERE date BETWEEN today - 7 AND today
GROUP BY {SERIES_KEY}, today"""

UNTRACKED_QUERIES = f"""
WITH {ENTRIES_CTE}, {PERIODS_CTE}, {NEWEST_RUN_CTE},
markets AS (
    SELECT coalesce(domain, '') AS domain, coalesce(country, '') AS country FROM store_configs
)
SELECT domain, country,
       row_number() OVER (PARTITION BY domain, country ORDER BY impressions DESC, keyword) AS place,
       keyword, impressions, clicks, position::DOUBLE AS position
FROM periods SEMI JOIN newest_run USING (run_date) SEMI JOIN markets USING (domain, country)
ANTI JOIN tracked USING ({SERIES_KEY})
QUALIFY place <= 20"""

WATCHLIST_COVERAGE = f"""
WITH {ENTRIES_CTE}, {USABLE_FACTS_CTE},
kinds AS (
    SELECT *, CASE
        WHEN keyword IS NULL THEN 'withheld'
        WHEN EXISTS (FROM tracked t WHERE t.domain = u.domain AND t.keyword = u.keyword
                                      AND t.country = u.country) THEN 'tracked'
        WHEN EXISTS (FROM tracked t WHERE t.domain = u.domain AND t.keyword = u.keyword)
            THEN 'other_country'
        ELSE 'untracked' END AS kind
    FROM usable u
)
SELECT domain, kind, count(DISTINCT keyword) AS queries, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       sum(impressions) / sum(sum(impressions)) OVER (PARTITION BY domain) AS impression_share
FROM kinds GROUP BY domain, kind"""

DEVICE_POSITION_GAPS = f"""
WITH {ENTRIES_CTE}, {USABLE_FACTS_CTE}, {NEWEST_RUN_CTE},
devices AS (
    SELECT {SERIES_KEY}, device, sum(impressions)::BIGINT AS shown, {mean_position()} AS mean
    FROM usable SEMI JOIN tracked USING ({SERIES_KEY})
    JOIN newest_run ON date BETWEEN run_date - 10 AND run_date - 3
    GROUP BY {SERIES_KEY}, device
)
SELECT {SERIES_KEY}, m.shown AS mobile_impressions, d.shown AS desktop_impressions,
       m.mean::DOUBLE AS mobile_position, d.mean::DOUBLE AS desktop_position,
       (d.mean - m.mean)::DOUBLE AS gap
FROM devices m JOIN devices d USING ({SERIES_KEY})
WHERE m.device = 'MOBILE' AND d.device = 'DESKTOP' AND abs(d.mean - m.mean) >= 1"""

TRAFFIC_ROLLUP = f"""
WITH {USABLE_FACTS_CTE}
SELECT CASE WHEN week IS NOT NULL THEN 'week' WHEN country IS NOT NULL THEN 'country'
            WHEN domain IS NOT NULL THEN 'domain' ELSE 'all' END AS level,
       domain, country, week, count(DISTINCT keyword) AS queries,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum((position * 100)::HUGEINT * impressions) / (100 * sum(impressions)) AS position,
       sum(clicks) / sum(impressions) AS ctr
FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM usable)
GROUP BY ROLLUP (domain, country, week) HAVING count(*) > 0"""

CLICK_OPPORTUNITIES = f"""
WITH {ENTRIES_CTE}, {LATEST_CHECK_CTE},
kept AS (
    SELECT {SERIES_KEY}, position, clicks, impressions FROM latest WHERE impressions > 0
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES_KEY} ORDER BY position, impressions DESC, clicks DESC
    ) = 1
),
targets AS (
    SELECT domain, sum(clicks) AS top_clicks, sum(impressions) AS top_impressions
    FROM kept WHERE position <= 10 GROUP BY domain
),
gains AS (
    SELECT *, top_clicks * impressions - clicks * top_impressions AS lack,
           {divide_half_up("volume * lack", "top_impressions * impressions", 0)}::BIGINT AS extra_clicks
    FROM kept JOIN targets USING (domain) JOIN tracked USING ({SERIES_KEY})
    WHERE position > 10 AND volume > 0 AND lack > 0
)
SELECT {SERIES_KEY}, position::DOUBLE AS position, volume, top_clicks / top_impressions AS target_ctr,
       extra_clicks, rank() OVER (PARTITION BY domain ORDER BY extra_clicks DESC) AS place
FROM gains"""
