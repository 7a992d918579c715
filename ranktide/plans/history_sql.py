"""DuckDB reference queries for the ranking history plans."""

from ranktide.plans.common_sql import (
    MOVE_COLUMNS,
    POSITIONS_CTE,
    SERIES_KEY,
    STEPS_CTE,
    USABLE_FACTS_CTE,
    divide_half_up,
    mean_position,
)

LATEST_RUN_RANKINGS = f"""
SELECT {SERIES_KEY}, run_date, position::DOUBLE AS position, clicks, impressions, ctr::DOUBLE AS ctr,
       checked_at, count(*) OVER (PARTITION BY {SERIES_KEY}) AS copies
FROM rankings WHERE run_date = (SELECT max(run_date) FROM rankings)
QUALIFY row_number() OVER (
    PARTITION BY {SERIES_KEY}
    ORDER BY checked_at DESC, position, impressions DESC, clicks DESC, ctr DESC
) = 1"""

HISTORY_RECENCY_MOVES = f"""
SELECT {SERIES_KEY}, row_number() OVER newest AS recency, checked_at, position::DOUBLE AS position,
       (lead(position) OVER newest)::DOUBLE AS previous_position,
       (lead(position) OVER newest - position)::DOUBLE AS change
FROM rankings WINDOW newest AS (PARTITION BY {SERIES_KEY} ORDER BY checked_at DESC, position)"""

RANKINGS_AS_OF_MONTH_END = f"""
SELECT month_end, {SERIES_KEY}, position::DOUBLE AS position, checked_at,
       (month_end - checked_at::DATE)::INT AS age_days
FROM rankings
JOIN (SELECT DISTINCT last_day(checked_at) AS month_end FROM rankings)
ON checked_at::DATE <= month_end
QUALIFY row_number() OVER (
    PARTITION BY month_end, {SERIES_KEY} ORDER BY checked_at DESC, position
) = 1"""

HISTORY_AUDIT = f"""
SELECT run_date, count(*) AS row_count, count(DISTINCT ({SERIES_KEY})) AS series_count,
       count(DISTINCT checked_at) AS check_times,
       count(*) - count(DISTINCT rankings) AS exact_repeats,
       count(*) FILTER (position < 1) AS bad_position,
       count(*) FILTER (impressions < 1 OR clicks NOT BETWEEN 0 AND impressions) AS bad_counts,
       count(*) FILTER (
           impressions > 0
           AND abs((ctr * 1000000)::HUGEINT * impressions - clicks::HUGEINT * 1000000)
               > impressions::HUGEINT * 100
       ) AS bad_ctr,
       count(*) FILTER (period_start <> run_date - 10 OR period_end <> run_date - 3) AS bad_period
FROM rankings GROUP BY run_date"""

HISTORY_RECONCILE = f"""
WITH {USABLE_FACTS_CTE},
stored AS (
    SELECT {SERIES_KEY}, period_start, period_end, position AS kept FROM rankings
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES_KEY}, period_start, period_end ORDER BY checked_at DESC, position
    ) = 1
),
recomputed AS (
    SELECT {SERIES_KEY}, period_start, period_end, {mean_position()} AS found
    FROM stored JOIN usable USING ({SERIES_KEY})
    WHERE date BETWEEN period_start AND period_end
    GROUP BY {SERIES_KEY}, period_start, period_end
)
SELECT {SERIES_KEY}, period_start, period_end, if(found IS NULL, 'no_facts', 'differs') AS finding,
       kept::DOUBLE AS stored_position, found::DOUBLE AS fact_position,
       (kept - found)::DOUBLE AS difference
FROM stored LEFT JOIN recomputed USING ({SERIES_KEY}, period_start, period_end)
WHERE found IS NULL OR abs(kept - found) >= 1"""

STORE_OVERVIEW_BY_RUN = f"""
WITH {POSITIONS_CTE},
totals AS (
    SELECT domain, run_date, count(*) AS keywords, count(*) FILTER (position <= 10) AS top_ten,
           {divide_half_up("sum(position) * 100", "100 * count(*)", 2)} AS mean,
           sum(impressions)::BIGINT AS total_impr, sum(clicks)::BIGINT AS total_clicks
    FROM positions GROUP BY domain, run_date
)
SELECT domain, run_date, keywords, top_ten, mean::DOUBLE AS avg_pos, total_impr, total_clicks,
       (lag(mean) OVER (PARTITION BY domain ORDER BY run_date) - mean)::DOUBLE AS avg_pos_change
FROM totals"""

STORE_TOP_MOVERS = f"""
WITH {POSITIONS_CTE},
moves AS (
    SELECT {SERIES_KEY}, o.position AS old_pos, n.position AS new_pos, old_pos - new_pos AS gain
    FROM positions o JOIN positions n USING ({SERIES_KEY})
    WHERE n.run_date = (SELECT max(run_date) FROM rankings)
      AND o.run_date = (SELECT max(run_date) FROM run_dates WHERE run_date <= n.run_date - 28)
)
SELECT domain, if(gain > 0, 'improved', 'declined') AS direction,
       row_number() OVER (PARTITION BY domain, gain > 0 ORDER BY abs(gain) DESC, keyword, country)
           AS place,
       keyword, country, {MOVE_COLUMNS}
FROM moves WHERE abs(gain) >= 1 QUALIFY place <= 5"""

STORE_WIDE_DROPS = f"""
WITH {STEPS_CTE}
SELECT domain, run_date, previous_date, count(*) AS matched,
       count(*) FILTER (change <= -1) AS declined,
       median((change * 100)::BIGINT) / 100 AS median_change
FROM steps WHERE change IS NOT NULL
GROUP BY domain, run_date, previous_date HAVING count(*) >= 5 AND median_change <= -1"""

KEYWORD_TREND_SLOPES = f"""
WITH {POSITIONS_CTE},
points AS (
    SELECT {SERIES_KEY}, (position * 100)::HUGEINT AS y,
           (run_date - min(run_date) OVER earlier)::HUGEINT AS x,
           abs(y - lag(y) OVER earlier) AS step
    FROM positions WINDOW earlier AS (PARTITION BY {SERIES_KEY} ORDER BY run_date)
)
SELECT {SERIES_KEY}, count(*) AS checks, avg(y) / 100 AS mean_position,
       7 * (count(*) * sum(x * y) - sum(x) * sum(y))
           / nullif(100 * (count(*) * sum(x * x) - sum(x) * sum(x)), 0) AS weekly_slope,
       avg(step) / 100 AS mean_move
FROM points GROUP BY {SERIES_KEY}"""

KEYWORD_UNUSUAL_MOVES = f"""
WITH {STEPS_CTE},
usual AS (
    SELECT {SERIES_KEY}, count(change) AS moves, sum(abs(change)) AS total FROM steps
    WHERE run_date < (SELECT max(run_date) FROM rankings) GROUP BY ALL
)
SELECT {SERIES_KEY}, run_date, {MOVE_COLUMNS}, {divide_half_up("total * 100", "moves * 100", 2)}::DOUBLE AS usual_move
FROM steps JOIN usual USING ({SERIES_KEY})
WHERE run_date = (SELECT max(run_date) FROM rankings) AND moves >= 5
  AND abs(steps.change) >= 1 AND abs(steps.change) * moves >= 3 * total"""

TOP_TEN_SPELLS = f"""
WITH {POSITIONS_CTE},
inside AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY run_no) AS spell
    FROM positions JOIN run_dates USING (run_date) WHERE position <= 10
),
spells AS (
    SELECT {SERIES_KEY}, min(run_date) AS first_date, max(run_date) AS last_date,
           count(*) AS run_count, min(position)::DOUBLE AS best_position
    FROM inside GROUP BY {SERIES_KEY}, spell
)
SELECT spells.*, CASE WHEN next_date IS NULL THEN 'ongoing'
                      WHEN position IS NULL THEN 'gone' ELSE 'declined' END AS ended_by
FROM spells JOIN run_dates ON run_date = last_date
LEFT JOIN (SELECT {SERIES_KEY}, run_date AS next_date, position FROM positions)
USING ({SERIES_KEY}, next_date)"""


def _build_band_expr(position_column: str) -> str:
    return f"""CASE WHEN {position_column} <= 3 THEN 'top3' WHEN {position_column} <= 10 THEN 'top10'
            WHEN {position_column} > 10 THEN 'beyond' ELSE 'absent' END"""


POSITION_BAND_TRANSITIONS = f"""
WITH {STEPS_CTE},
counts AS (
    SELECT run_date, {_build_band_expr("old_pos")} AS from_band, {_build_band_expr("new_pos")} AS to_band,
           count(*) AS series_count
    FROM steps GROUP BY ALL
)
SELECT *, series_count / sum(series_count) OVER (PARTITION BY run_date, from_band) AS share
FROM counts"""
