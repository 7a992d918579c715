"""Shared SQL fragments for the DuckDB reference queries, which expect one view per input table.

The queries define each result as directly as possible, using range joins, all-pairs joins and
unpartitioned windows. They are a specification to test against and share no logic with the Spark code.
"""

SERIES_KEY = "domain, keyword, country"


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the exact decimal ratio of two integers, rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    unscaled_value = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"(({unscaled_value})::DECIMAL(24, 0) * {10**-scale:.{scale}f})"


def mean_position(predicate: str = "true") -> str:
    """Build an aggregate for the impression-weighted mean position of rows matching ``predicate``."""
    return divide_half_up(
        f"sum((position * 100)::HUGEINT * impressions) FILTER ({predicate})",
        f"100 * sum(impressions) FILTER ({predicate})",
        2,
    )


def format_one_decimal(expr: str) -> str:
    """Build SQL that formats a decimal as a string with one decimal place for reports."""
    return f"round({expr}, 1)::DECIMAL(38, 1)::VARCHAR"


ENTRIES_CTE = """
elements AS (
    SELECT store_id, generate_subscripts(keywords, 1)::INT AS keyword_no,
           coalesce(domain, '') AS domain, coalesce(country, '') AS country,
           unnest(keywords) AS element
    FROM store_configs
),
entries AS (
    SELECT store_id, keyword_no, domain, coalesce(element.keyword, '') AS keyword, country,
           coalesce(element.volume, 0) AS volume
    FROM elements
),
tracked AS (SELECT domain, keyword, country, max(volume) AS volume FROM entries GROUP BY ALL)"""

USABLE_FACTS_CTE = "usable AS (SELECT * FROM search_facts WHERE position IS NOT NULL AND impressions > 0)"

NEWEST_RUN_CTE = (
    "newest_run AS (FROM check_runs ORDER BY checked_at DESC, run_id DESC LIMIT 1)"
)

PERIODS_CTE = f"""
{USABLE_FACTS_CTE},
periods AS (
    SELECT run_date, {SERIES_KEY}, {mean_position()} AS position,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
           {divide_half_up("sum(clicks)", "sum(impressions)", 6)} AS ctr,
           count(DISTINCT date) AS days_seen
    FROM usable
    JOIN (SELECT DISTINCT run_date FROM check_runs) ON date BETWEEN run_date - 10 AND run_date - 3
    WHERE keyword IS NOT NULL
    GROUP BY run_date, {SERIES_KEY}
)"""

OUTCOMES_CTE = f"""
{ENTRIES_CTE},
{PERIODS_CTE},
messages AS (SELECT run_id, {SERIES_KEY}, min(error) AS error FROM fetch_errors GROUP BY ALL),
outcomes AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'error'
                   WHEN position IS NOT NULL THEN 'ok' ELSE 'no_data' END AS status
    FROM (FROM entries, check_runs)
    LEFT JOIN periods USING (run_date, {SERIES_KEY})
    LEFT JOIN messages USING (run_id, {SERIES_KEY})
)"""


def _build_first_metric_expr(metric: str, sql_type: str) -> str:
    return f"CASE WHEN status = 'ok' THEN coalesce((digits ->> '$.rows[0].{metric}')::{sql_type}, 0) END"


_NUMERIC_METRICS_PREDICATE = " AND ".join(
    f"coalesce(json_type(item, '$.{metric}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    for metric in ("clicks", "impressions", "ctr", "position")
)

# DuckDB parses JSON numbers as doubles, so "digits" quotes position and ctr to preserve precision.
CALLS_CTE = rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
           regexp_replace(doc, '("(?:position|ctr)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
               AS digits
    FROM (SELECT DISTINCT * FROM lookup_responses)
),
classed AS (
    SELECT *, CASE
        WHEN error IS NOT NULL OR doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'error'
        WHEN coalesce(json_type(doc, '$.rows'), 'NULL') = 'NULL' THEN 'no_data'
        WHEN json_type(doc, '$.rows') <> 'ARRAY' THEN 'error'
        WHEN json_array_length(doc, '$.rows') = 0 THEN 'no_data'
        WHEN json_array_length(doc, '$.rows') = len(list_filter(
            json_extract(doc, '$.rows[*]'),
            lambda item: json_type(item) = 'OBJECT' AND {_NUMERIC_METRICS_PREDICATE})) THEN 'ok'
        ELSE 'error' END AS status
    FROM documents
),
calls AS (
    SELECT * EXCLUDE (body, doc, digits),
           {_build_first_metric_expr("position", "DOUBLE")} AS position,
           trunc({_build_first_metric_expr("clicks", "DECIMAL(38, 18)")})::BIGINT AS clicks,
           trunc({_build_first_metric_expr("impressions", "DECIMAL(38, 18)")})::BIGINT AS impressions,
           {_build_first_metric_expr("ctr", "DOUBLE")} AS ctr,
           round({_build_first_metric_expr("position", "DECIMAL(38, 26)")}, 2) AS written_position,
           round({_build_first_metric_expr("ctr", "DECIMAL(38, 26)")}, 4) * 100 AS written_ctr
    FROM classed
)"""

HEADER = (
    "domain,keyword,country,volume,position,clicks,impressions,ctr,"
    "period_start,period_end,checked_at"
)

LINES_CTE = r"""
lines AS (
    SELECT *, regexp_replace(line, '\r$', '') AS content,
           try_cast(regexp_extract(file_path, 'rankings_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
               AS run_date
    FROM snapshot_lines
)"""


def records(source: str = "lines", with_volume: bool = True) -> str:
    """Build CSV parsing CTEs: ``fields`` (well-formed lines) and ``records`` (valid, typed rows)."""
    columns = [name for name in HEADER.split(",") if with_volume or name != "volume"]
    line_pattern = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(columns))
    unquoted_columns = ", ".join(
        f"""CASE WHEN raw.{name} LIKE '"%' THEN replace(raw.{name}[2:-2], '""', '"')
                 ELSE raw.{name} END AS {name}""" for name in columns
    )
    return rf"""
fields AS (
    SELECT file_path, line_no, run_date, {unquoted_columns}{"" if with_volume else ", '0' AS volume"}
    FROM (SELECT *, regexp_extract(content, '^{line_pattern}$', {columns}) AS raw FROM {source}
          WHERE regexp_full_match(content, '{line_pattern}'))
),
records AS (
    SELECT * FROM (
        SELECT file_path, line_no, run_date, {SERIES_KEY}, try_cast(volume AS BIGINT) AS volume,
               try_cast(position AS DECIMAL(9, 2)) AS position,
               try_cast(clicks AS BIGINT) AS clicks, try_cast(impressions AS BIGINT) AS impressions,
               try_cast(ctr AS DECIMAL(9, 2)) * 0.01 AS ctr,
               try_cast(period_start AS DATE) AS period_start,
               try_cast(period_end AS DATE) AS period_end,
               try_cast(checked_at AS TIMESTAMP) AS checked_at
        FROM fields
        WHERE regexp_full_match(volume, '-?\d{{1,18}}')
          AND regexp_full_match(clicks, '-?\d{{1,18}}')
          AND regexp_full_match(impressions, '-?\d{{1,18}}')
          AND regexp_full_match(position, '-?\d{{1,7}}\.\d\d')
          AND regexp_full_match(ctr, '-?\d{{1,7}}\.\d\d')
          AND regexp_full_match(period_start, '\d{{4}}-\d\d-\d\d')
          AND regexp_full_match(period_end, '\d{{4}}-\d\d-\d\d')
          AND regexp_full_match(checked_at, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    )
    WHERE run_date IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL
      AND checked_at IS NOT NULL
)"""


RECORDS_CTE = f"{LINES_CTE},{records()}"

LATEST_CHECK_CTE = "latest AS (FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings))"

POSITIONS_CTE = f"""
run_dates AS (
    SELECT run_date, row_number() OVER by_date AS run_no,
           lag(run_date) OVER by_date AS previous_date, lead(run_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT run_date FROM rankings) WINDOW by_date AS (ORDER BY run_date)
),
positions AS (
    FROM rankings
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES_KEY}, run_date
        ORDER BY checked_at DESC, position, impressions DESC, clicks DESC, coalesce(volume, 0) DESC
    ) = 1
)"""

STEPS_CTE = f"""
{POSITIONS_CTE},
steps AS (
    SELECT *, old_pos - new_pos AS change
    FROM (SELECT d.run_date, previous_date, {SERIES_KEY}, position AS old_pos
          FROM run_dates d JOIN positions p ON p.run_date = d.previous_date)
    FULL JOIN (SELECT run_date, previous_date, {SERIES_KEY}, position AS new_pos
               FROM run_dates JOIN positions USING (run_date) WHERE previous_date IS NOT NULL)
    USING (run_date, previous_date, {SERIES_KEY})
)"""

STATUS_EXPR = """
CASE WHEN old_pos IS NULL THEN 'new' WHEN new_pos IS NULL THEN 'gone'
     WHEN old_pos > new_pos THEN 'improved' WHEN old_pos < new_pos THEN 'declined'
     ELSE 'unchanged' END"""

MOVE_COLUMNS = """old_pos::DOUBLE AS old_pos, new_pos::DOUBLE AS new_pos,
       (old_pos - new_pos)::DOUBLE AS change"""
