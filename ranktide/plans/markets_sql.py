"""DuckDB reference queries for the store competition plans."""

from ranktide.plans.common_sql import LATEST_CHECK_CTE

_TERMS_CTE = f"""{LATEST_CHECK_CTE},
terms AS (SELECT keyword, country, domain, min(position) AS position FROM latest GROUP BY ALL)"""

SHARED_KEYWORD_LEADERS = f"""
WITH {_TERMS_CTE}
SELECT keyword, country, count(*) OVER (PARTITION BY keyword, country) AS stores,
       domain AS leader, position::DOUBLE AS leader_position,
       lead(domain) OVER best_first AS runner_up,
       (lead(position) OVER best_first - position)::DOUBLE AS gap
FROM terms WINDOW best_first AS (PARTITION BY keyword, country ORDER BY position, domain)
QUALIFY row_number() OVER best_first = 1 AND stores > 1"""

STORE_OVERLAP_PAIRS = f"""
WITH {_TERMS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY domain) AS size FROM terms)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared,
       count(*) FILTER (a.position < b.position) AS a_ahead,
       count(*) FILTER (b.position < a.position) AS b_ahead,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (keyword, country)
WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size"""

STORE_COMPETITION_GROUPS = """
WITH RECURSIVE
terms AS (SELECT DISTINCT domain, keyword, country FROM rankings),
links AS (
    SELECT DISTINCT a.domain AS via, b.domain AS reached
    FROM terms a JOIN terms b USING (keyword, country)
),
reach AS (
    SELECT via AS domain, reached FROM links
    UNION SELECT domain, links.reached FROM reach JOIN links ON via = reach.reached
)
SELECT domain, min(reached) AS group_domain, count(*) AS group_size FROM reach GROUP BY domain"""
