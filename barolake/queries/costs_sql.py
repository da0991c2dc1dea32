"""What :mod:`barolake.queries.costs` returns, in DuckDB SQL."""

from barolake.queries.shared_sql import BOTH_FEEDS

_COST_SUM = "coalesce(sum(cost), 0)::DECIMAL(28, 6)"
_CATEGORY_POSITION = (
    "list_position(['storage', 'orchestration', 'cluster', 'others'], category)"
)

COST_CSV_SCAN = """
SELECT usage_date, resource_type, cost::VARCHAR::DECIMAL(28, 6) AS cost FROM cost_lines
"""

COST_NORMALIZE = f"""
SELECT usage_date, resource_type, cost, category,
    if(resource_type IS NULL, 'no_type', if(category IS NULL, 'unmapped', 'mapped')) AS status
FROM ({COST_CSV_SCAN}) LEFT JOIN resource_categories USING (resource_type)
"""

_MAPPED_LINES = f"SELECT usage_date, category, cost FROM ({COST_NORMALIZE}) WHERE status != 'unmapped'"

COST_PERIOD_FILTER = (
    f"{_MAPPED_LINES} AND usage_date BETWEEN '2025-10-01' AND '2025-12-14'"
)
COST_EXCLUDE_CATEGORY = f"{COST_PERIOD_FILTER} AND category != 'cluster'"
COST_RUNNING_FILTER = (
    f"{_MAPPED_LINES} AND usage_date BETWEEN '2025-12-15' AND '2026-01-09'"
)

_VIEWS = {
    "total": _MAPPED_LINES,
    "development": COST_PERIOD_FILTER,
    "development_no_cluster": COST_EXCLUDE_CATEGORY,
    "running": COST_RUNNING_FILTER,
}

COST_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, usage_date, category, {_CATEGORY_POSITION} AS category_position,
            {_COST_SUM} AS cost, round(sum({_COST_SUM}) OVER (), 2)::DECIMAL(28, 2) AS view_total
        FROM ({view_sql}) GROUP BY usage_date, category"""
    for name, view_sql in _VIEWS.items()
)

_VIEWS_WITH_UNMAPPED = _VIEWS | {
    "unmapped": f"SELECT cost FROM ({COST_NORMALIZE}) WHERE status = 'unmapped'"
}

COST_TOTALS = "SELECT " + ", ".join(
    f"(SELECT round({_COST_SUM}, 2)::DECIMAL(28, 2) FROM ({view_sql})) AS {name}_cost"
    for name, view_sql in _VIEWS_WITH_UNMAPPED.items()
)

COST_MONTHLY_TREND = f"""
WITH months AS (
    SELECT coalesce(category, 'unmapped') AS category,
        date_trunc('month', usage_date)::DATE AS month, count(*) AS lines, {_COST_SUM} AS cost
    FROM ({COST_NORMALIZE}) WHERE usage_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, (m.cost - earlier.cost)::DECIMAL(28, 6) AS cost_change,
    sum(m.cost) OVER (PARTITION BY m.category ORDER BY m.month)::DECIMAL(28, 6) AS running_cost
FROM months m
LEFT JOIN months earlier
    ON earlier.category = m.category AND earlier.month = m.month - INTERVAL 1 MONTH
"""

COST_PER_RECORD = f"""
SELECT day, coalesce(billed, 0)::DECIMAL(28, 6) AS cost, coalesce(ingested, 0) AS records,
    1000 * coalesce(billed, 0)::DOUBLE / ingested AS cost_per_thousand
FROM (SELECT usage_date AS day, {_COST_SUM} AS billed FROM ({COST_CSV_SCAN}) GROUP BY 1)
FULL JOIN (SELECT try_cast(ingested_at AS TIMESTAMP)::DATE AS day, count(*) AS ingested
           FROM {BOTH_FEEDS} GROUP BY 1) USING (day)
WHERE day IS NOT NULL
"""

DAILY_COST_BY_CATEGORY = f"""
SELECT usage_date, category, {_COST_SUM} AS cost FROM ({_MAPPED_LINES}) GROUP BY ALL
"""

COST_CATEGORY_ORDER = f"""
SELECT *, {_CATEGORY_POSITION} AS category_position FROM ({DAILY_COST_BY_CATEGORY})
ORDER BY usage_date, category_position
"""

STRICT_CATEGORY_MAP = f"""
SELECT resource_type, category, status = 'unmapped' AS fails_strict,
    count(*) AS lines, {_COST_SUM} AS cost
FROM ({COST_NORMALIZE})
GROUP BY ALL
"""
