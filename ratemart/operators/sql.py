"""DuckDB SQL equivalents of the reporting queries over the summaries and marts."""

from ratemart.functions.sql import period_totals_sql
from ratemart.plans.sql import ROUTE_DAILY_SQL, ROUTE_RATE_SQL

SUMMARY_BY_DAMAGE_SQL = f"""
SELECT rank() OVER (ORDER BY biz_date, damaged DESC) AS sort_rank, biz_date, province, center, route, damaged
FROM ({ROUTE_DAILY_SQL}) ORDER BY sort_rank
"""

MART_BY_RATE_SQL = f"""
SELECT rank() OVER (ORDER BY biz_date DESC, damage_rate DESC NULLS FIRST) AS sort_rank,
    biz_date, province, center, route, unloaded, damage_rate
FROM ({ROUTE_RATE_SQL}) ORDER BY sort_rank
"""

TOP_ROUTES_DAILY_SQL = f"""
SELECT biz_date, (rank() OVER (PARTITION BY biz_date ORDER BY damage_rate DESC))::INT AS rate_rank,
    province, center, route, unloaded, damaged, damage_rate, change_pct
FROM ({ROUTE_RATE_SQL}) WHERE damage_rate IS NOT NULL QUALIFY rate_rank <= 10
"""

_DAY_COLUMNS = ", ".join(
    f"avg(damage_rate) FILTER (day(biz_date) = {day}) AS day_{day:02d}"
    for day in range(1, 32)
)

MONTHLY_ROUTE_REPORT_SQL = f"""
WITH mart AS (SELECT *, date_trunc('month', biz_date)::DATE AS month_start FROM ({ROUTE_RATE_SQL}))
SELECT month_start, province, center, route, period_unloaded, period_damaged, period_rate, {_DAY_COLUMNS}
FROM mart JOIN ({period_totals_sql("mart", "month_start, route")}) USING (month_start, route)
WHERE center IS NOT NULL AND damage_rate IS NOT NULL GROUP BY ALL
"""
