"""DuckDB SQL definitions of the warehouse tables."""

from ratemart.functions.sql import (
    DATED_DAMAGE_SQL,
    DATED_VOLUME_SQL,
    REPORTED_DAMAGE_SQL,
    change_sql,
    fill_missing_label_sql,
    period_totals_sql,
    rate_sql,
    ratio_sql,
)

DAMAGE_DETAIL_SQL = f"""
SELECT biz_date, province, center_code, center, route, {fill_missing_label_sql("severity", "bagged", "product_type", "repacked")}
FROM ({DATED_DAMAGE_SQL})
"""

VOLUME_DETAIL_SQL = f"SELECT biz_date, province, center_code, center, route, unloaded FROM ({DATED_VOLUME_SQL})"

APPENDED_VOLUME_SQL = f"""
WITH strict AS (
    SELECT biz_date, province, center_code, center, center || '-' || dest_center AS route, unloaded
    FROM ({DATED_VOLUME_SQL})
)
FROM strict UNION ALL FROM strict WHERE biz_date = '2024-02-29'
"""

ROUTE_DAILY_SQL = f"""
SELECT biz_date, province, center, route, count(*) AS damaged, count(*) FILTER (bagged = '否') AS loose,
    {ratio_sql("loose", "damaged", 100)} AS loose_pct
FROM ({REPORTED_DAMAGE_SQL}) GROUP BY biz_date, province, center, route
"""

CENTER_DAILY_SQL = f"""
SELECT biz_date, province, center, count(*) AS damaged, count(*) FILTER (bagged = '否') AS loose,
    {ratio_sql("loose", "damaged", 100)} AS loose_pct
FROM ({REPORTED_DAMAGE_SQL}) GROUP BY biz_date, province, center
"""

DAMAGE_WITH_VOLUME_SQL = f"""
SELECT biz_date, province, center, route, unloaded, damaged, loose, loose_pct
FROM ({ROUTE_DAILY_SQL}) LEFT JOIN ({VOLUME_DETAIL_SQL}) USING (biz_date, province, center, route)
"""

ROUTE_RATE_SQL = f"""
SELECT * EXCLUDE (previous), {change_sql("damage_rate", "previous")} AS change_pct
FROM (
    SELECT *,
        lag(damage_rate) OVER (PARTITION BY center, route ORDER BY biz_date, province, unloaded NULLS LAST) AS previous
    FROM (SELECT *, {rate_sql()} AS damage_rate FROM ({DAMAGE_WITH_VOLUME_SQL}))
)
"""

CENTER_RATE_SQL = f"""
WITH sums AS (
    SELECT biz_date, province, center,
        sum(unloaded)::BIGINT AS unloaded, sum(damaged)::BIGINT AS damaged, sum(loose)::BIGINT AS loose
    FROM ({DAMAGE_WITH_VOLUME_SQL}) GROUP BY ALL
), rated AS (
    SELECT *, {ratio_sql("loose", "damaged", 100)} AS loose_pct, {rate_sql()} AS damage_rate FROM sums
)
SELECT * EXCLUDE (previous), {change_sql("damage_rate", "previous")} AS change_pct
FROM (SELECT *, lag(damage_rate) OVER (PARTITION BY center ORDER BY biz_date, province) AS previous FROM rated)
"""


def _report_cells_sql(mart_sql: str, keys: str, total_key: str) -> str:
    return f"""
        WITH mart AS ({mart_sql}),
        slots AS (
            SELECT *, unnest(dates) AS biz_date, generate_subscripts(dates, 1)::INT AS date_position
            FROM (
                SELECT DISTINCT {keys}, (SELECT list_sort(list(DISTINCT biz_date)) FROM mart) AS dates
                FROM mart WHERE center IS NOT NULL AND damage_rate IS NOT NULL
            )
        ),
        cells AS (SELECT {keys}, biz_date, avg(damage_rate) AS damage_rate FROM mart GROUP BY ALL)
        SELECT {keys}, period_unloaded, period_damaged, period_rate,
            biz_date::VARCHAR AS report_date, date_position, damage_rate
        FROM slots JOIN ({period_totals_sql("mart", total_key)}) USING ({total_key})
        LEFT JOIN cells USING ({keys}, biz_date)
    """


ROUTE_REPORT_SQL = _report_cells_sql(ROUTE_RATE_SQL, "province, center, route", "route")

CENTER_REPORT_SQL = _report_cells_sql(CENTER_RATE_SQL, "province, center", "center")

REPLAYED_REQUESTS_SQL = f"""
WITH ranges AS (
    SELECT request_id, requested_at, coalesce(start_date, requested_at::DATE - coalesce(days_back, 1)) AS first_date,
        if(start_date IS NULL OR end_date IS NULL, first_date, end_date) AS last_date
    FROM refresh_requests
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY biz_date) AS times_selected
    FROM (SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS biz_date FROM ranges)
    QUALIFY row_number() OVER (PARTITION BY biz_date ORDER BY requested_at DESC, request_id DESC) = 1
), loaded AS (
    SELECT 'damage' AS feed, biz_date, loaded_at FROM ({DATED_DAMAGE_SQL})
    UNION ALL SELECT 'volume', biz_date, loaded_at FROM ({DATED_VOLUME_SQL})
)
SELECT biz_date, times_selected, request_id AS last_request_id,
    count(*) FILTER (feed = 'damage' AND loaded_at <= requested_at) AS damage_rows,
    count(*) FILTER (feed = 'volume' AND loaded_at <= requested_at) AS volume_rows,
    count(*) FILTER (loaded_at > requested_at) AS missed_rows
FROM latest LEFT JOIN loaded USING (biz_date) GROUP BY ALL
"""
