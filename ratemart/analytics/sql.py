"""DuckDB reference SQL for the analytics queries that have a single exact result."""

from ratemart.functions.sql import (
    DATED_DAMAGE_SQL,
    LINK_TOTALS_SQL,
    REPORTED_DAMAGE_SQL,
    REPORTED_VOLUME_SQL,
    ROUTE_DAYS_SQL,
    change_sql,
    fill_missing_label_sql,
    rate_sql,
    ratio_sql,
)
from ratemart.plans.sql import CENTER_RATE_SQL

REPORTED_ROWS_SQL = f"""
SELECT biz_date, province, center, route, 1 AS reports, NULL::BIGINT AS parcels FROM ({REPORTED_DAMAGE_SQL})
UNION ALL SELECT biz_date, province, center, route, 0, unloaded FROM ({REPORTED_VOLUME_SQL})
"""

CENTER_RATE_TRENDS_SQL = f"""
WITH days AS (
    SELECT center, biz_date, sum(reports) AS reports, coalesce(sum(parcels), 0) AS parcels
    FROM ({REPORTED_ROWS_SQL}) GROUP BY ALL
)
SELECT d.center, d.biz_date,
    (sum(e.reports) FILTER (e.biz_date > d.biz_date - 7))::BIGINT AS damaged_7d,
    (sum(e.parcels) FILTER (e.biz_date > d.biz_date - 7))::BIGINT AS unloaded_7d,
    {rate_sql("damaged_7d", "unloaded_7d")} AS rate_7d,
    (sum(e.reports) FILTER (e.biz_date >= date_trunc('month', d.biz_date)))::BIGINT AS damaged_mtd,
    (sum(e.parcels) FILTER (e.biz_date >= date_trunc('month', d.biz_date)))::BIGINT AS unloaded_mtd,
    {rate_sql("damaged_mtd", "unloaded_mtd")} AS rate_mtd
FROM days d JOIN days e ON e.center = d.center AND e.biz_date <= d.biz_date GROUP BY d.center, d.biz_date
"""

ROUTE_CALENDAR_CHANGE_SQL = f"""
WITH days AS (
    SELECT center, route, biz_date, sum(reports)::BIGINT AS reports, sum(parcels)::BIGINT AS unloaded
    FROM ({REPORTED_ROWS_SQL}) WHERE center IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT center, route, unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY))::DATE AS biz_date
    FROM days GROUP BY center, route
), rated AS (
    SELECT center, route, biz_date, coalesce(reports, 0) AS damaged, unloaded, {rate_sql()} AS damage_rate
    FROM calendar LEFT JOIN days USING (center, route, biz_date)
)
SELECT r.*, {change_sql("r.damage_rate", "d.damage_rate")} AS day_change_pct,
    {change_sql("r.damage_rate", "w.damage_rate")} AS week_change_pct
FROM rated r
LEFT JOIN rated d ON d.center = r.center AND d.route = r.route AND d.biz_date = r.biz_date - 1
LEFT JOIN rated w ON w.center = r.center AND w.route = r.route AND w.biz_date = r.biz_date - 7
"""

WORSENING_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER series AS place, lag(damage_rate) OVER series AS previous
    FROM ({CENTER_RATE_SQL}) WHERE center IS NOT NULL WINDOW series AS (PARTITION BY center ORDER BY biz_date, province)
), rising AS (
    SELECT *, place - row_number() OVER (PARTITION BY center ORDER BY place) AS island
    FROM numbered WHERE change_pct > 0
)
SELECT center, (row_number() OVER (PARTITION BY center ORDER BY island))::INT AS streak_no,
    min(biz_date) AS start_date, max(biz_date) AS end_date, count(*) AS rises,
    first(previous ORDER BY place) AS rate_before, last(damage_rate ORDER BY place) AS rate_after
FROM rising GROUP BY center, island HAVING count(*) >= 3
"""

RATE_SPIKES_SQL = f"""
WITH days AS ({ROUTE_DAYS_SQL})
SELECT d.center, d.dest_center, d.biz_date, d.damaged, d.unloaded, count(*) AS history_days,
    d.unloaded * sum(h.damaged) / sum(h.unloaded) AS expected, (d.damaged - expected) / sqrt(expected) AS z_score
FROM days d JOIN days h
    ON h.center = d.center AND h.dest_center = d.dest_center AND h.biz_date BETWEEN d.biz_date - 28 AND d.biz_date - 1
GROUP BY d.center, d.dest_center, d.biz_date, d.damaged, d.unloaded
HAVING count(*) >= 7 AND sum(h.damaged) > 0 AND z_score > 3
"""

RATE_CHANGE_ATTRIBUTION_SQL = f"""
WITH months AS (
    SELECT center, dest_center, date_trunc('month', biz_date)::DATE AS month_start,
        100000 * sum(damaged) / sum(unloaded) AS rate, sum(unloaded) AS volume
    FROM ({ROUTE_DAYS_SQL}) GROUP BY ALL
), paired AS (
    SELECT b.center, b.month_start, a.rate AS r0, b.rate AS r1,
        a.volume / sum(a.volume) OVER mix AS w0, b.volume / sum(b.volume) OVER mix AS w1
    FROM months a JOIN months b
        ON a.center = b.center AND a.dest_center = b.dest_center AND a.month_start + INTERVAL 1 MONTH = b.month_start
    WINDOW mix AS (PARTITION BY b.center, b.month_start)
)
SELECT center, month_start, count(*) AS route_count, sum(w0 * r0) AS previous_rate, sum(w1 * r1) AS current_rate,
    sum(w0 * (r1 - r0)) AS rate_effect, sum((w1 - w0) * r1) AS mix_effect
FROM paired GROUP BY ALL
"""

NETWORK_RATE_ROLLUP_SQL = f"""
SELECT month_start, ['center', 'province', NULL, 'network'][grouping(province, center) + 1] AS rollup_level,
    province, center, sum(reports)::BIGINT AS damaged, coalesce(sum(parcels), 0)::BIGINT AS unloaded,
    {rate_sql()} AS damage_rate
FROM (SELECT *, date_trunc('month', biz_date)::DATE AS month_start FROM ({REPORTED_ROWS_SQL}))
GROUP BY month_start, ROLLUP (province, center)
"""

DAMAGE_MIX_CUBE_SQL = f"""
WITH reports AS (
    SELECT province, {fill_missing_label_sql("severity", "bagged", "product_type", "repacked")},
        count(*) OVER (PARTITION BY province) AS total
    FROM ({REPORTED_DAMAGE_SQL})
)
SELECT province, grouping(severity, bagged, product_type, repacked)::INT AS rolled_up,
    severity, bagged, product_type, repacked, count(*) AS damaged, {ratio_sql("damaged", "total", 100)} AS share_pct
FROM reports GROUP BY province, total, CUBE (severity, bagged, product_type, repacked)
"""

DAMAGE_PARETO_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER worst AS route_rank, (sum(damaged) OVER worst)::BIGINT AS running_damaged,
        sum(damaged) OVER () AS total
    FROM (SELECT route, count(*) AS damaged FROM ({REPORTED_DAMAGE_SQL}) GROUP BY ALL)
    WINDOW worst AS (ORDER BY damaged DESC, route)
)
SELECT * EXCLUDE (total), {ratio_sql("running_damaged", "total", 100)} AS running_pct,
    5 * (running_damaged - damaged) < 4 * total AS in_top_80
FROM ranked
"""

REPEAT_DAMAGE_TRAILS_SQL = f"""
SELECT waybill_no, count(*) AS legs, min(biz_date) AS first_date, max(biz_date) AS last_date,
    first(route ORDER BY biz_date, route) AS first_route, string_agg(route, ' > ' ORDER BY biz_date, route) AS trail
FROM (SELECT DISTINCT waybill_no, biz_date, route FROM ({DATED_DAMAGE_SQL}) WHERE waybill_no IS NOT NULL)
GROUP BY waybill_no HAVING count(*) > 1
"""

COMPLAINTS_BY_ROUTE_SQL = """
SELECT route, count(*) AS tickets, count(*) FILTER (upheld) AS upheld_tickets,
    coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS claim_total
FROM (
    SELECT *, (
        SELECT concat(center, '-', reporting_center) AS leg FROM raw_damage d
        WHERE d.waybill_no = t.waybill_no AND d.reported_at <= t.opened_at ORDER BY d.reported_at DESC, leg LIMIT 1
    ) AS route
    FROM (SELECT DISTINCT ticket_id, waybill_no, opened_at, upheld, claim_amount FROM raw_ccr) t
)
GROUP BY route
"""

ROUTE_DIRECTION_GAP_SQL = f"""
WITH links AS (SELECT *, {rate_sql()} AS rate FROM ({LINK_TOTALS_SQL}))
SELECT ab.center AS center_a, ba.center AS center_b,
    ab.damaged AS damaged_ab, ab.unloaded AS unloaded_ab, ab.rate AS rate_ab,
    ba.damaged AS damaged_ba, ba.unloaded AS unloaded_ba, ba.rate AS rate_ba,
    CASE WHEN ab.rate > ba.rate THEN ab.center WHEN ab.rate < ba.rate THEN ba.center END AS worse_sender
FROM links ab JOIN links ba ON ab.center = ba.dest_center AND ab.dest_center = ba.center WHERE ab.center < ba.center
"""

DAMAGE_HOTSPOT_GROUPS_SQL = f"""
WITH RECURSIVE links AS ({LINK_TOTALS_SQL}), hot AS (
    FROM links WHERE center <> dest_center AND damaged >= 10
        AND 2 * damaged * (SELECT sum(unloaded) FROM links) >= 3 * unloaded * (SELECT sum(damaged) FROM links)
), neighbours AS (
    SELECT center AS here, dest_center AS there FROM hot UNION SELECT dest_center, center FROM hot
), reach (center, member) AS (
    SELECT here, here FROM neighbours UNION SELECT center, there FROM reach JOIN neighbours ON here = member
)
SELECT center, min(member) AS group_name, count(*) AS group_size, sum(sent)::BIGINT AS group_damaged
FROM reach LEFT JOIN (SELECT center AS member, sum(damaged) AS sent FROM hot GROUP BY ALL) USING (member)
GROUP BY center
"""
