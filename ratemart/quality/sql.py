"""DuckDB SQL equivalents of the data quality audits."""

from ratemart.feeds import DAMAGE, VOLUME
from ratemart.functions.sql import (
    DATED_DAMAGE_SQL,
    DATED_VOLUME_SQL,
    IS_CANONICAL_DATE_SQL,
    REPORTED_DAMAGE_SQL,
    REPORTED_VOLUME_SQL,
    change_sql,
    period_totals_sql,
)
from ratemart.plans.sql import CENTER_RATE_SQL

BOTH_FEEDS_SQL = """
SELECT 'damage' AS feed, biz_date, province, center_code, center, reporting_center AS far_center,
    NULL::BIGINT AS unloaded, loaded_at
FROM raw_damage
UNION ALL
SELECT 'volume', biz_date, province, center_code, center, dest_center, unloaded, loaded_at FROM raw_volume
"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT feed, biz_date AS date_text,
    CASE WHEN regexp_full_match(biz_date, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND biz_date >= '0001'
        THEN try_cast(biz_date AS DATE) END AS parsed_date,
    {IS_CANONICAL_DATE_SQL} AS is_canonical, count(*) AS row_count
FROM ({BOTH_FEEDS_SQL}) GROUP BY feed, biz_date
"""

VALIDATION_COUNTS_SQL = f"""
SELECT feed, loaded_at::DATE AS load_date,
    CASE WHEN NOT {IS_CANONICAL_DATE_SQL} THEN 'bad_date'
        WHEN province IS NULL THEN 'no_province'
        WHEN province = '其他' THEN 'other_province'
        WHEN center IS NULL OR center = '' THEN 'no_center'
        WHEN far_center IS NULL OR far_center = '' THEN 'no_far_center'
        WHEN feed = 'volume' AND (unloaded IS NULL OR unloaded <= 0) THEN 'bad_unloaded'
        ELSE 'ok' END AS verdict,
    count(*) AS row_count
FROM ({BOTH_FEEDS_SQL}) GROUP BY ALL
"""

FEED_PROFILE_SQL = "UNION ALL".join(
    f"""
    SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (v IS NULL) AS null_count, count(*) FILTER (v = '') AS empty_count,
        count(*) FILTER (v = 'NaN') AS nan_count, count(*) FILTER (v <> trim(v, ' ' || chr(12288))) AS padded_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
    FROM (SELECT {field.name} AS v FROM {feed.raw_table})
    """ for feed in (DAMAGE, VOLUME) for field in feed.fields if field.dtype == "string"
)

FEED_RECONCILIATION_SQL = f"""
WITH d AS (
    SELECT {{biz_date: biz_date, province: province, center: center, route: route}} AS k, count(*) AS n
    FROM ({REPORTED_DAMAGE_SQL}) GROUP BY ALL
), v AS (
    SELECT {{biz_date: biz_date, province: province, center: center, route: route}} AS k, count(*) AS n,
        sum(unloaded) AS total
    FROM ({REPORTED_VOLUME_SQL}) GROUP BY ALL
), keys AS (
    SELECT unnest(coalesce(d.k, v.k)), coalesce(d.n, 0) AS reports, coalesce(v.n, 0) AS figures, total
    FROM d FULL JOIN v ON d.k IS NOT DISTINCT FROM v.k
)
SELECT biz_date, province,
    CASE WHEN center IS NULL THEN 'no_center' WHEN figures = 0 THEN 'no_volume' WHEN reports = 0 THEN 'no_damage'
        WHEN figures > 1 THEN 'repeated_volume' WHEN total > 0 THEN 'matched' ELSE 'unusable_volume' END AS status,
    count(*) AS key_count, sum(reports)::BIGINT AS damage_rows, sum(figures)::BIGINT AS volume_rows,
    sum(total)::BIGINT AS unloaded
FROM keys GROUP BY ALL
"""

VOLUME_GAPS_SQL = f"""
WITH gaps AS (
    SELECT center, biz_date + 1 AS gap_start, lead(biz_date) OVER (PARTITION BY center ORDER BY biz_date) - 1 AS gap_end
    FROM (SELECT DISTINCT center, biz_date FROM ({DATED_VOLUME_SQL}) WHERE center IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT g.center, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days, count(d.center) AS damaged
FROM gaps g LEFT JOIN ({DATED_DAMAGE_SQL}) d ON d.center = g.center AND d.biz_date BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

LATE_ROWS_SQL = f"""
WITH loads AS (
    SELECT feed, try_cast(biz_date AS DATE) AS day, center, loaded_at::DATE AS load_date, load_date - day AS delay,
        count(*) OVER (PARTITION BY feed, biz_date ORDER BY loaded_at::DATE) AS so_far,
        count(*) OVER (PARTITION BY feed, biz_date) AS in_all
    FROM ({BOTH_FEEDS_SQL}) WHERE {IS_CANONICAL_DATE_SQL}
)
SELECT feed, day AS biz_date, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    count(DISTINCT center) FILTER (delay > 1) AS late_centers, max(delay)::INT AS max_delay_days,
    min(load_date) FILTER (100 * so_far >= 99 * in_all) AS settled_on
FROM loads GROUP BY ALL
"""

RESTATED_CENTER_RATES_SQL = f"""
SELECT n.biz_date, n.province, n.center, if(o.biz_date IS NULL, 'added', 'changed') AS change_kind,
    o.damaged AS old_damaged, n.damaged AS new_damaged, o.unloaded AS old_unloaded, n.unloaded AS new_unloaded,
    o.damage_rate AS old_damage_rate, n.damage_rate AS new_damage_rate,
    o.change_pct AS old_change_pct, n.change_pct AS new_change_pct
FROM ({CENTER_RATE_SQL}) n
LEFT JOIN (
    WITH raw_damage AS (FROM main.raw_damage WHERE loaded_at::DATE <= try_cast(biz_date AS DATE) + 1),
        raw_volume AS (FROM main.raw_volume WHERE loaded_at::DATE <= try_cast(biz_date AS DATE) + 1)
    FROM ({CENTER_RATE_SQL})
) o ON o.biz_date = n.biz_date AND o.province = n.province AND o.center IS NOT DISTINCT FROM n.center
WHERE o.damaged IS DISTINCT FROM n.damaged OR o.unloaded IS DISTINCT FROM n.unloaded
    OR o.damage_rate IS DISTINCT FROM n.damage_rate OR o.change_pct IS DISTINCT FROM n.change_pct
"""

DISTINCT_REPORTS_SQL = """
SELECT waybill_no, biz_date, center, reporting_center, province, severity, bagged, loaded_at,
    if(waybill_no IS NULL, 1, count(*) OVER report) AS copies
FROM raw_damage
WINDOW report AS (PARTITION BY waybill_no, biz_date, center, reporting_center)
QUALIFY waybill_no IS NULL
    OR row_number() OVER (report ORDER BY loaded_at, province NULLS FIRST, severity NULLS FIRST, bagged NULLS FIRST) = 1
"""

CENTER_HISTORY_SQL = f"""
WITH daily AS (
    SELECT center_code, biz_date, center, province FROM ({DATED_VOLUME_SQL})
    WHERE center_code IS NOT NULL AND center IS NOT NULL AND province IS NOT NULL
    GROUP BY center_code, biz_date, center, province
    QUALIFY row_number() OVER (PARTITION BY center_code, biz_date ORDER BY count(*) DESC, center, province) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY center_code ORDER BY biz_date)
        - row_number() OVER (PARTITION BY center_code, center, province ORDER BY biz_date) AS island
    FROM daily
)
SELECT center_code, center, province, min(biz_date) AS valid_from,
    lead(min(biz_date)) OVER (PARTITION BY center_code ORDER BY min(biz_date)) AS valid_to, count(*) AS days_seen
FROM islands GROUP BY center_code, center, province, island
"""

ROUTE_KEY_COLLISIONS_SQL = f"""
SELECT concat(center, '-', far_center) AS route, center, far_center, count(*) OVER (PARTITION BY route) AS pair_count,
    count(*) FILTER (feed = 'damage') AS damage_rows, count(*) FILTER (feed = 'volume') AS volume_rows
FROM ({BOTH_FEEDS_SQL}) GROUP BY center, far_center QUALIFY pair_count > 1
"""

STANDARD_CENTER_NAMES_SQL = f"""
WITH RECURSIVE names AS (
    SELECT center, count(*) AS row_count FROM ({BOTH_FEEDS_SQL}) WHERE center <> '' GROUP BY ALL
), codes AS (
    SELECT DISTINCT center, center_code FROM ({BOTH_FEEDS_SQL}) WHERE center <> '' AND center_code <> ''
), reach (center, other) AS (
    SELECT center, center FROM names
    UNION
    SELECT r.center, b.center FROM reach r JOIN codes a ON a.center = r.other JOIN codes b USING (center_code)
)
SELECT r.center, first(o.center ORDER BY o.row_count DESC, o.center) AS standard_name, count(*) AS name_count,
    n.row_count
FROM reach r JOIN names n ON n.center = r.center JOIN names o ON o.center = r.other GROUP BY r.center, n.row_count
"""

RELOADED_CENTER_DAYS_SQL = f"""
WITH marked AS (
    SELECT *, (waybill_no, reporting_center) AS report,
        loaded_at > min(loaded_at) OVER same AS came_later,
        max(loaded_at) OVER same > min(loaded_at) OVER same AS repeated
    FROM ({DATED_DAMAGE_SQL}) WHERE waybill_no IS NOT NULL
    WINDOW same AS (PARTITION BY waybill_no, biz_date, center, reporting_center)
)
SELECT center, biz_date, count(DISTINCT report) AS reports, count(DISTINCT report) FILTER (came_later) AS reloaded,
    count(*) - reports AS surplus_rows, max(loaded_at) FILTER (came_later) AS reloaded_at
FROM marked GROUP BY center, biz_date
HAVING coalesce(min(loaded_at) FILTER (NOT repeated), 'infinity') > max(loaded_at) FILTER (repeated AND NOT came_later)
"""

VOLUME_OUTLIERS_SQL = f"""
WITH days AS (
    SELECT center, dest_center, biz_date, sum(unloaded)::BIGINT AS unloaded FROM ({DATED_VOLUME_SQL})
    WHERE center IS NOT NULL AND dest_center IS NOT NULL GROUP BY ALL
), links AS (
    SELECT center, dest_center, median(unloaded) AS typical_unloaded
    FROM days WHERE unloaded > 0 GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, CASE WHEN unloaded <= 0 THEN 'not_positive' WHEN unloaded > typical_unloaded THEN 'too_high'
    ELSE 'too_low' END AS finding
FROM days LEFT JOIN links USING (center, dest_center)
WHERE unloaded <= 0 OR unloaded / typical_unloaded NOT BETWEEN 0.125 AND 8
"""

_NORMALIZED_DATE_SQL = """
CASE WHEN regexp_full_match(biz_date, ' *[0-9]{4}([-/][0-9][0-9]?){2}([ T][0-9:.]+)? *') AND biz_date NOT LIKE '0000%'
    THEN try_cast(replace(regexp_extract(biz_date, '[-/0-9]+'), '/', '-') AS DATE) END
"""

CORRECTED_CENTER_RATES_SQL = f"""
WITH reports AS (
    FROM (SELECT * REPLACE ({_NORMALIZED_DATE_SQL} AS biz_date) FROM raw_damage)
    QUALIFY waybill_no IS NULL OR 1 = row_number() OVER (
        PARTITION BY waybill_no, biz_date, center, reporting_center ORDER BY loaded_at, province NULLS FIRST
    )
), figures AS (
    FROM (SELECT * REPLACE ({_NORMALIZED_DATE_SQL} AS biz_date) FROM raw_volume)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY biz_date, province, center, dest_center ORDER BY loaded_at DESC, unloaded DESC NULLS LAST
    )
), days AS (
    SELECT center, unloaded, coalesce(damaged, 0) AS damaged
    FROM (
        SELECT center, dest_center, biz_date, sum(unloaded) AS unloaded
        FROM figures WHERE province <> '其他' AND biz_date IS NOT NULL AND dest_center IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT center, reporting_center AS dest_center, biz_date, count(*) AS damaged
        FROM reports WHERE province <> '其他' GROUP BY ALL
    ) USING (center, dest_center, biz_date)
    WHERE unloaded BETWEEN 1 AND 10000000
)
SELECT published.*, corrected.period_unloaded AS corrected_unloaded, corrected.period_damaged AS corrected_damaged,
    corrected.period_rate AS corrected_rate, {change_sql("published.period_rate", "corrected_rate")} AS overstated_pct
FROM ({period_totals_sql(f"({CENTER_RATE_SQL})", "center")}) published
LEFT JOIN ({period_totals_sql("days", "center")}) corrected ON corrected.center = published.center
WHERE published.center IS NOT NULL
"""
