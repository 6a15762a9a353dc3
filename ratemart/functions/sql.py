"""Shared fragments for the `sql` modules, which define each job's expected result in plain DuckDB SQL.

Those queries are written for clarity rather than scale, share no code with the Spark jobs, and serve as the
reference implementation in tests. They read the views `raw_damage`, `raw_volume`, `raw_ccr` and `refresh_requests`.
"""

IS_CANONICAL_DATE_SQL = """coalesce(
    length(biz_date) = 10 AND biz_date >= '0001' AND strftime(try_cast(biz_date AS DATE), '%Y-%m-%d') = biz_date, false
)"""

DATED_DAMAGE_SQL = f"""
SELECT * REPLACE (try_cast(biz_date AS DATE) AS biz_date), concat(center, '-', reporting_center) AS route
FROM raw_damage WHERE {IS_CANONICAL_DATE_SQL}
"""

DATED_VOLUME_SQL = f"""
SELECT * REPLACE (try_cast(biz_date AS DATE) AS biz_date), concat(center, '-', dest_center) AS route
FROM raw_volume WHERE {IS_CANONICAL_DATE_SQL}
"""

REPORTED_DAMAGE_SQL = f"SELECT * FROM ({DATED_DAMAGE_SQL}) WHERE province <> '其他'"

REPORTED_VOLUME_SQL = f"SELECT * FROM ({DATED_VOLUME_SQL}) WHERE province <> '其他'"

ROUTE_DAYS_SQL = f"""
SELECT v.center, v.dest_center, v.biz_date, v.unloaded::BIGINT AS unloaded, count(d.center) AS damaged
FROM (
    SELECT center, dest_center, biz_date, sum(unloaded) AS unloaded FROM ({DATED_VOLUME_SQL})
    WHERE center IS NOT NULL AND dest_center IS NOT NULL GROUP BY ALL
) v
LEFT JOIN ({DATED_DAMAGE_SQL}) d
    ON d.biz_date = v.biz_date AND d.center = v.center AND d.reporting_center = v.dest_center
WHERE v.unloaded BETWEEN 1 AND 10000000
GROUP BY ALL
"""

LINK_TOTALS_SQL = f"""
SELECT center, dest_center, sum(damaged)::BIGINT AS damaged, sum(unloaded)::BIGINT AS unloaded
FROM ({ROUTE_DAYS_SQL}) GROUP BY ALL
"""


def ratio_sql(numerator: str, denominator: str, factor: int) -> str:
    """Build SQL for `factor * numerator / denominator` on integers, rounded exactly to two decimals, half away from zero."""
    num = f"({numerator})::HUGEINT"
    den = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({num}) * sign({den}) * ((abs({num}) * {factor} * 200 + abs({den})) // (2 * abs({den}))))::DOUBLE / 100"


def rate_sql(damaged: str = "damaged", unloaded: str = "unloaded") -> str:
    return ratio_sql(damaged, unloaded, 100_000)


def change_sql(rate: str, previous_rate: str) -> str:
    return ratio_sql(
        f"round({rate} * 100) - round({previous_rate} * 100)",
        f"round({previous_rate} * 100)",
        100,
    )


def fill_missing_label_sql(*columns: str) -> str:
    """Build a select list that replaces the exporters' missing-value marker with its display label."""
    return ", ".join(
        f"if({column} = 'NaN', '缺失信息', {column}) AS {column}" for column in columns
    )


def period_totals_sql(mart: str, keys: str) -> str:
    return f"""
        SELECT {keys}, coalesce(sum(unloaded), 0)::BIGINT AS period_unloaded, sum(damaged)::BIGINT AS period_damaged,
            round_even(period_damaged::DOUBLE / nullif(period_unloaded, 0) * 100000 * 100, 0) / 100 AS period_rate
        FROM {mart} GROUP BY {keys}
    """
