"""DuckDB SQL implementations of the closed-form models."""

from ratemart.functions.sql import LINK_TOTALS_SQL

SMOOTHED_ROUTE_RATES_SQL = f"""
WITH links AS (
    SELECT *, damaged / unloaded AS r, sum(unloaded) OVER () AS volume, sum(damaged) OVER () / volume AS m
    FROM ({LINK_TOTALS_SQL})
), learned AS (
    SELECT *, greatest(0, sum(unloaded * (r - m) ^ 2) OVER () / volume - m * count(*) OVER () / volume) AS a FROM links
)
SELECT center, dest_center, damaged, unloaded, if(a = 0, 0, a / (a + m / unloaded)) AS own_weight,
    100000 * (m + own_weight * (r - m)) AS smoothed_rate
FROM learned
"""

_SWEEP_CTES = ", ".join(f"""
    senders_{sweep} AS MATERIALIZED (
        SELECT center, sum(damaged) AS observed, (1 + observed) / (1 + sum(at_base * factor)) AS factor
        FROM links JOIN receivers_{sweep - 1} USING (dest_center) GROUP BY center
    ), receivers_{sweep} AS MATERIALIZED (
        SELECT dest_center, sum(damaged) AS seen, (1 + seen) / (1 + sum(at_base * factor)) AS factor
        FROM links JOIN senders_{sweep} USING (center) GROUP BY dest_center
    )
    """ for sweep in range(1, 11))

SENDER_RECEIVER_EFFECTS_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT *, unloaded * sum(damaged) OVER () / sum(unloaded) OVER () AS at_base FROM ({LINK_TOTALS_SQL})
), receivers_0 AS (SELECT DISTINCT dest_center, 1 AS factor FROM links), {_SWEEP_CTES}
SELECT coalesce(s.center, r.dest_center) AS center,
    coalesce(s.observed, 0)::BIGINT AS sent_damaged, coalesce(r.seen, 0)::BIGINT AS received_damaged,
    coalesce(s.factor, 1) AS sender_factor, coalesce(r.factor, 1) AS receiver_factor
FROM senders_10 s FULL JOIN receivers_10 r ON s.center = r.dest_center
"""
