"""DuckDB reference queries that define the expected result of reading each export back."""

from ratemart.plans.sql import ROUTE_DAILY_SQL

FLAT_COMPLAINTS_SQL = """
SELECT ticket_id, payment_ref, channel,
    if(isnan(reply_hours), NULL, reply_hours) AS reply_hours, if(isnan(rating), NULL, rating) AS rating,
    to_json(tags)::VARCHAR AS tags, to_json(parcel)::VARCHAR AS parcel,
    to_json(attrs)::VARCHAR AS attrs, to_json(follow_ups)::VARCHAR AS follow_ups
FROM raw_ccr
"""

EXPORTED_DAMAGE_SQL = """
SELECT nullif(biz_date, '') AS biz_date, nullif(province, '') AS province, nullif(center_code, '') AS center_code,
    nullif(center, '') AS center, nullif(reporting_center, '') AS reporting_center, nullif(severity, '') AS severity,
    nullif(bagged, '') AS bagged, nullif(product_type, '') AS product_type, nullif(repacked, '') AS repacked,
    waybill_no, reported_at, if(isnan(weight_kg), NULL, weight_kg) AS weight_kg, nullif(remark, '') AS remark
FROM raw_damage
"""

EXPORTED_SUMMARY_SQL = f"""
SELECT * REPLACE (nullif(province, '') AS province, nullif(center, '') AS center) FROM ({ROUTE_DAILY_SQL})
"""
