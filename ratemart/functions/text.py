"""Helpers for building route keys, normalizing column names and parsing typed values from export files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 60

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TRUE_OR_FALSE = r"(?i)\A(true|false)\z"
_INTEGERS = ("tinyint", "smallint", "int", "bigint")
_QUOTED_FIELD = r'"(?<![^,\r\n]")[^"]*+(?:""[^"]*+)*+"'
_INFINITY = r"(?i)\A[+-]?inf(inity)?\z"
_DATE_AND_TIME = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def route_key(center: Column | str, far_center: Column | str) -> Column:
    """Build the `center-far_center` key. Nulls are treated as empty strings, so the key is never null."""
    return F.concat(
        F.coalesce(center, F.lit("")), F.lit("-"), F.coalesce(far_center, F.lit(""))
    )


def route_key_strict(center: Column | str, far_center: Column | str) -> Column:
    """Build the `center-far_center` key, returning null if either input is null."""
    return F.concat(center, F.lit("-"), far_center)


def clean_name(header: str) -> str:
    """Normalize a header to a database-safe column name. A blank header returns an empty string."""
    name = re.sub(r"[ .-]", "_", header.strip())
    prefix = "col_" if name[:1].isdigit() else ""
    return (prefix + name)[:MAX_NAME_LENGTH]


def quoted(name: str) -> str:
    """Quote a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def parse_value(text: Column, dtype: str, *, exact_times: bool = False) -> Column:
    """Parse a string column as `dtype`, returning null for NaN or invalid values. A no-op for `string`.

    Spark's built-in casts are too permissive for dirty data: they parse `45321` as a year, `y` as true and
    `12d` as a number. Timestamps are rounded to the second unless `exact_times` is set.
    """
    if dtype == "string":
        return text
    trimmed = F.trim(text)
    # Fast path: cast common formats directly, so only rare ones incur a regex match.
    if dtype in _INTEGERS:
        number = trimmed.try_cast("decimal(38,18)")
        is_integral = trimmed.rlike(DECIMAL_NUMBER) & (number % 1 == 0)
        return F.coalesce(
            text.try_cast(dtype), F.when(is_integral, number.try_cast(dtype))
        )
    if dtype == "boolean":
        return F.when(F.lower(trimmed).isin("true", "false"), trimmed.try_cast(dtype))
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        is_common_format = (F.octet_length(text) == len("YYYY-MM-DD HH:MM:SS")) & (
            F.substring(text, 17, 1) == ":"
        )
        timestamp_text = F.when(trimmed.rlike(_DATE_AND_TIME), trimmed)
        fallback = (
            timestamp_text.try_cast("timestamp_ntz")
            if exact_times
            else _round_to_second(timestamp_text)
        )
        return (
            F.when(is_common_format, text.try_cast("timestamp_ntz"))
            .otherwise(fallback)
            .cast(dtype)
        )
    is_common_format = F.btrim(text, F.lit("0123456789.")) == ""
    return F.when(
        is_common_format | trimmed.rlike(DECIMAL_NUMBER) | trimmed.rlike(_INFINITY),
        text.try_cast(dtype),
    )


def convert_value(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a column to `target_type` using the rules of `parse_value`. Empty strings become null."""
    if source_type == target_type == "timestamp_ntz":
        origin = F.expr("TIMESTAMP_NTZ '0001-01-01'")
        return origin + (value - origin + F.expr("INTERVAL '0.5' SECOND")).cast(
            "bigint"
        ) * F.expr("INTERVAL 1 SECOND")
    if source_type == target_type == "double":
        return F.when(~F.isnan(value), value)
    if source_type == target_type != "string":
        return value
    if source_type in (*_INTEGERS, "float", "double") and target_type in _INTEGERS:
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return parse_value(format_value(value, source_type), target_type)


def format_value(value: Column, dtype: str) -> Column:
    """Format a value to match the export files.

    Booleans are capitalized, numbers of up to 16 digits avoid scientific notation, and empty strings become null.
    """
    text = value.cast("string")
    if dtype in ("float", "double"):
        fixed_point = F.regexp_replace(
            text.try_cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0+\z", ""
        )
        return F.when(
            text.contains("E") & F.abs(value).between(1e-4, 1e16), fixed_point
        ).otherwise(text)
    return F.initcap(text) if dtype == "boolean" else F.when(text != "", text)


def csv_record(fields: Column) -> Column:
    """Serialize a string array as a CSV record, including the line terminator. Nulls become empty fields."""

    def escape_field(text: Column) -> Column:
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted_text).otherwise(text)

    line = F.array_join(F.transform(fields, escape_field), ",", "")
    # A single empty field must be quoted, or the record would be read as a blank line.
    return F.concat(
        F.coalesce(F.nullif(line, F.lit("")), F.repeat(F.lit('""'), F.size(fields))),
        F.lit("\r\n"),
    )


def csv_field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record, including empty ones."""
    return F.regexp_count(F.regexp_replace(record, _QUOTED_FIELD, ""), F.lit(",")) + 1


def _round_to_second(text: Column) -> Column:
    """Parse a timestamp to the nearest second, so that every file format matches spreadsheet precision."""
    truncated = F.substring_index(text, ".", 1).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(r"\.[5-9]"), truncated + F.expr("INTERVAL 1 SECOND")
    ).otherwise(truncated)
