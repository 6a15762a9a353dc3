"""Lossless mapping from Arrow types to PostgreSQL column types."""

from __future__ import annotations

import pyarrow as pa

JSONB = "JSONB"

# PostgreSQL type for each scalar Arrow type. Unsigned integers map to the next wider type.
_SCALAR_TYPES = {
    **dict.fromkeys((pa.int8(), pa.uint8(), pa.int16()), "SMALLINT"),
    **dict.fromkeys((pa.uint16(), pa.int32()), "INTEGER"),
    **dict.fromkeys((pa.uint32(), pa.int64()), "BIGINT"),
    pa.uint64(): "NUMERIC(20,0)",
    pa.float32(): "REAL",
    pa.float64(): "DOUBLE PRECISION",
    pa.bool_(): "BOOLEAN",
    **dict.fromkeys((pa.binary(), pa.large_binary(), pa.binary_view()), "BYTEA"),
    **dict.fromkeys((pa.date32(), pa.date64()), "DATE"),
}


def postgres_type(dtype: pa.DataType) -> str:
    """Return the PostgreSQL type for an Arrow type, falling back to TEXT.

    Lists, maps and structs map to JSONB, which Spark's JDBC dialect can't create.
    """
    if pa.types.is_dictionary(dtype):
        return postgres_type(dtype.value_type)
    if pa.types.is_nested(dtype):
        return JSONB
    if pa.types.is_timestamp(dtype):
        return "TIMESTAMPTZ" if dtype.tz else "TIMESTAMP"
    if pa.types.is_decimal(dtype) and dtype.precision <= 38:
        return f"NUMERIC({dtype.precision},{dtype.scale})"
    return next(
        (
            pg_type
            for arrow_type, pg_type in _SCALAR_TYPES.items()
            if dtype == arrow_type
        ),
        "TEXT",
    )
