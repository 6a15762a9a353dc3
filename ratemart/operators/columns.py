"""Generic column transformations that conform a DataFrame to a target schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StructType,
    YearMonthIntervalType,
)

from ratemart.functions.text import clean_name, quoted

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame's columns don't match those of the target table."""

    def __init__(
        self, table: str, missing_in_rows: list[str], missing_in_table: list[str]
    ):
        super().__init__(
            f"columns differ from those of {table}: "
            f"the rows lack {missing_in_rows}, the table lacks {missing_in_table}"
        )
        self.missing_in_rows = missing_in_rows
        self.missing_in_table = missing_in_table


def align_columns(df: DataFrame, table: str, table_columns: Iterable[str]) -> DataFrame:
    """Reorder columns to match the table. Raise `ColumnMismatchError` if the sets of names differ."""
    expected, actual = list(table_columns), df.columns
    if set(expected) != set(actual):
        raise ColumnMismatchError(
            table,
            sorted(set(expected) - set(actual)),
            sorted(set(actual) - set(expected)),
        )
    return df.select(*map(quoted, expected))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, in mapping order."""
    return df.select(*map(quoted, mapping)).toDF(*mapping.values())


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, with each table's name in a leading `label_column`. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Give every column a database-safe name. Raise `ValueError` if any resulting name is blank or duplicated."""
    names = [clean_name(column) for column in df.columns]
    name_counts = Counter(names)
    invalid_columns = [
        column
        for column, name in zip(df.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"these column names are blank or collide once cleaned: {invalid_columns}"
        )
    return df.toDF(*names)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_columns_by_type(
        df, (FloatType, DoubleType), lambda col: F.when(~F.isnan(col), col)
    )


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array, map and struct column to a JSON string, preserving nested nulls."""
    return _transform_columns_by_type(
        df,
        (ArrayType, MapType, StructType),
        lambda col: F.to_json(col, LOSSLESS_JSON_OPTIONS),
    )


def flatten(df: DataFrame) -> DataFrame:
    """Convert columns for a sink that doesn't support nested types, NaN or intervals."""
    unsupported_types = (DayTimeIntervalType, YearMonthIntervalType, NullType)
    return _transform_columns_by_type(
        nested_to_json(normalize_nulls(df)),
        unsupported_types,
        lambda col: col.cast("string"),
    )


def flatten_to_text(df: DataFrame) -> DataFrame:
    """Apply `flatten` and hex-encode binary columns, which CSV and spreadsheets can't store."""
    return _transform_columns_by_type(
        flatten(df), (BinaryType,), lambda col: F.lower(F.hex(col))
    )


def _transform_columns_by_type(
    df: DataFrame, types: tuple[type, ...], transform: Callable[[Column], Column]
) -> DataFrame:
    matching_columns = [
        field.name for field in df.schema if isinstance(field.dataType, types)
    ]
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in matching_columns}
    )
