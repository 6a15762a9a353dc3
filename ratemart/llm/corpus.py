"""Shared helpers for corpus operators: document keys, joins and document-level text functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ratemart.llm.tokens import text_slices
from ratemart.sources.storage import ship_package


def document_key() -> Column:
    """Build a non-null document key that sorts by `doc_id`, with null ids last.

    Rows with the same id and text are the same document. Rows with the same id but different text are distinct.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def unique_column_name(existing_columns: Sequence[str], name: str) -> str:
    """Return a temporary column name that doesn't collide with `existing_columns`."""
    while name in {column.lower() for column in existing_columns}:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results` on its `doc` key, adding the matching row as the struct `output_col` (null if unmatched)."""
    result_structs = results.select(F.struct("*").alias(output_col))
    return docs.join(result_structs, document_key() == F.col(output_col)["doc"], "left")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on a struct of `keys`, so that adaptive query execution can split skewed partitions.

    A join directly on the key columns would reuse the aggregate's partitions, which Spark never splits.
    """
    keyed_df = agg_df.select(
        F.struct(*keys).alias("join_key"), *agg_df.drop(*keys).columns
    )
    return df.join(keyed_df, F.struct(*keys) == F.col("join_key"), how).drop("join_key")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df.columns, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded batches of complete texts. Only the text column leaves the JVM."""
    ship_package(spark)

    @F.arrow_udf(return_type)
    def map_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in text_slices(texts)])

    return map_batches(sanitize_text(column))
