"""Tests for warehouse write operations and their guarantees on failure."""

import pytest
from pyspark.sql import functions as F

from ratemart.functions.dates import ALL_DATES, DateRange
from ratemart.operators.columns import ColumnMismatchError, sanitize_columns
from ratemart.warehouse import Warehouse
from tests.helpers import assert_same_rows, parse_date, create_dataframe, to_tuples

FIRST = parse_date("2024-03-01")
SECOND = parse_date("2024-03-02")
THIRD = parse_date("2024-03-03")


def rows(spark, *values):
    return create_dataframe(spark, values, "n int, biz_date date")


def make_failing_dataframe(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).filter(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )


def test_replace_dates_clears_dates_without_rows_only_within_range(spark, warehouse):
    warehouse.replace_dates(
        "t", rows(spark, (1, FIRST), (2, SECOND), (3, THIRD)), ALL_DATES
    )
    unchanged_files = [
        path for path in warehouse.read("t").inputFiles() if str(FIRST) in path
    ]
    warehouse.replace_dates("t", rows(spark, (30, THIRD)), DateRange(SECOND, THIRD))
    assert_same_rows(warehouse.read("t"), [(1, FIRST), (30, THIRD)])
    assert unchanged_files[0] in warehouse.read("t").inputFiles()


def test_replace_dates_with_reversed_range_is_noop(spark, warehouse):
    warehouse.replace_dates("t", rows(spark, (2, SECOND)), ALL_DATES)
    warehouse.replace_dates("t", rows(spark), DateRange(THIRD, FIRST))
    assert to_tuples(warehouse.read("t")) == [(2, SECOND)]


def test_failed_overwrite_preserves_existing_partition(spark, warehouse):
    warehouse.replace_dates("t", rows(spark, (1, FIRST)), ALL_DATES)
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.overwrite_partitions(
            "t", make_failing_dataframe(rows(spark, (2, FIRST))), ["biz_date"]
        )
    assert to_tuples(warehouse.read("t")) == [(1, FIRST)]


def test_replace_dates_preserves_other_partitions_of_manually_created_table(
    spark, warehouse
):
    rows(spark, (1, FIRST), (2, SECOND)).write.partitionBy("biz_date").saveAsTable(
        warehouse.qualified("t")
    )
    warehouse.replace_dates("t", rows(spark, (20, SECOND)), DateRange(SECOND, SECOND))
    assert_same_rows(warehouse.read("t"), [(1, FIRST), (20, SECOND)])
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_append_resolves_columns_by_name_and_rejects_mismatches(spark, warehouse):
    warehouse.append("t", create_dataframe(spark, [("a1", "b1")], "a string, b string"))
    warehouse.append("t", create_dataframe(spark, [("b2", "a2")], "b string, a string"))
    with pytest.raises(ColumnMismatchError) as exc_info:
        warehouse.append(
            "t", create_dataframe(spark, [("a3", "c3")], "a string, c string")
        )
    assert (exc_info.value.missing_in_rows, exc_info.value.missing_in_table) == (
        ["b"],
        ["c"],
    )
    assert_same_rows(warehouse.read("t"), [("a1", "b1"), ("a2", "b2")])


def test_append_new_is_idempotent_after_partial_write(spark, warehouse):
    class FailingWarehouse(Warehouse):
        def append(self, table, rows, partition_by=()):
            """Write one row's data file, then fail before the catalog is updated."""
            table_path = f"{spark.catalog.getDatabase(self.name).locationUri}/{table}"
            rows.filter("n = 1").write.partitionBy(partition_by).parquet(
                table_path, mode="append"
            )
            raise ConnectionError

    batch_df = rows(spark, (1, FIRST), (2, FIRST), (2, SECOND))
    with pytest.raises(ConnectionError):
        FailingWarehouse(spark, warehouse.name).append_new("t", batch_df, key="n")
    for _ in range(2):
        warehouse.append_new("t", batch_df, key="n")
        assert_same_rows(warehouse.read("t"), batch_df)


def test_upsert_treats_null_keys_as_equal(spark, warehouse):
    schema = "k string, n int, biz_date date"
    keys = ["biz_date", "k"]
    warehouse.upsert(
        "t",
        create_dataframe(
            spark, [(None, 1, FIRST), ("", 2, FIRST), (None, 3, SECOND)], schema
        ),
        keys,
    )
    warehouse.upsert("t", create_dataframe(spark, [(None, 10, FIRST)], schema), keys)
    assert_same_rows(
        warehouse.read("t"), [(None, 10, FIRST), ("", 2, FIRST), (None, 3, SECOND)]
    )


def test_replace_table_changes_data_and_schema_only_after_successful_write(
    spark, warehouse
):
    warehouse.replace_table("t", rows(spark, (1, FIRST)))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_table("t", make_failing_dataframe(rows(spark, (2, FIRST))))
    assert to_tuples(warehouse.read("t")) == [(1, FIRST)]
    warehouse.replace_table("t", rows(spark, (3, FIRST)).drop("biz_date"))
    assert to_tuples(warehouse.read("t")) == [(3,)]


def test_publish_is_atomic_across_tables(spark, warehouse):
    def query_published_tables():
        return spark.sql(
            f"SELECT n FROM {warehouse.name}.a UNION ALL SELECT n FROM {warehouse.name}.b"
        )

    warehouse.publish({"a": rows(spark, (1, FIRST)), "b": rows(spark, (1, FIRST))})
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish(
            {
                "a": rows(spark, (2, FIRST)),
                "b": make_failing_dataframe(rows(spark, (2, FIRST))),
            }
        )
    assert to_tuples(query_published_tables()) == [(1,), (1,)]
    warehouse.publish({"a": rows(spark, (3, FIRST)), "b": rows(spark, (3, FIRST))})
    assert to_tuples(query_published_tables()) == [(3,), (3,)]


def test_reader_snapshot_is_isolated_from_next_publish(spark, warehouse):
    warehouse.publish({"a": rows(spark, (1, FIRST)), "b": rows(spark, (1, FIRST))})
    (snapshot_df,) = warehouse.read_published("a")
    warehouse.publish({"a": rows(spark, (2, FIRST))})
    assert [
        df.first().n for df in (snapshot_df, warehouse.read("a"), warehouse.read("b"))
    ] == [1, 2, 1]


def test_empty_publish_does_not_expose_stale_rows(spark, warehouse):
    for version in ([(1, FIRST)], [(2, FIRST)], []):
        warehouse.publish({"a": rows(spark, *version)})
    assert warehouse.read("a").isEmpty()


def test_date_filter_on_published_table_prunes_month_partitions(spark, warehouse):
    def get_partition_filters(df):
        return (
            df._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
            .metadata()
            .apply("PartitionFilters")
        )

    all_rows = [(1, parse_date("2024-02-29")), (2, FIRST), (3, SECOND), (4, None)]
    for _ in range(3):
        warehouse.publish({"a": rows(spark, *all_rows)})
    assert_same_rows(warehouse.read("a"), all_rows)
    one_day_df = spark.sql(
        f"SELECT n FROM {warehouse.name}.a WHERE biz_date = '{FIRST}'"
    )
    (recent_df,) = warehouse.read_published("a", since=SECOND)
    assert (to_tuples(one_day_df), to_tuples(recent_df)) == ([(2,)], [(3, SECOND)])
    assert " = 202403" in get_partition_filters(one_day_df)
    assert " >= 202403" in get_partition_filters(recent_df)


def test_publish_supports_table_without_month_partitions(spark, warehouse):
    warehouse.create(
        "a_slots", rows(spark).withColumn("slot", F.lit(0)).schema, ["slot"]
    )
    warehouse.publish({"a": rows(spark, (1, FIRST), (2, SECOND))})
    assert to_tuples(warehouse.read_published("a", since=SECOND)[0]) == [(2, SECOND)]


def test_publish_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish({"a": rows(spark, (1, FIRST))})
    with pytest.raises(ColumnMismatchError):
        warehouse.publish({"a": rows(spark, (2, FIRST)).drop("n")})
    assert to_tuples(warehouse.read("a")) == [(1, FIRST)]


@pytest.mark.parametrize("names", [("a b", "a-b"), ("fine", " ")])
def test_sanitize_columns_rejects_blank_and_colliding_names(spark, names):
    with pytest.raises(ValueError, match="blank or collide"):
        sanitize_columns(rows(spark).toDF(*names))


@pytest.mark.parametrize("copies", [2, 200_000])
def test_append_new_deduplicates_and_skips_existing_keys_per_date(
    spark, warehouse, copies
):
    schema = "k string, n int, biz_date date"
    existing_rows = [("old", 0, FIRST), (None, 0, FIRST)]
    new_rows = [
        ("old", 1, SECOND),
        ("new", 1, FIRST),
        ("new", 2, FIRST),
        (None, 0, FIRST),
        ("old", 3, None),
    ]
    warehouse.append_new(
        "t", create_dataframe(spark, existing_rows, schema), "k", distinct=True
    )
    incoming_df = (
        create_dataframe(spark, [*new_rows, ("old", 9, FIRST)], schema)
        .crossJoin(spark.range(copies))
        .drop("id")
    )
    warehouse.append_new("t", incoming_df, "k", distinct=True)
    assert_same_rows(warehouse.read("t"), existing_rows + new_rows)
