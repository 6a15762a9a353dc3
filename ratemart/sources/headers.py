"""Header validation for export files, run before loading."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import FEEDS, Feed
from ratemart.functions.text import clean_name
from ratemart.sources.manifest import table_files
from ratemart.sources.staging import HeaderRule, inspect_files


def expected_names(headers: Iterable[str], header_rule: HeaderRule) -> Column:
    return F.lit([header_rule(header) for header in headers])


def expected_feed_names(
    header_rule: HeaderRule, feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Return the expected column names for an inspected file, based on its `feed`."""
    return F.coalesce(
        *(
            F.when(
                F.col("feed") == feed.name, expected_names(feed.headers, header_rule)
            )
            for feed in feeds
        )
    )


def column_problems(expected: Column) -> Column:
    """Compare an inspected file's `names` with `expected` and return an array of (`column_name`, `problem`)."""
    names = F.col("names")

    def tag_columns(columns: Column, problem: str) -> Column:
        return F.transform(
            columns,
            lambda name: F.struct(
                name.alias("column_name"), F.lit(problem).alias("problem")
            ),
        )

    return F.concat(
        tag_columns(F.array_except(expected, names), "missing"),
        tag_columns(F.array_except(names, expected), "unexpected"),
        tag_columns(
            F.filter(expected, lambda name: _count_occurrences(name) > 1), "repeated"
        ),
    )


def rejection_reason(expected: Column) -> Column:
    """Return a message explaining why an inspected file can't be loaded, or null if it is valid."""
    messages = F.transform(
        column_problems(expected),
        lambda issue: F.format_string(
            "%s column '%s'", issue.problem, issue.column_name
        ),
    )
    has_mismatch = F.sort_array("names") != F.sort_array(expected)
    return F.coalesce("error", F.when(has_mismatch, F.array_join(messages, "; ")))


def sanitize_headers(files: DataFrame) -> DataFrame:
    """Map each readable file's headers to database-safe names, flagging blank names and collisions."""
    name = F.col("clean_name")
    return (
        _read_headers(table_files(files))
        .select("*", F.posexplode("names").alias("place", "clean_name"))
        .select(
            "file_path",
            (F.col("place") + 1).alias("column_no"),
            F.get("header", "place").alias("header"),
            "clean_name",
            F.when(name == "", "blank")
            .when(_count_occurrences(name) > 1, "collision")
            .alias("problem"),
        )
    )


def check_export_columns(files: DataFrame) -> DataFrame:
    """Validate readable exports against their feeds, returning one row per missing, unexpected or repeated column."""
    exports = table_files(files).filter(F.col("feed").isNotNull())
    return _read_headers(exports).select(
        "file_path", "feed", F.inline(column_problems(expected_feed_names(clean_name)))
    )


def _read_headers(files: DataFrame) -> DataFrame:
    return inspect_files(files, clean_name).filter(F.col("error").isNull())


def _count_occurrences(name: Column) -> Column:
    return F.size(F.filter("names", lambda other: other == name))
