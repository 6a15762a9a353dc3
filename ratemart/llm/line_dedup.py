"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A line id is a 96-bit hash of the trimmed line. Blank lines have no id, so runs can span them. The implementation
uses only DataFrame functions and shuffles document text once, to remove the duplicate runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.corpus import (
    join_document_results,
    document_key,
    join_aggregate,
    let,
    unique_column_name,
)
from ratemart.llm.suffix_array import longest_earlier_matches, sort_suffixes
from ratemart.session import materialize

_LINE_ID = ["line_hash", "line_check"]
_TRIM_CHARS = " \t\r\f\v\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"


def repeated_line_runs(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, common_from: int = 5
) -> DataFrame:
    """Find maximal runs of lines that duplicate text earlier in the same document or in one with a lower id.

    Returns one row per run with the `doc`, its zero-based `first_line` and `last_line`, the `n_lines` and `n_chars`
    of its non-blank lines, and the `source_doc_id` and `source_line` of its first occurrence. A run needs at least
    `min_lines` lines and `min_chars` characters, so a short line repeated by chance counts only within a longer run.
    Runs shared by at least `common_from` documents are treated as boilerplate and are exempt from `min_chars`.
    """
    lines = materialize(_repeated_lines(docs))
    matches = longest_earlier_matches(sort_suffixes(lines, _LINE_ID))
    # Keep the longest match ending on each line; the others are suffixes of it.
    runs = matches.groupBy((F.col("position") + F.col("length") - 1).alias("last")).agg(
        F.min("position").alias("position"),
        F.min_by("source", "position").alias("source"),
    )
    boilerplate_runs = _common_short_runs(lines, min_chars, common_from).withColumn(
        "is_common", F.lit(True)
    )
    runs = runs.withColumn("is_common", F.lit(False)).unionByName(boilerplate_runs)
    preceding = (
        Window.partitionBy("doc")
        .orderBy("position", F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    start_lines = lines.select(
        "position", "doc", F.col("line_no").alias("first_line"), "chars_before"
    )
    end_lines = lines.select(
        F.col("position").alias("last"),
        F.col("line_no").alias("last_line"),
        (F.col("chars_before") + F.col("chars")).alias("chars_through"),
    )
    source_lines = lines.select(
        F.col("position").alias("source"),
        F.col("doc.doc_id").alias("source_doc_id"),
        F.col("line_no").alias("source_line"),
    )
    return (
        runs.join(end_lines, "last")
        .join(start_lines, "position")
        .withColumn("n_lines", F.col("last") - F.col("position") + 1)
        .withColumn("n_chars", F.col("chars_through") - F.col("chars_before"))
        .filter(
            (F.col("n_lines") >= min_lines)
            & ((F.col("n_chars") >= min_chars) | F.col("is_common"))
        )
        .withColumn("reached", F.max("last").over(preceding))
        .filter(F.col("reached").isNull() | (F.col("reached") < F.col("last")))
        .join(source_lines, "source")
        .select(
            "doc",
            "first_line",
            "last_line",
            "n_lines",
            "n_chars",
            "source_doc_id",
            "source_line",
        )
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    runs_column: str = "removed_runs",
    common_from: int = 5,
) -> DataFrame:
    """Remove the runs found by `repeated_line_runs` from each `text` and list them in order in `runs_column`.

    All rows and the first occurrence of every line are kept, so a fully duplicated document ends up with empty or
    blank text. Null and empty texts are unchanged. Rows with the same id and text count as one document and get the
    same result; null ids sort last. Other columns pass through, and an existing `runs_column` is overwritten.
    """
    runs = repeated_line_runs(docs, min_chars, min_lines, common_from)
    run_struct = F.struct(*(column for column in runs.columns if column != "doc"))
    runs_by_doc = runs.groupBy("doc").agg(
        F.sort_array(F.collect_list(run_struct)).alias("runs")
    )

    result_column = unique_column_name(docs.columns, "found")
    removed_runs = F.col(result_column)["runs"]
    text = F.when(removed_runs.isNull(), F.col("text")).otherwise(
        _remove_runs(F.col("text"), removed_runs)
    )
    updates = {"text": text, runs_column: F.coalesce(removed_runs, F.array())}
    return (
        join_document_results(docs, runs_by_doc, result_column)
        .withColumns(updates)
        .drop(result_column)
    )


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, grouped into sequences for suffix sorting.

    Unique lines make up most of a corpus and cannot be part of a repeated run, so they only delimit sequences.
    """

    def fingerprint_line(text: Column, line_no: Column) -> Column:
        line = F.btrim(text, F.lit(_TRIM_CHARS))
        hashes = F.xxhash64(line).alias("line_hash"), F.hash(line).alias("line_check")
        return F.struct(
            line_no.alias("line_no"), F.length(line).alias("chars"), *hashes
        )

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), fingerprint_line),
        lambda line: line["chars"] > 0,
    )
    lines = docs.select(document_key(), "text").select(
        "doc", F.posexplode(non_blank).alias("ordinal", "line")
    )
    lines = materialize(lines.select("doc", "ordinal", "line.*"))
    duplicate_ids = lines.groupBy(*_LINE_ID).count().filter(F.col("count") > 1)
    duplicate_lines = join_aggregate(
        lines, duplicate_ids, _LINE_ID, "left_semi"
    ).distinct()

    doc_window = Window.partitionBy("doc").orderBy("line_no")
    sequence_window = Window.partitionBy("doc", "lines_skipped")
    return (
        duplicate_lines.withColumn(
            "lines_skipped", F.col("ordinal") - F.row_number().over(doc_window)
        )
        .withColumn("chars_before", F.sum("chars").over(doc_window) - F.col("chars"))
        .withColumn(
            "offset", F.row_number().over(sequence_window.orderBy("line_no")) - 1
        )
        .withColumn("length", F.count("*").over(sequence_window))
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "line_no")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn("end", F.col("start") + F.col("length"))
        .drop("ordinal", "lines_skipped", "offset", "length")
    )


def _common_short_runs(lines: DataFrame, min_chars: int, common_from: int) -> DataFrame:
    """Find repeats of short runs shared by at least `common_from` documents, at most `min_chars` runs per line."""
    lookahead_window = (
        Window.partitionBy("start")
        .orderBy("chars_before")
        .rangeBetween(0, max(min_chars - 1, 0))
    )
    run = F.slice("ahead", 1, F.col("n_lines"))
    run_key = ["run_hash", "run_check"]
    runs = (
        lines.filter(F.col("chars") < min_chars)
        .select(
            "doc",
            "position",
            F.collect_list(F.struct(*_LINE_ID)).over(lookahead_window).alias("ahead"),
        )
        .withColumn("n_lines", F.explode(F.sequence(F.lit(1), F.size("ahead"))))
        .select(
            "doc",
            "position",
            "n_lines",
            F.xxhash64(run).alias("run_hash"),
            F.hash(run).alias("run_check"),
        )
    )
    counts = runs.groupBy(*run_key).agg(
        F.count_distinct("doc").alias("documents"), F.min("position").alias("source")
    )
    return (
        join_aggregate(runs, counts.filter(F.col("documents") >= common_from), run_key)
        .filter(F.col("position") > F.col("source"))
        .select(
            "position",
            (F.col("position") + F.col("n_lines") - 1).alias("last"),
            "source",
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        run_ends = F.concat(F.array(F.lit(-1)), runs["last_line"])
        run_starts = F.concat(runs["first_line"], F.array(F.size(lines)))
        gaps = F.zip_with(
            run_ends,
            run_starts,
            lambda low, high: F.when(high - low > 1, F.sequence(low + 1, high - 1)),
        )
        return F.array_join(
            F.transform(
                F.flatten(F.array_compact(gaps)), lambda line_no: lines[line_no]
            ),
            "\n",
        )

    return let(F.split(text, "\n"), join_remaining_lines)
