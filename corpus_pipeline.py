"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last returns the retained documents with their input columns. See each
stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.llm.corpus import unique_column_name
from ratemart.llm.decontamination import drop_contaminated
from ratemart.llm.jaccard_join import drop_near_duplicates
from ratemart.llm.line_dedup import dedup_lines
from ratemart.llm.packing import pack_documents
from ratemart.llm.queries import read_table, tokenizer_file, training_labels
from ratemart.llm.token_counts import count_tokens
from ratemart.llm.toxicity import drop_toxic, fit_toxicity
from ratemart.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar. Null and empty texts are retained."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, drop documents left blank, and recompute `n_chars` for modified texts.

    Texts that were already null or blank are retained.
    """
    runs_column = unique_column_name(docs.columns, "removed_runs")
    is_modified = F.size(runs_column) > 0
    return (
        dedup_lines(docs, runs_column=runs_column)
        .filter(~is_modified | F.col("text").rlike(r"(?U)\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(runs_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words form singleton clusters."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk. Texts without tokens get a null bin."""
    return pack_documents(
        count_tokens(docs, tokenizer_file()), tokens=F.col("n_tokens")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
