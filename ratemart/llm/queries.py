"""Jobs that run the corpus operators on a directory of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.llm.chat import render_per_participant
from ratemart.llm.decontamination import flag_contamination
from ratemart.llm.html_text import extract_text
from ratemart.llm.jaccard_join import near_duplicate_classes
from ratemart.llm.line_dedup import dedup_lines
from ratemart.llm.packing import pack_documents
from ratemart.llm.quality import fit_quality, score_quality
from ratemart.llm.token_counts import count_tokens
from ratemart.llm.top_k import quantize, top_k_inner_product
from ratemart.llm.toxicity import REJECT_THRESHOLD, fit_toxicity, score_toxicity
from ratemart.llm.training import is_held_out

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column, excluding rows held out for evaluation."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a training sequence. Near duplicates never share a sequence."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_counts = count_tokens(docs, tokenizer_file(tokenizer_dir))
    return pack_documents(
        docs_with_counts, tokens=F.col("n_tokens"), classes=near_duplicate_classes(docs)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report where each run first occurred."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list the patterns of the contributing clauses."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    )
    patterns = F.sort_array(F.array_distinct("clauses.pattern")).alias("patterns")
    return scored.select(
        *_prediction_columns("toxicity", REJECT_THRESHOLD),
        F.size("clauses").alias("n_clauses"),
        patterns,
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class id (the lowest member id), link count and class size."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(
        "doc.doc_id",
        F.col("representative.doc_id").alias("class_id"),
        "n_links",
        "class_size",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier and score each document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, training_labels(spark, data_dir, "quality"))
    )
    return scored.select(*_prediction_columns("quality", 0.5))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "matches")


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    ]
