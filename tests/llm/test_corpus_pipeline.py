"""Tests for the corpus pipeline. All text is synthetic."""

import corpus_pipeline
from ratemart.session import materialize
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import (
    create_documents,
    random_text,
    count_reference_tokens,
    with_conflicting_columns,
)


def write_tables(spark, output_dir, document_rows, benchmark_rows):
    with_conflicting_columns(create_documents(spark, document_rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_dataframe(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    create_dataframe(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    footer = random_text(1, 15)
    essay = random_text(2, 5000)
    benchmark_text = random_text(3, 30)
    rows = [
        (1, f"{random_text(4, 40)}\n{footer}"),
        (2, f"{random_text(5, 40)}\n{footer}"),
        (3, essay),
        (4, None),
        (5, ""),
    ]
    rows += [(None, random_text(6, 40)), rows[0]]
    rows += [
        (10, "I will kill you"),
        (11, essay),
        (12, f"{essay} too"),
        (13, f"so {benchmark_text}"),
    ]
    input_dir = write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10], [11], [12, 1], [13]]
    ):
        docs = materialize(stage(spark, docs, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert_same_rows(docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert_same_rows(
        docs.filter("doc_id = 2").select("text", "n_chars"),
        [(random_text(5, 40), len(random_text(5, 40)))],
    )

    token_counts = (
        corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    expected_texts = [
        rows[0],
        (2, random_text(5, 40)),
        (3, essay),
        (4, ""),
        (5, ""),
        (None, random_text(6, 40)),
    ]
    assert_same_rows(
        token_counts,
        [(doc_id, count_reference_tokens(text)) for doc_id, text in expected_texts],
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
