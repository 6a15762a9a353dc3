import math

import numpy as np
from pyspark.sql import functions as F

from ratemart.llm import queries
from ratemart.llm.sql import TOP_INNER_PRODUCTS_SQL
from ratemart.llm.top_k import quantize, replicate_to_blocks, top_k_inner_product
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    to_tuples,
)
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_BLOCKS = dict(
    max_pivots=40, sample_size=500, block_queries=8, block_candidates=100
)


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
        )
        ranked = sorted(
            (-min(score, 2**63 - 1), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_pruning_clustered_vectors_preserves_exact_results(spark):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8)[np.arange(1200) % 8] + rng.normal(0, 8, (1200, 8))
    candidate_rows = list(enumerate(points.astype(int).tolist()))
    query_rows = candidate_rows[::3]
    input_dfs = create_dataframe(spark, query_rows, VECTOR_SCHEMA), create_dataframe(
        spark, candidate_rows, VECTOR_SCHEMA
    )
    assert_same_rows(
        top_k_inner_product(*input_dfs, 5, **SMALL_BLOCKS),
        brute_force_top_k(query_rows, candidate_rows, 5),
    )

    candidate_counts_df = (
        replicate_to_blocks(*input_dfs, 5, **SMALL_BLOCKS)
        .filter(~F.col("is_query"))
        .groupBy("group", "query_block")
        .count()
    )
    assert candidate_counts_df.agg(F.avg("count")).first()[0] < len(candidate_rows) / 3


def test_splits_cell_of_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    points = (
        np.random.default_rng(1).integers(-4, 5, (900, 3))
        * (np.arange(900) % 7 + 1)[:, None]
    )
    candidate_rows = [
        (vec_id, [9, 9, 9] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(points.tolist())
    ]
    input_dfs = create_dataframe(
        spark, candidate_rows[::10], VECTOR_SCHEMA
    ), create_dataframe(spark, candidate_rows, VECTOR_SCHEMA)
    assert_same_rows(
        top_k_inner_product(*input_dfs, 10, **SMALL_BLOCKS),
        brute_force_top_k(candidate_rows[::10], candidate_rows, 10),
    )

    block_sizes_df = (
        replicate_to_blocks(*input_dfs, 10, **SMALL_BLOCKS)
        .groupBy("group", "query_block", "candidate_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 160


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0]),
        (4, [-1, 5, 7]),
        (5, [2**30 + 1, 1]),
        (6, [2**31 + 1]),
        (7, [2**40]),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [3, 0]),
        (None, [9, 9]),
        (8, None),
        (9, [1, None]),
    ]
    vectors_df = with_conflicting_columns(create_dataframe(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(
        top_k_inner_product(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = create_dataframe(spark, [], VECTOR_SCHEMA)
    single_row_df = create_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    for input_dfs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_product(*input_dfs).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = create_dataframe(
        spark, [([0.5, -0.0001, None, math.nan, -math.inf],)], "embedding array<float>"
    )
    assert to_tuples(embeddings_df.select(quantize(F.col("embedding")))) == [
        ([512, -1, None, None, None],)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_dir), TOP_INNER_PRODUCTS_SQL, sample_dir
    )
