"""The low-quality texts in these tests are intentionally corrupted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratemart.llm import queries
from ratemart.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    score_quality,
)
from ratemart.llm.tokens import RaggedArray
from ratemart.llm.training import is_held_out, labelled_sample
from tests.helpers import assert_same_rows, create_dataframe, to_tuples
from tests.llm.corpora import create_documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, label int"


def test_dual_coordinate_descent_matches_grid_search():
    points = np.array([-2.0, -1.0, 0.4, -0.2, 1.0, 1.5])
    labels = np.array([-1.0, -1, -1, 1, 1, 1])

    def objective(weight, bias):
        hinge_loss = sum(
            np.maximum(0, 1 - y * (weight * x + bias)) for x, y in zip(points, labels)
        )
        return (weight**2 + bias**2) / 2 + 2 * hinge_loss

    features = RaggedArray(points, np.arange(7))
    (weight,), bias = dual_coordinate_descent(
        features.with_values(np.zeros(6, int)), features, labels, width=1, cost=2.0
    )
    grid = np.linspace(-3, 3, 601)
    assert objective(weight, bias) == pytest.approx(
        objective(*np.meshgrid(grid, grid)).min(), rel=0.01
    )


def test_log_count_ratios_separate_classes_and_ignore_unseen_features():
    ratios = log_count_ratios(
        RaggedArray(np.array([0, 2, 1, 2]), np.array([0, 2, 4])),
        np.array([True, False]),
        1.0,
    )
    assert ratios[:4] == pytest.approx([np.log(2), -np.log(2), 0, 0])


def test_model_generalises_to_unseen_vocabulary_and_scores_edge_case_rows(spark):
    def make_text(seed, vocab_size):
        words = random_text(seed, 60, vocab_size).split()
        return {
            0: " ".join(words[:3] * 2 + sorted(words[:6] * 9)),
            1: "$$ ".join(words),
        }.get(seed % 6, " ".join(words))

    labels_df = create_dataframe(
        spark, [(seed, int(seed % 6 > 1)) for seed in range(120)], LABEL_SCHEMA
    )
    model = fit_quality(
        create_documents(spark, [(seed, make_text(seed, 900)) for seed in range(120)]),
        labels_df,
    )
    scored_df = score_quality(
        create_documents(
            spark, [(seed, make_text(seed, 10**7)) for seed in range(600, 630)]
        ),
        model,
    )
    assert all(
        (row.quality >= 0.5) == (row.doc_id % 6 > 1) for row in scored_df.collect()
    )

    edge_cases_df = with_conflicting_columns(
        create_documents(
            spark, [(None, None), (1, ""), (1, ""), (2, random_text(0, 300_000))]
        )
    )
    null_doc, empty_doc, duplicate_doc, long_doc = (
        score_quality(edge_cases_df, model).drop("text").orderBy("doc_id").collect()
    )
    assert (
        0 <= null_doc.quality == empty_doc.quality == duplicate_doc.quality <= 1
        and long_doc.quality >= 0.5
    )


@pytest.mark.parametrize("labels, side", [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_fit_handles_fewer_than_two_classes(spark, labels, side):
    docs_df = create_documents(spark, [(1, "some text"), (2, "other words")])
    model = fit_quality(docs_df, create_dataframe(spark, labels, LABEL_SCHEMA))
    assert [
        np.sign(row.quality - 0.5) for row in score_quality(docs_df, model).collect()
    ] == [side, side]
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = create_documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels_df = create_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        labelled_sample(docs_df, labels_df, 10).select("label", "text"),
        [(1, "a"), (0, None)],
    )
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    assert (
        queries.training_labels(spark, sample_dir, "quality")
        .filter(is_held_out())
        .isEmpty()
    )
    scored_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    assert all(
        recall > 0.85
        for _, recall in to_tuples(
            scored_df.filter("held_out").groupBy("quality").agg(F.avg(is_correct))
        )
    )
