import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ratemart.llm import queries
from ratemart.llm.chosen_path import candidate_groups, runs_needed, build_sketches
from ratemart.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from ratemart.llm.shingles import min_hashes, shingle_sets
from ratemart.sources.storage import ship_package
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import create_documents, random_text, with_conflicting_columns


def brute_force_jaccard_clusters(rows):
    tokenised_docs = [re.findall(r"[^\W_]+", (text or "").lower()) for _, text in rows]
    doc_shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenised_docs
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(doc_shingles)
            if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for a in doc_shingles
    ]
    for i, (doc_id, _) in enumerate(rows):
        members, frontier = {i}, {i}
        while (
            frontier := {
                neighbour for member in frontier for neighbour in neighbours[member]
            }
            - members
        ):
            members |= frontier
        yield doc_id, min(rows[member][0] for member in members), max(
            len(neighbours[i]) - 1, 0
        ), len(members)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_pair_at_threshold(seed):
    """Return two texts with Jaccard similarity 0.8 (40 and 50 shingles, 40 shared)."""
    return [random_text(seed, 44), random_text(seed, 54)]


def test_matches_brute_force_on_clusters_chains_and_boilerplate(spark):
    chain_words = random_text(2, 900).split()
    texts = [
        apply_random_edits(random_text(1, 120), seed % 5, seed) for seed in range(260)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)]
    texts += [
        f"{random_text(3, 40)} {random_text(seed, 40)}" for seed in range(100, 250)
    ]
    texts += [
        *make_pair_at_threshold(4),
        random_text(5, 43),
        random_text(5, 54),
        random_text(6, 200_000),
        apply_random_edits(random_text(6, 200_000), 99, 0),
    ]
    texts += [None, None, "", "?!", "Two words", "two, WORDS", "two words more"]
    rows = list(enumerate(texts))
    clusters_df = near_duplicate_classes(
        create_documents(spark, rows), bucket_limit=24, block_sets=32
    )
    result_df = clusters_df.select(
        "doc.doc_id", "representative.doc_id", "n_links", "class_size"
    )
    assert_same_rows(result_df, brute_force_jaccard_clusters(rows))


def test_counts_are_exact_for_large_near_duplicate_cluster(spark):
    shared_text = random_text(1, 100)
    rows = [(doc_id, f"{shared_text} copy{doc_id}") for doc_id in range(30_000)] + [
        (-1, random_text(1, 88)),
        (-2, random_text(1, 70)),
    ]
    counts_df = (
        near_duplicate_classes(create_documents(spark, rows))
        .groupBy("representative.doc_id", "n_links")
        .count()
    )
    assert_same_rows(counts_df, [(-1, 30_000, 30_001), (-2, 0, 1)])


def test_min_hashes_estimate_jaccard_similarity_and_are_independent():
    signatures = min_hashes(
        shingle_sets(
            pa.array(
                [text for seed in range(2000) for text in make_pair_at_threshold(seed)]
            )
        ),
        64,
    )
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert collision_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 64), rel=0.1)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_candidate_generation_reaches_target_recall_at_threshold(spark, recall):
    ship_package(spark)
    sketches = build_sketches(
        shingle_sets(
            pa.array(
                [text for seed in range(2000) for text in make_pair_at_threshold(seed)]
            )
        )
    )
    groups_df = candidate_groups(
        spark.createDataFrame(pa.Table.from_struct_array(sketches)), 0.8, recall, 64
    )
    assert groups_df.select("group").distinct().count() >= recall * 2000
    assert runs_needed(0.8, recall, depth=2) < runs_needed(0.8, recall, depth=8)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 200)
    unique_rows = [
        (3, text),
        (3, random_text(2, 50)),
        (None, random_text(3, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents(
            spark,
            [
                *unique_rows,
                *unique_rows,
                (4, apply_random_edits(text, 1, 0)),
                (None, text),
            ],
        )
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), unique_rows)


def test_empty_table(spark):
    assert near_duplicate_classes(create_documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = to_tuples(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.ngram_jaccard_join(spark, sample_dir),
        brute_force_jaccard_clusters(rows),
    )
