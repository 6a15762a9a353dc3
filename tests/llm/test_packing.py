import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemart.llm import queries
from ratemart.llm.packing import best_fit, pack_documents, packed_sequences
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import (
    create_documents,
    random_text,
    count_reference_tokens,
    with_conflicting_columns,
)

BITMASKS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def brute_force_best_fit(items, capacity, source_limit):
    bins = []
    for item in items:
        size, source, cluster = item
        feasible_bins = [
            (capacity - sum(other[0] for other in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(other[0] for other in bin_items) + size <= capacity
            and sum(bool(source) and other[1] == source for other in bin_items)
            < source_limit
            and not any(cluster and other[2] == cluster for other in bin_items)
        ]
        remaining_capacity, bin_id = min(feasible_bins, default=(capacity, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(item)
        yield bin_id, capacity - remaining_capacity


def assert_valid_bins(placements, capacity, source_limit):
    bins = defaultdict(list)
    for piece in sorted(
        (row for row in placements if row.n_tokens), key=lambda row: row.bin_offset
    ):
        bins[piece.bin_id].append(piece)
    for pieces in bins.values():
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in pieces
        ] == offsets and total_tokens <= capacity
        assert (
            max(
                Counter(piece.source for piece in pieces if piece.source).values(),
                default=0,
            )
            <= source_limit
        )
        assert len({piece.cluster for piece in pieces}) == len(pieces)
    return sum(row.n_tokens for row in placements) / (capacity * len(bins))


@given(
    st.lists(
        st.tuples(st.integers(1, 12), BITMASKS, BITMASKS), min_size=1, max_size=60
    ),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(items, source_limit):
    assert list(best_fit(*zip(*items), 12, source_limit)) == list(
        brute_force_best_fit(items, 12, source_limit)
    )


def test_packing_handles_skew_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, "", f"s{i % 50}" if i % 3 else "hot", rng.randint(1, 60), i * (i % 3 != 1))
        for i in range(3000)
    ]
    docs_df = create_dataframe(
        spark, rows, "doc_id long, text string, source string, length int, family long"
    )
    options = dict(
        capacity=64,
        source_limit=1,
        tokens=F.col("length"),
        cluster=F.col("family"),
        pieces_per_shard=500,
    )
    placements = pack_documents(docs_df, **options).collect()
    assert sorted(row.doc_id for row in placements) == list(range(3000))
    assert assert_valid_bins(placements, 64, 1) > 0.9
    assert_same_rows(pack_documents(docs_df.repartition(5), **options), placements)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        (1, random_text(1, 50_000)),
        (2, "a b"),
        (2, "c  d\ne"),
        (None, "f"),
        (3, None),
        (4, " "),
        (5, "a b"),
    ]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    docs_df = docs_df.union(docs_df)
    placements_df = pack_documents(docs_df, capacity=128)
    pieces = placements_df.orderBy("piece").collect()
    assert_valid_bins(pieces, 128, 2)
    assert sorted(row.doc_id for row in pieces if row.bin_id is None) == [3, 4]

    sequences = {
        row.bin_id: row.tokens
        for row in packed_sequences(placements_df, docs_df).collect()
    }
    unpacked_tokens = defaultdict(list)
    for row in (row for row in pieces if row.n_tokens):
        unpacked_tokens[row.doc_id, row.text_hash] += sequences[row.bin_id][
            row.bin_offset : row.bin_offset + row.n_tokens
        ]
    expected = [
        (doc_id, text.split()) for doc_id, text in rows if text and text.split()
    ]
    assert_same_rows(
        [(key[0], tokens) for key, tokens in unpacked_tokens.items()], expected
    )


def test_empty_table(spark):
    assert pack_documents(create_documents(spark, [])).collect() == []


def test_job_assigns_near_duplicates_to_separate_bins(spark, tmp_path):
    near_duplicates = [
        (doc_id, f"{random_text(1, 80)} copy{doc_id}", f"site{doc_id}")
        for doc_id in range(1200)
    ]
    punctuation_rows = [(2000, "?!", "a"), (2001, "?!", "b")]
    unique_rows = [
        (doc_id, random_text(doc_id, 30), f"site{doc_id}")
        for doc_id in range(3000, 3020)
    ]
    docs_df = create_dataframe(
        spark,
        near_duplicates + punctuation_rows + unique_rows + near_duplicates[:3],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    placements = queries.best_fit_packing(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in placements) == [
        row[0] for row in near_duplicates + punctuation_rows + unique_rows
    ]
    bin_by_doc_id = {row.doc_id: row.bin_id for row in placements}
    assert (
        len({bin_by_doc_id[row[0]] for row in near_duplicates})
        == len(set(bin_by_doc_id.values()))
        == len(near_duplicates)
    )
    assert bin_by_doc_id[2000] != bin_by_doc_id[2001]


def test_job_splits_text_without_spaces_by_token_count(spark, tmp_path):
    text = random_text(1, 1500).replace(" ", ",")
    create_documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = queries.best_fit_packing(spark, str(tmp_path)).orderBy("piece").collect()
    n_full_pieces, remainder = divmod(count_reference_tokens(text), 2048)
    assert n_full_pieces and [piece.n_tokens for piece in pieces] == [
        2048
    ] * n_full_pieces + [remainder]


def test_job_achieves_high_packing_efficiency(spark, sample_dir):
    assert (
        assert_valid_bins(
            queries.best_fit_packing(spark, sample_dir).collect(), 2048, 2
        )
        > 0.97
    )
