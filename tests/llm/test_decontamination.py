"""All questions in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from ratemart.llm import queries
from ratemart.llm.decontamination import drop_contaminated, flag_contamination
from ratemart.llm.templates import canonicalise
from tests.helpers import assert_same_rows, create_dataframe, to_tuples
from tests.llm.corpora import (
    create_documents,
    uses_python_workers,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the market and {} cycles {} {} to the lake. How much further does {} travel than {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bo", 7, "miles", "Bo", "Ann"
)
SHORT_QUESTION = "Which planet has the tallest volcano?"


def test_numbers_names_and_units_become_placeholders(spark):
    canonical = (
        spark.range(1)
        .select(
            canonicalise(F.lit("If Émile pays $1,250.50 for twelve 5kg bags, 多少?"))
        )
        .first()[0]
    )
    assert (
        " ".join(canonical.template)
        == "if <name> pays <unit> <number> for <number> <number> <unit> bags 多 少"
    )
    assert canonical.words[1:5] == ["émile", "pays", "$", "1,250.50"]


def test_multiword_name_or_number_maps_to_one_slot(spark):
    text = "Dr. Mary O'Hara owes Jean-Luc twenty-five or 3 million. Ask Bo, Cy\nDi"
    canonical, canonical_null = (
        spark.range(1)
        .select(canonicalise(F.lit(text)), canonicalise(F.lit(None).cast("string")))
        .first()
    )
    assert (
        " ".join(canonical.template)
        == "<name> owes <name> <number> or <number> <name> <name> <name>"
    )
    assert canonical.bounds == [0, 4, 5, 7, 9, 10, 12, 14, 15, 16]
    assert tuple(canonical_null) == ([], [], [0])


def test_slots_match_values_with_different_word_counts(spark):
    def make_question(walker, cyclist, distance=3, subject=None):
        return QUESTION_TEMPLATE.format(
            walker, distance, "miles", cyclist, 7, "miles", subject or cyclist, walker
        )

    cases = [
        (make_question("Mary Lou", "Jean-Luc", "twenty five"), [(1, 23, 5)]),
        (
            f"Question: {make_question('Mary Lou', 'Dr. Kim Lee', subject='Lee')} Answer: Four",
            [(1, 23, 4)],
        ),
        (make_question("Jo Smith", "Al Smith"), [(1, 23, 4)]),
        (make_question("Mary Lou", "Jean-Luc", subject="Mary Lou"), []),
        ("Mary Lou Van Dyke says " * 10 + ORIGINAL_QUESTION, [(1, 23, 0)]),
        ("Mary Lou Van Dyke says " * 10 + random_text(1, 20), [(3, 20, 0)]),
        ("When did Cy win 2 prizes?", [(2, 8, 2)]),
    ]
    benchmark_df = create_dataframe(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, "When did Ada Vale win two hundred prizes?"),
            (3, random_text(1, 20)),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )
    flagged_df = flag_contamination(
        create_documents(spark, enumerate(text for text, _ in cases)), benchmark_df
    ).orderBy("doc_id")
    actual = [
        [
            (match.item_id, match.matched_words, match.changed_slots)
            for match in row.matches
        ]
        for row in flagged_df.collect()
    ]
    assert actual == [expected for _, expected in cases]


@pytest.mark.parametrize("broadcast_windows", [0, 10**6])
def test_flags_reparameterised_questions_only_with_consistent_slots(
    spark, broadcast_windows
):
    passage = random_text(1, 60)
    consistent_variant = QUESTION_TEMPLATE.format(
        "Cy", "twelve", "km", "Di", 40.5, "km", "Di", "Cy"
    )
    cases = [
        (ORIGINAL_QUESTION, [(1, 23, 0)]),
        (ORIGINAL_QUESTION.upper(), [(1, 23, 0)]),
        (ORIGINAL_QUESTION.lower().replace(" ", " \n "), [(1, 23, 0)]),
        (consistent_variant, [(1, 23, 8)]),
        (
            consistent_variant
            + " "
            + QUESTION_TEMPLATE.format("Di", 1, "feet", "Cy", 2, "feet", "Cy", "Di"),
            [(1, 23, 8)],
        ),
        (QUESTION_TEMPLATE.format("Cy", 3, "miles", "Di", 7, "miles", "Cy", "Di"), []),
        (QUESTION_TEMPLATE.format("Cy", 3, "miles", "Cy", 7, "miles", "Cy", "Cy"), []),
        (QUESTION_TEMPLATE.format("Ann", 3, "hours", "Bo", 7, "kg", "Bo", "Ann"), []),
        (
            QUESTION_TEMPLATE.format("Ann", 3, "miles", "Bo", 7, "miles", "Ann", "Bo"),
            [(1, 19, 0)],
        ),
        (
            f"{SHORT_QUESTION} {' '.join(passage.split()[20:33])}",
            [(2, 6, 0), (3, 13, 0)],
        ),
        (" ".join(passage.split()[20:32]), []),
        ("9 8 7 6 5 4 3 2 1 0 and yes", []),
    ]
    benchmark_df = create_dataframe(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, SHORT_QUESTION),
            (3, passage),
            (4, "1 2 3 4 5 6 7 8 9 10"),
            (5, "yes"),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )
    docs_df = create_documents(
        spark,
        enumerate(
            f"{random_text(2, 30)} {text} {random_text(3, 9)}" for text, _ in cases
        ),
    )
    flagged_df = flag_contamination(
        docs_df, benchmark_df, broadcast_windows=broadcast_windows
    )
    assert not uses_python_workers(flagged_df)
    for row in flagged_df.collect():
        actual = [
            (match.item_id, match.matched_words, match.changed_slots)
            for match in row.matches
        ]
        assert actual == cases[row.doc_id][1]
        assert row.contaminated == bool(row.matches)


def test_flags_slot_heavy_questions_with_substituted_values(spark):
    weights_template = (
        "{} has {} kg, {} has {} kg and {} has {} kg. How many kg in all?"
    )
    distances_text = "Ann ran 1 km, 2 km, 3 km, walked 4 km, 5 km, 6 km, swam 7 km, 8 km, 9 km, rode 10 km"
    series_template = "{} are the readings. What is the median of these values: {}?"
    low_values, high_values = (
        ", ".join(map(str, range(start, start + 12))) for start in (10, 50)
    )
    benchmark_rows = [
        (1, weights_template.format("Ann", 3, "Bo", 5, "Cy", 7)),
        (2, distances_text),
        (3, series_template.format(low_values, low_values)),
    ]
    cases = [
        (weights_template.format("Di", 4, "Ed", 6, "Flo", 9), [(1, 18, 6)]),
        (weights_template.format("Di", 4, "Di", 6, "Di", 9), []),
        (distances_text.replace("Ann", "Bo").replace(" km", "5 km"), [(2, 25, 11)]),
        (series_template.format(high_values, high_values), [(3, 34, 24)]),
        (series_template.format("61", "50, 51 and so on"), [(3, 13, 3)]),
        (series_template.format("61", "50 and so on"), []),
        (series_template.format("60, 61", high_values), [(3, 24, 14)]),
        (f"{high_values} values: {high_values}", []),
    ]
    docs_df = create_documents(spark, enumerate(text for text, _ in cases))
    flagged_df = flag_contamination(
        docs_df, create_dataframe(spark, benchmark_rows, BENCHMARK_ITEM_SCHEMA)
    ).orderBy("doc_id")
    actual = [
        [
            (match.item_id, match.matched_words, match.changed_slots)
            for match in row.matches
        ]
        for row in flagged_df.collect()
    ]
    assert actual == [expected for _, expected in cases]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    clean_rows = [(1, None), (2, ""), (3, "fine"), (3, "fine"), (None, "also fine")]
    contaminated_rows = [
        (3, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (4, f"{random_text(0, 300_000)} {ORIGINAL_QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = create_dataframe(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, SHORT_QUESTION),
            (2, None),
            (3, ""),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            create_documents(spark, []),
            create_dataframe(spark, [(1, ORIGINAL_QUESTION)], BENCHMARK_ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents(spark, [(1, ORIGINAL_QUESTION)]),
            create_dataframe(spark, [], BENCHMARK_ITEM_SCHEMA),
        ).count()
        == 1
    )


def test_job_matches_substring_search(spark, sample_dir):
    tokenised_items = [
        item.text.lower().split()
        for item in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    ngrams = [
        " ".join(words[start : start + 13])
        for words in tokenised_items
        for start in range(len(words) - 12)
    ]
    rows = to_tuples(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    normalised_rows = [
        (doc_id, " ".join(text.lower().split())) for doc_id, text in rows
    ]
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in normalised_rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
