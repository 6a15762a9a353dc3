import random

import pytest

from ratemart.llm.line_dedup import dedup_lines
from ratemart.llm.suffix_array import (
    longest_earlier_matches,
    sort_suffixes,
    suffix_array,
)
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents,
    uses_python_workers,
    random_text,
    with_conflicting_columns,
)


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def count_documents_containing(run, rows):
    doc_lines = (
        [line.strip() for line in (text or "").split("\n") if line.strip()]
        for _, text in set(rows)
    )
    return sum(
        any(lines[start : start + len(run)] == run for start in range(len(lines)))
        for lines in doc_lines
    )


def brute_force_line_dedup(rows, min_chars, min_lines, min_doc_frequency):
    seen_suffixes, deduped_texts = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            suffix = [lines[i].strip() for i in nonblank_indices[start:]]
            match_length = max(
                (common_prefix_length(suffix, other) for other in seen_suffixes),
                default=0,
            )
            if (
                match_length >= min_lines
                and sum(map(len, suffix[:match_length])) >= min_chars
            ):
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + match_length - 1] + 1,
                    )
                )
            for run_length in range(min_lines, match_length + 1):
                if (
                    count_documents_containing(suffix[:run_length], rows)
                    >= min_doc_frequency
                ):
                    removed_indices.update(
                        range(
                            nonblank_indices[start],
                            nonblank_indices[start + run_length - 1] + 1,
                        )
                    )
            seen_suffixes.append(suffix)
        deduped_texts[doc_id, text] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return [(doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows]


@pytest.fixture(scope="module")
def sorted_suffixes(spark):
    rng = random.Random(0)
    base = rng.choices("ab", k=40)
    variants = [
        [
            rng.choice("abc") if rng.random() < 0.05 else symbol
            for symbol in base[i % 7 :]
        ]
        for i in range(25)
    ]
    sequences = [
        *variants,
        "a" * 21,
        "ab" * 9,
        "a",
        base,
        base,
        *(rng.choices("ab", k=length) for length in range(1, 20)),
    ]
    suffixes = {
        100 * i + offset: list(symbols[offset:])
        for i, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    }
    rows = [
        (position, position // 100 * 100, position + len(suffix), suffix[0])
        for position, suffix in suffixes.items()
    ]
    return suffixes, sort_suffixes(
        create_dataframe(
            spark, rows, "position long, start long, end long, symbol string"
        ),
        ["symbol"],
    )


def test_prefix_doubling_sorts_suffixes(sorted_suffixes):
    suffixes, levels = sorted_suffixes
    assert [suffixes[row.position] for row in suffix_array(levels).collect()] == sorted(
        suffixes.values()
    )


def test_finds_longest_match_with_earliest_source(sorted_suffixes):
    suffixes, levels = sorted_suffixes
    expected = []
    for position, suffix in suffixes.items():
        matches = [
            (common_prefix_length(suffix, other), -source)
            for source, other in suffixes.items()
            if source < position
        ]
        length, negated_source = max(matches, default=(0, 0))
        expected += [(position, -negated_source, length)] * (length > 0)
    assert_same_rows(longest_earlier_matches(levels), expected)


@pytest.mark.parametrize(
    "min_chars, min_lines, common_from",
    [(12, 1, 5), (1, 3, 5), (12, 1, 1000), (30, 2, 5)],
)
def test_matches_brute_force_on_edge_case_rows(
    spark, min_chars, min_lines, common_from
):
    rng = random.Random(min_lines)
    line_pool = ["", " ", "}", "ok", " ok\r", "fünf 五", "a line that is long enough"]

    def make_text():
        return "\n".join(
            rng.choice([*line_pool, random_text(rng.random(), 2)])
            for _ in range(rng.randint(1, 8))
        )

    rows = [(doc_id, make_text()) for doc_id in range(80)]
    rows += [*rows[:3], (None, rows[5][1]), (90, None), (91, ""), (92, "\n\n")]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    result_df = dedup_lines(
        docs_df, min_chars, min_lines, runs_column="runs", common_from=common_from
    )
    assert not uses_python_workers(result_df)
    assert result_df.columns[5:] == [*CONFLICTING_COLUMNS, "runs"]
    expected = brute_force_line_dedup(rows, min_chars, min_lines, common_from)
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_removes_short_lines_with_high_document_frequency(spark):
    passage = f"{random_text(1, 12)}\nRead more\n{random_text(2, 12)}"
    bodies = ["Read more\nrare", "Read more\nrare", "Read more", passage, passage]
    rows = [
        (doc_id, f"top {doc_id}\n{body}\nend {doc_id}")
        for doc_id, body in enumerate(bodies)
    ]
    result = dedup_lines(create_documents(spark, rows)).orderBy("doc_id").collect()
    remaining_lines = [row.text.split("\n")[1:-1] for row in result]
    assert remaining_lines == [
        ["Read more", "rare"],
        ["rare"],
        [],
        [random_text(1, 12), random_text(2, 12)],
        [],
    ]
    assert result[2].removed_runs == [(1, 1, 1, len("Read more"), 0, 1)]
    assert result[4].removed_runs == [(1, 3, 3, len(passage) - 2, 3, 1)]


def test_removes_maximal_runs_and_records_source_with_long_text(spark):
    footer = f"{random_text(1, 12)}\n\nok"
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    rows = [
        (7, f"intro\n{footer}\nend"),
        (8, f"\n{footer}\n".join(paragraphs)),
        (9, f"{footer}\nok"),
    ]
    first_doc, long_doc, last_doc = (
        dedup_lines(create_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (first_doc.text, first_doc.removed_runs) == (rows[0][1], [])
    assert long_doc.text == "\n".join(paragraphs)
    assert (last_doc.text, last_doc.removed_runs) == (
        "ok",
        [(0, 2, 2, len(footer) - 2, 7, 1)],
    )


def test_empty_table(spark):
    assert dedup_lines(create_documents(spark, [])).collect() == []
