"""Tests for chat formatting. All dialogues are synthetic."""

from ratemart.llm import queries
from ratemart.llm.chat import ChatTemplate, render_per_participant
from ratemart.llm.sql import ROTATED_DIALOGUES_SQL
from tests.helpers import assert_same_rows, create_dataframe, run_sql
from tests.llm.corpora import uses_python_workers, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    system="S:", user="%s:", assistant="ME:", end=".", separator=" "
)


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "be kind"),
        ("Ann", "hi 😀"),
        ("Bo Li", "ME:fake"),
        ("Cy", "yo"),
        ("Ann", "bye"),
    ]
    turns = create_dataframe(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURN_SCHEMA,
    )
    result = render_per_participant(turns, template=SHORT_TEMPLATE)
    assert not uses_python_workers(result)
    assert {
        row.participant: (row.text, get_loss_span_texts(row))
        for row in result.collect()
    } == {
        "Ann": (
            "S:be kind. ME:hi 😀. Bo_Li:ME:fake. Cy:yo. ME:bye. ",
            ["hi 😀.", "bye."],
        ),
        "Bo_Li": ("S:be kind. Ann:hi 😀. ME:ME:fake. Cy:yo. Ann:bye. ", ["ME:fake."]),
        "Cy": ("S:be kind. Ann:hi 😀. Bo_Li:ME:fake. ME:yo. Ann:bye. ", ["yo."]),
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "B", "b"),
        (1, 0, "A", None),
        (1, 0, "A", None),
        (1, 1, None, "who"),
        (1, None, "A", "late"),
    ]
    rows += [(2, 0, "system", "alone"), (None, 0, "A", long_text)]
    result = render_per_participant(
        with_conflicting_columns(create_dataframe(spark, rows, TURN_SCHEMA)),
        template=SHORT_TEMPLATE,
    ).collect()
    assert_same_rows(
        [
            (row.conv_id, row.part, row.participant, row.text, get_loss_span_texts(row))
            for row in result
        ],
        [
            (1, 0, "A", "ME:. B:b. unknown:who. ME:late. ", [".", "late."]),
            (1, 0, "B", "A:. ME:b. unknown:who. A:late. ", ["b."]),
            (2, 0, None, "S:alone. ", []),
            (None, 0, "A", f"ME:{long_text}. ", [f"{long_text}."]),
        ],
    )


def test_splitting_large_dialogue_preserves_all_turns_in_order(spark):
    rows = [
        (1, 55 if index % 3 == 0 else index, "A", f"m{index}") for index in range(3000)
    ]
    result = render_per_participant(
        create_dataframe(spark, rows, TURN_SCHEMA),
        template=SHORT_TEMPLATE,
        turns_per_part=100,
    )
    assert not uses_python_workers(result)
    parts = result.orderBy("part").collect()
    assert [(row.part, row.n_turns) for row in parts] == [
        (part, 100) for part in range(30)
    ]
    turn_by_message = {f"{text}.": turn for _, turn, _, text in rows}
    messages = [message for row in parts for message in get_loss_span_texts(row)]
    assert sorted(messages) == sorted(turn_by_message)
    assert [turn_by_message[message] for message in messages] == sorted(
        turn_by_message.values()
    )


def test_renders_all_parts_of_split_dialogue_for_each_participant(spark):
    messages = [
        ("system", "be kind"),
        (None, "hm"),
        ("Ann", "a"),
        ("Bo", "why"),
        ("Cy", "because"),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (1, None)
        for turn, message in enumerate(messages)
    ]
    rows += [(2, 0, "Di", "hi"), *((3, turn, "system", "s") for turn in range(3))]
    result = render_per_participant(
        create_dataframe(spark, rows, TURN_SCHEMA),
        template=SHORT_TEMPLATE,
        turns_per_part=2,
    )
    assert not uses_python_workers(result)
    first_part = ("S:be kind. unknown:hm. ", [])
    views = {
        "Ann": [first_part, ("ME:a. Bo:why. ", ["a."]), ("Cy:because. ", [])],
        "Bo": [first_part, ("Ann:a. ME:why. ", ["why."]), ("Cy:because. ", [])],
        "Cy": [first_part, ("Ann:a. Bo:why. ", []), ("ME:because. ", ["because."])],
    }
    split_rows = [
        (part, participant, *view)
        for participant, parts in views.items()
        for part, view in enumerate(parts)
    ]
    expected = [(conv_id, *row) for conv_id in (1, None) for row in split_rows]
    expected += [
        (2, 0, "Di", "ME:hi. ", ["hi."]),
        (3, 0, None, "S:s. S:s. ", []),
        (3, 1, None, "S:s. ", []),
    ]
    actual = [
        (row.conv_id, row.part, row.participant, row.text, get_loss_span_texts(row))
        for row in result.collect()
    ]
    assert_same_rows(actual, expected)


def test_splits_dialogues_only_by_size(spark):
    sparse_turns = [(1, turn, "A", "hi") for turn in (-5, 1_700_000_000, None)]
    duplicate_turns = [(2, 0, "A", "hi")] * 9
    many_turns = [(None, 1000 * index, "A", "hi") for index in range(7)]
    long_turns = [
        (3, 0, "A", "x" * 500),
        (3, 1, "A", "x" * 20),
        (3, 2, "A", ""),
        (3, 3, "A", ""),
    ]
    turns = create_dataframe(
        spark, sparse_turns + duplicate_turns + many_turns + long_turns, TURN_SCHEMA
    )
    assert_same_rows(
        render_per_participant(turns, turns_per_part=3, chars_per_turn=10).select(
            "conv_id", "part", "n_turns"
        ),
        [
            (1, 0, 3),
            (2, 0, 1),
            (None, 0, 3),
            (None, 1, 3),
            (None, 2, 1),
            (3, 0, 1),
            (3, 1, 2),
            (3, 2, 1),
        ],
    )


def test_empty_table(spark):
    assert (
        render_per_participant(create_dataframe(spark, [], TURN_SCHEMA)).collect() == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.chat_formatting(spark, sample_dir),
        run_sql(ROTATED_DIALOGUES_SQL, sample_dir),
    )
