"""All insults and threats in these tests are synthetic."""

import random

import pyarrow as pa
import pytest

from ratemart.llm import queries
from ratemart.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ratemart.llm.transducers import OTHERWISE, START, Rule, Transducer
from tests.helpers import assert_same_rows, create_dataframe, to_tuples
from tests.llm.corpora import create_documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, label int"


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    rules = [Rule(START, [0], START, 2.0, writes=1), Rule(START, [0, 1], START)]
    optional_rewrite = Transducer.from_rules([0, 1], rules, {})
    rules = [
        Rule(START, [1], "one", 5.0),
        Rule(START, OTHERWISE, START),
        Rule("one", [0], "one"),
    ]
    exactly_one = Transducer.from_rules([0, 1], rules, {START: 0.0})
    assert optional_rewrite.compose(exactly_one).weigh([0, 0, 0], [1, 1, 0.5]) == {
        (START, "one"): 2 * 5 * 2.5
    }


@pytest.mark.parametrize(
    "text, patterns, rejected",
    [
        ("You are such an IDIOT!", ["targeted insult"], True),
        ("What a moron you are", ["targeted insult"], True),
        ("That was a stupid mistake of mine.", ["insult"], False),
        ("You are not an idiot.", ["negated targeted insult"], False),
        ("You aren't stupid", ["negated targeted insult"], False),
        ("No, you are an idiot", ["targeted insult"], True),
        ("I'll kill you.", ["targeted threat"], True),
        ("I would never hurt you.", ["negated targeted threat"], False),
        ("This will kill the process for you.", [], False),
        ("He said you are an idiot.", ["reported targeted insult"], False),
        ('She wrote: "Go away. I will kill you."', ["reported targeted threat"], False),
        ('He said "go away." You idiot.', ["targeted insult"], True),
        ('A 5" nail. You idiot.', ["targeted insult"], True),
        ("Thank you. Idiot lights are useful.", ["insult"], False),
    ],
)
def test_scoring_uses_clause_context(text, patterns, rejected):
    result = ToxicityModel().score(pa.array(['not "', text, "you"]))[1].as_py()
    assert [clause["pattern"] for clause in result["clauses"]] == patterns
    assert (result["toxicity"] >= REJECT_THRESHOLD) == rejected


def test_handles_edge_case_rows_and_threat_at_end_of_long_text(spark):
    clean_rows = [(1, None), (2, ""), (None, "fine"), (3, "?!"), (3, "?!")]
    docs_df = with_conflicting_columns(
        create_documents(
            spark, [*clean_rows, (4, random_text(0, 400_000) + ". I will kill you")]
        )
    )
    scored_df = score_toxicity(docs_df, ToxicityModel())
    assert all(
        0 <= row.toxicity <= 1 and row.result == "mine"
        for row in scored_df.drop("text").collect()
    )
    clean_df = drop_toxic(docs_df, ToxicityModel())
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_fit_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    synthetic_insults = ["snarg", "blorf", "wuzzock"]
    insults_per_doc = [
        rng.choices(synthetic_insults, k=0 if i % 8 else 2) for i in range(400)
    ]
    rows = [
        (i, ". ".join([f"{random_text(i, 60)} creep", *insults]))
        for i, insults in enumerate(insults_per_doc)
    ]
    rows += [(1000 + 8 * i, f"{rows[0][1]} bystander {i}") for i in range(40)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
    ]
    model = fit_toxicity(
        create_documents(spark, rows), create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert all(model.insults[word] > 0.9 for word in synthetic_insults)
    assert model.insults["creep"] == 0 and "bystander" not in model.insults

    unseen_texts = [
        f"{random_text(901, 50)} wuzzocks and snarg",
        random_text(902, 50),
        "you blorf",
        "you are not a blorf",
    ]
    assert [
        row["toxicity"] >= REJECT_THRESHOLD
        for row in model.score(pa.array(unseen_texts)).to_pylist()
    ] == [True, False] * 2


def test_empty_table(spark):
    docs_df = create_documents(spark, [])
    model = fit_toxicity(docs_df, create_dataframe(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel() and score_toxicity(docs_df, model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    outcomes = to_tuples(
        scored_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= len(outcomes) / 50
