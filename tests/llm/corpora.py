"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemart.llm.queries import tokenizer_file
from tests.helpers import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMNS = (
    "doc",
    "found",
    "result",
    "hash",
    "rank",
    "count",
    "label",
    "set_id",
    "position",
    "removed_runs",
    "a.b",
)


def create_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (ID, text) pairs in up to three partitions. Every fourth has null language, source and length."""
    records = [
        (
            doc_id,
            text,
            *(
                ("en", f"site{index % 7}", len(text or ""))
                if index % 4
                else (None, None, None)
            ),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return create_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def count_reference_tokens(text: str) -> int:
    """Count the tokens in `text` using the production tokenizer, with the `tokenizers` library as the reference."""
    return len(_load_tokenizer().encode(text, add_special_tokens=False).ids)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def _make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po zu".split()[int(digit)] for digit in f"{word_id:03}"
    )
