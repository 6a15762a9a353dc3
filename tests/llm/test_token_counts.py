import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemart.llm import queries
from ratemart.llm.token_counts import MergeTable, count_tokens
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import create_documents, random_text, with_conflicting_columns

FRAGMENTS = [
    *"'stremvld aA1٣.!\n\t\r\0\x85\xa0é中😀\u088f\u0558",
    "  ",
    "'re",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


@pytest.fixture(scope="module")
def table(tokenizer_file):
    return MergeTable.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_batch_counts_match_reference_tokenizer(table, library_count, texts):
    assert table.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_handles_edge_case_rows_and_long_texts(spark, tokenizer_file, library_count):
    texts = [
        None,
        "",
        " ",
        "a" * 100_001,
        random_text(1, 300_000),
        random_text(2, 3000).replace(" ", ""),
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        create_documents(spark, [(None, text) for text in texts])
    ).withColumn("n_tokens", F.lit("x"))
    counts_df = count_tokens(docs_df, tokenizer_file).select(
        "n_bytes", "n_tokens", "result"
    )
    assert_same_rows(
        counts_df,
        [(len((text or "").encode()), library_count(text), "mine") for text in texts],
    )


def test_invalid_utf8_counts_as_replacement_character(
    spark, tokenizer_file, library_count
):
    docs_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert count_tokens(docs_df, tokenizer_file).select("n_tokens").first()[
        0
    ] == library_count("a\ufffdb")


def test_empty_table(spark, tokenizer_file):
    assert count_tokens(create_documents(spark, []), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, library_count
):
    rows = to_tuples(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 1024)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
