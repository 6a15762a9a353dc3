"""All pages in these tests are synthetic, and many are intentionally malformed."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemart.llm import queries
from ratemart.llm.html_text import extract_text, render
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import with_conflicting_columns

VISIBLE_TAGS = "p div b a li ul ol table tr td th caption tbody h1 h2 br pre dd dl blockquote select option".split()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<h1>Head</h1><p>one\n  two<p>three<br>four<div>five</div>six",
            "Head\n\none two\n\nthree\nfour\n\nfive\nsix",
        ),
        (
            "un<b>bro</b>ken <i> words </i>&amp;&nbsp;&#233; 1 < 2",
            "unbroken words & é 1 < 2",
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>x --><a title="a>b">seen</a>',
            "seen",
        ),
        (
            "<p hidden>no<p>yes<span style='DISPLAY: none !important'>no</span><template><p>no</template>",
            "yes",
        ),
        (
            "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div><dialog>no</dialog>",
            "yes",
        ),
        (
            "<details><summary>yes</summary>no</details><details open>too</details>",
            "yes\ntoo",
        ),
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li hidden>x<li>e</ul>",
            "- a\n  9. b\n  10. c\n      d\n- e",
        ),
        (
            "<dl><dt>term<dd>sense</dl><blockquote><p>a<p>b</blockquote>",
            "term\n  sense\n\n> a\n>\n> b",
        ),
        ("<pre>\nif x:\n    y\n\nz</pre>", "if x:\n    y\n\nz"),
        ("<b><p>one</b> line</p>", "one line"),
        (
            "<table><caption>Cap<th>Name<th>N<tr><td>上海市<td>12<tr><td><td>3",
            "Cap\nName   | N\n上海市 | 12\n       | 3",
        ),
        (
            "<table><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g",
            "a | b | c\n  | d | e\nf |   | g",
        ),
        (
            "<table>stray<tr><td><p>a<p>b<td><table><td>c<td>d</table></table>after",
            "stray\na\n\nb\n\nc | d\n\nafter",
        ),
        ("<svg><title/><path/></svg>after<p", "after"),
    ],
)
def test_layout(page, text):
    assert render(page)[1] == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    words = [f"w{i}x" for i in range(len(tags))]
    text = render(
        "".join(f"<{slash}{tag}> {word} " for (slash, tag), word in zip(tags, words))
    )[1]
    assert sorted(word for word in text.split() if word.startswith("w")) == sorted(
        words
    )


@given(st.lists(st.text("ab<>&\"'é", min_size=1), max_size=5))
def test_escaped_paragraphs_round_trip(paragraphs):
    assert render("".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs))[
        1
    ] == "\n\n".join(paragraphs)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x ",
        "<b>x </i>",
        "<ul><li>x ",
        "<table><td colspan=999>x ",
        "<td>x ",
        "x < ",
    ],
)
def test_preserves_text_in_long_and_deeply_nested_pages(unit):
    assert (
        render("<table>" + unit * 20_000 + f"&#{'9' * 5000};<a b='")[1].count("x")
        == 20_000
    )


def test_handles_edge_case_rows(spark):
    page = "<title> A &amp;\nB </title>hi"
    rows = [(1, page, 5), (1, page, 5), (None, None, 5), (2, "", 5)]
    pages_df = create_dataframe(spark, rows, "page_id long, html string, text int")
    result_df = extract_text(with_conflicting_columns(pages_df)).select(
        "page_id", "title", "text", "result"
    )
    assert_same_rows(
        result_df,
        [
            *[(1, "A & B", "hi", "mine")] * 2,
            (None, None, "", "mine"),
            (2, None, "", "mine"),
        ],
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_job_strips_markup_and_scripts(spark, sample_dir):
    pages = queries.html_extraction(spark, sample_dir).collect()
    assert len(pages) == queries.read_table(spark, sample_dir, "pages").count()
    assert all(
        page.text and "</" not in page.text and "track(" not in page.text
        for page in pages
    )
