import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snpwinnow.llm import html_extraction, queries
from snpwinnow.llm.html_extraction import (
    best_region,
    extract_main_text,
    fit_weights,
    select_main_text,
)
from snpwinnow.llm.kernels.markup import tokenize
from tests.llm.corpus import prose, count_rows

# All pages are synthetic, and some have intentionally malformed markup.
FIRST = prose(1, 40)
SECOND = prose(2, 30)
OTHER = prose(3, 90)
LINKS = "<ul>" + "<li><a href='/x'>More news</a></li>" * 6 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
PAGES = {
    None: "",
    "": "",
    "just text": "just text",
    f"<html><head><title>T</title></head><body><nav>{LINKS}</nav><footer>{OTHER}</footer></body></html>": "",
    f"<header><h1>Site</h1>{LINKS}</header><article>{BODY}</article><aside><p>{OTHER}</p></aside>": TEXT,
    f"<article>{BODY}</article><section id='comments'><article><p>{OTHER}</p></article></section>": TEXT,
    f"<div class='cookie-notice'><p>{OTHER}</p></div><main>{BODY}<form><p>{OTHER}</p></form></main>": TEXT,
    f"<body class='sidebar'><form><div class='has-sidebar'><main>{BODY}</main></div></form></body>": TEXT,
    f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>All rights reserved</div>": TEXT,
    f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr><tr><td><a href=/>Legal terms</a></td></tr></table>": TEXT,
    f"<div><div><p>{FIRST}</div><div><ul><li>a<li>b</ul><p>{SECOND}</div></div>{LINKS}": f"{FIRST}\na\nb\n{SECOND}",
    f"<div class='sidebar-left'><div class='sidebar'>{SECOND}</div><div>{BODY}</div></div>": TEXT,
    f"<div class='story'>{BODY}</div><div class='userComments'><p>{OTHER}</p></div>": TEXT,
    f"<article><header><h1>Title</h1></header><div class='ad'>{OTHER}</div><p>{FIRST}</article>": f"Title\n{FIRST}",
    "<article><h2 id='related'>A</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>": "A\nb\nc\nd\ne",
    "<P>un<B>bro</B>ken &amp;lt; &#233;&#x41;&nbsp;\n end": "unbroken &lt; éA end",
    "<p>a <a title='a>b' href=x>link</a>, 1 < 2": "a link, 1 < 2",
    "<p>a b<script>x = '</p><p>no'</script><!-- <p>no --> c<style>p{}</style>": "a b c",
    "<p>a b<br>c d<span hidden>no</span>": "a b\nc d",
    "<p>cut short</p></div></div><script>never closed <p>no": "cut short",
    f"<main>{BODY}<article>Read this teaser</article></main>": TEXT,
    f"<div>{BODY}</div><article>Read this teaser</article>": TEXT,
    f"<article>Read this teaser</article><article>{BODY}</article>": TEXT,
    f"<nav>{LINKS}</nav><article class='post format-social'><h2>Title</h2><p>{FIRST}</article>": f"Title\n{FIRST}",
    f"<article>{BODY}<section id='related-work'>a b</section><div class='side-by-side'>c d</div>": f"{TEXT}\na b\nc d",
    f"<article>{BODY}<pre>x = 1 <span class='hljs-comment'># one</span></pre></article>": f"{TEXT}\nx = 1 # one",
    f"<article>{BODY}<div class='share-buttons'>Share it</div></article><div class='story-promo'>{OTHER}</div>": TEXT,
    f"<div>{prose(5, 10)}</div>{LINKS}<div><p>{'語' * 1100}</p></div>": "語" * 1100,
    f"<p>a &#{'9' * 5000}; &#{'0' * 5000}66;": f"a {chr(0xFFFD)} B",
    "<div>" * 20_000 + f"<p>{prose(4, 50_000)}": prose(4, 50_000),
}


def extract_article_reference(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.fixture(scope="module")
def sample_weights(spark, sample_dir):
    return fit_weights(
        spark.read.parquet(f"{sample_dir}/pages.parquet").filter("page_id % 2 = 0")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_best_region_is_maximum_sum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[best_region(scores)]) == max(sums)


@pytest.mark.parametrize("fitted_elsewhere", [False, True])
def test_extracts_main_text_from_edge_case_pages(
    spark, sample_weights, fitted_elsewhere
):
    pages_df = spark.createDataFrame(
        [(page, 1) for page in [*PAGES, *PAGES]], "html string, text int"
    ).coalesce(2)
    extracted_df = extract_main_text(
        pages_df, sample_weights if fitted_elsewhere else None
    )
    assert count_rows(extracted_df, "html", "text") == Counter([*PAGES.items()] * 2)


def test_fitted_weights_are_positive_for_words_and_negative_for_tags(
    spark, sample_weights
):
    priors = fit_weights(spark.createDataFrame([], "html string"))
    assert all(
        (weight > 0) == (kind == "word")
        for (kind, _, _), weight in sample_weights.items()
    )
    assert (
        sample_weights["tag", "core", "paragraph"] > priors["tag", "core", "paragraph"]
    )


def test_precision_and_recall_on_held_out_pages_without_semantic_markup(
    sample_dir, sample_weights
):
    n_correct = n_extracted = n_expected = 0
    for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        if row["page_id"] % 2:
            generic_html = re.sub(
                "(</?)(?:article|nav|footer|div)[^>]*", r"\1div", row["html"]
            )
            extracted = Counter(
                select_main_text(tokenize(generic_html), sample_weights).split()
            )
            expected = Counter(extract_article_reference(row["html"]).split())
            n_correct += (extracted & expected).total()
            n_extracted = n_extracted + extracted.total()
            n_expected = n_expected + expected.total()
    assert n_correct / n_expected > 0.99
    assert n_correct / n_extracted > 0.99


def test_learns_weights_for_class_name_keywords(spark, sample_weights):
    promo_html = f"<div class='summer-promo'><p>{OTHER}</p></div>"
    promo_weights = fit_weights(
        spark.createDataFrame(
            [(f"<article>{BODY}</article>{promo_html}",)], "html string"
        )
    )
    tokens = tokenize(f"<article><p>{FIRST}</p>{promo_html}<p>{SECOND}</p></article>")
    assert [
        OTHER in select_main_text(tokens, weights)
        for weights in (sample_weights, promo_weights)
    ] == [True, False]


def test_query_matches_no_article_without_region_selection(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        html_extraction, "best_region", lambda scores: slice(0, len(scores))
    )
    articles = {
        extract_article_reference(html)
        for html in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    }
    assert not articles & {
        row.text for row in queries.main_texts(spark, sample_dir).collect()
    }


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_query_on_sample_table(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = Counter(
        (
            row["page_id"],
            row["url"],
            text := extract_article_reference(row["html"]),
            len(text),
        )
        for row in rows
    )
    assert count_rows(queries.main_texts(spark, sample_dir), "*") == expected
