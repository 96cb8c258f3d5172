"""Tests for article extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from leadlake.llm import html_templates, queries
from leadlake.llm.html_blocks import Page, Role
from tests.comparison import assert_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{html.escape(line)}</p>\n" for line in lines)


def anonymous_page(rng: random.Random, lines: list[str]) -> str:
    """Build a page with no semantic tags or class names. Comments may be longer than the article."""
    comments = "".join(
        f"<div class=k4><div class=k5>{generate_text(rng, 2)}</div><p>{generate_text(rng, 60)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    return (
        "<html><body><div class=k0><a href=/>Home</a> | <a href=/news>News</a></div>"
        f"<div class=k1>{'We use biscuits to make this site better. ' * 60}</div>"
        f"<div class=k2><h1>{lines[0]}</h1>{to_html_paragraphs(lines[1:])}<p>Tell a friend.</p>"
        f"<ul><li><a href=/related>{generate_text(rng, 6)}</a></ul>"
        f"<div class=k7><a href=/next>{generate_text(rng, 6)}</a></div></div>"
        f"<div class=k3>{comments}</div><div class=k6>{generate_text(rng, 25)}</div></body></html>"
    )


def semantic_page(rng: random.Random, lines: list[str]) -> str:
    return (
        f"<!DOCTYPE html><title>{generate_text(rng, 5)}</title><body class=has-sidebar><form>"
        f"<nav>Menu</nav><main><article><header><h1>{lines[0]}</h1>By {generate_text(rng, 2)}</header>"
        f"<div class=lead>{lines[1]}</div><div class='box ad-slot'>{generate_text(rng, 30)}</div>"
        f"<section>{to_html_paragraphs(lines[2:])}</section><form>Subscribe<button>Go</button></form>"
        f"<section id=comments><article><p>{generate_text(rng, 300)}</p></article></section></article>"
        f"</main><aside><p>{generate_text(rng, 400)}</p></aside></form><footer>{generate_text(rng, 9)}"
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy</P>", ["<p> &amp; éA ©"]),
        ('<script>var t="</p>";</script><style>p{}</style>a<!-- <p>b -->c', ["ac"]),
        ('<p title="a > b" x=\'"\'>1 < 2 </i>and</div> 3</p>', ["1 < 2 and 3"]),
        ("<p>a <span class=ad>buy</span><button>Go</button>b<img src=x>", ["a b"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<pre>x <span class=comment># why</span></pre>", ["x # why"]),
        ("<p>a<script>never closed", ["a"]),
        ('<p>a</p><div class="cut', ["a"]),
    ],
)
def test_parses_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup, Role()).blocks] == blocks


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_from_templates_single_pages_and_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_templates, "MOST_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    cases = []

    def add_case(
        url: str | None,
        render_page,
        n_lines: int,
        copies: int = 1,
        shared_lines: tuple = (),
    ) -> None:
        lines = [
            generate_text(rng, 5),
            *(generate_text(rng, rng.randint(3, 50)) for _ in range(n_lines)),
            *shared_lines,
        ]
        cases.extend(
            (url, render_page(rng, lines), "\n".join(lines)) for _ in range(copies)
        )

    for i in range(240):
        # A line shared by many articles is still content, not boilerplate.
        shared_lines = ("Tom & Jerry <3",) if i % 3 == 0 else ()
        add_case(
            f"https://plain.example/{i}",
            anonymous_page,
            rng.randint(1, 8),
            shared_lines=shared_lines,
        )
    for i in range(12):
        add_case(f"http://rich.example/{i}", semantic_page, rng.randint(2, 5))
    add_case("http://single.example", semantic_page, 3)
    add_case("http://mirror.example", semantic_page, 3, copies=9)
    add_case(None, semantic_page, 5_000)
    cases += [cases[0], ("http://rich.example/a", None, ""), ("", "", "")]
    cases += [(None, "just text", "just text")]
    cases += [
        (
            "http://rich.example/b",
            "<nav><p>Menu</nav><div class=ad>Buy</div><article>",
            "",
        )
    ]
    cases += [("http://deep.example", "<div>" * 3_000 + "deep", "deep")]
    pages = spark.createDataFrame(
        [case[:2] for case in cases], "url string, html string"
    )
    pages = pages.withColumns(
        {name: lit(1) for name in [*CONFLICTING_COLUMN_NAMES, "host", "text"]}
    )
    assert_rows(
        html_templates.extract_articles(pages).select("url", "html", "text"), cases
    )


def test_extracts_article_element_from_sample_pages(spark, large_archive):
    expected = []
    for page in queries.read_table(spark, large_archive, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_articles(spark, large_archive), expected)


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([], "url string, html string")
    assert html_templates.extract_articles(pages).collect() == []
