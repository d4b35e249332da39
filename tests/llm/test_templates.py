"""Tests for template inference and main text extraction, using synthetic pages."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm import templates
from cartilha.llm.markup import ParsedPage
from cartilha.sources.scratch import materialize
from tests.llm.corpus import frame, generate_words, count_rows_by

SCHEMA = "page_id long, url string, html string"


def make_line(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def make_article(n: int) -> list[str]:
    return [
        f"Title {n}",
        *(make_line(100 * n + k, 40 if n % 7 else 2) for k in range(1 + n % 4)),
    ]


def render_article_body(n: int) -> str:
    title, *paragraphs = make_article(n)
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )


def render_non_semantic_page(n: int) -> str:
    """Render a page without semantic markup, so boilerplate must be inferred from same-host pages."""
    render_reply = "<div class=r><b>User {}</b><p>{}</div>".format
    replies = "".join(render_reply(k, make_line(n + k, 12)) for k in range(n % 5))
    return (
        f"<body class=page-{n}><div class=a><a href=/>Home</a> <a href=/{n}>Day {n}</a></div>"
        f"<div class=b><div class=c>{render_article_body(n)}<p>Enjoyed this? Tell a friend.</p>"
        f"<ul><li><a href=/x>{make_line(n, 5)}</a></ul></div><div class=d>{replies}</div></div>"
        f"<div class=e>{make_line(0, 300)}</div><div class=f>Served in {n} ms</div>"
    )


def render_semantic_page(n: int, article: str) -> str:
    return (
        f'<!DOCTYPE html><head><title>T{n}</title><script>var t="</p>";</script>'
        f"<style>p{{}}</style><body><header><h1>Site</h1></header><nav>{make_line(n, 4)}</nav>"
        f'<!-- <p>{n} --><div class="ad">{make_line(n, 90)}</div><div class=has-sidebar>'
        f"<article>{article}<div id=comments><p>{make_line(n, 200)}</div></article>"
        f"<aside>{make_line(n, 9)}</aside></div><form>Mail</form><footer>&copy; {n}</footer>"
    )


CASES = [
    *(
        (n, f"https://plain.example/{n}", render_non_semantic_page(n), make_article(n))
        for n in range(1, 30)
    ),
    *(
        (
            n,
            f"//Rich.example/{n}",
            render_semantic_page(n, render_article_body(n % 3)),
            make_article(n % 3),
        )
        for n in range(30, 50)
    ),
    *(
        (
            n,
            f"http://echo.example/{n}",
            render_semantic_page(n, render_article_body(1)),
            make_article(1),
        )
        for n in range(50, 58)
    ),
    *(
        (
            n,
            "//two.example",
            render_semantic_page(n, f"<h1>Same<p>{n}"),
            ["Same", str(n)],
        )
        for n in (58, 59)
    ),
    *[
        (
            60,
            "http://alone.example/",
            render_semantic_page(1, render_article_body(2)),
            make_article(2),
        )
    ]
    * 6,
    (
        61,
        None,
        "<p>a&amp;lt;<b>b</b>\n &#233;&nbsp;c<br>1 < 2",
        ["a&lt;b é c", "1 < 2"],
    ),
    (
        62,
        "no url",
        f"<form><div hidden>no</div><main>{render_article_body(3)}</main></form>",
        make_article(3),
    ),
    (
        63,
        "",
        '<p title="a>b">Buy <i class=ad>now </i>milk<p>cut <a href="',
        ["Buy milk", "cut"],
    ),
    (64, "https://plain.example/empty", "", []),
    (65, None, "<div>" * 20_000 + make_line(1, 100_000), [make_line(1, 100_000)]),
    (None, None, None, []),
]


@pytest.fixture(scope="module")
def pages(spark):
    return frame(spark, [case[:3] for case in CASES], SCHEMA)


@pytest.fixture(scope="module")
def deduced(pages):
    return materialize(templates.infer_templates(pages))


def test_extracts_only_article_text_from_each_page(pages, deduced, without_broadcasts):
    actual = templates.extract_main_text(pages, deduced).collect()
    expected = Counter((n, url, "\n".join(blocks)) for n, url, _, blocks in CASES)
    assert count_rows_by(actual, "page_id", "url", "text") == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_extracts_all_sections_without_article_tag(spark):
    layouts = [
        "<h1>{}</h1>" + "<section><p>{}</section>" * 3,
        "<h1>{}</h1><div class=a><p>{}</div><div class=b><p>{}</div><div class=c><p>{}</div>",
        "<h1>{}</h1><div class=all>"
        + "<div class=a><div><p>{}</div></div>" * 3
        + "</div>",
        "<section id=a><h1>{}</h1><p>{}</section><section id=b><p>{}</section><section><p>{}",
    ]
    rows, expected = [], {}
    for n in range(8 * len(layouts)):
        blocks = [
            f"Title {n}",
            make_line(3 * n, 10),
            make_line(3 * n + 1, 90),
            make_line(3 * n + 2, 15),
        ]
        article = layouts[n // 8].format(*blocks)
        html = f"<body><nav>Home</nav><main>{article}</main><div class=f>Served in {n} ms</div>"
        rows.append((n, f"//host{n // 8}.example/{n}" if n % 8 else None, html))
        expected[n] = "\n".join(blocks)
    actual = templates.extract_main_text(frame(spark, rows, SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == expected


def test_keeps_boilerplate_when_template_is_missing(pages, deduced):
    result = templates.extract_main_text(
        pages.filter("page_id = 3"), deduced.limit(0)
    ).first()
    assert make_line(0, 300) in result.text


def test_repeated_elements_form_equivalence_classes_nested_in_root_slots(deduced):
    (template,) = deduced.filter("host = 'plain.example'").select("template").first()
    entries = {entry.token: entry for entry in template}
    page = ParsedPage(render_non_semantic_page(4))
    reply = next(block.element for block in page.texts if block.text == "User 0")
    root_entry = entries[page.tokens[0]]
    reply_entry = entries[page.tokens[reply.start]]
    assert (root_entry.slot, root_entry.position) == (0, 0) and reply_entry[
        "class"
    ] != root_entry["class"]
    assert reply_entry.slot == page.tokens[reply.parent.start]
    assert entries[page.tokens[reply.end]]["class"] == reply_entry["class"]


def test_template_excludes_classes_with_inconsistent_token_order(spark):
    layouts = ["<h2>{}</h2><h3>x</h3>", "<h3>x</h3><h2>{}</h2>", "<p>{}"]
    rows = [(n, "http://a.example/", layouts[n % 3].format(n)) for n in range(9)]
    (template,) = (
        templates.infer_templates(frame(spark, rows, SCHEMA)).select("template").first()
    )
    assert {entry.token for entry in template} == set(ParsedPage("<p>").tokens)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <form> </form> <h1> <a <!-- = ' &#".split()
        )
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = ParsedPage("".join(fragments))
    assert len(page.tokens) == 2 * len(page.elements) + len(page.texts)


def test_handles_empty_input(spark):
    assert templates.extract_main_text(frame(spark, [], SCHEMA)).collect() == []
