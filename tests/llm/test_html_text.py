"""Test main-content extraction across different HTML layouts. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import random_text, texts_as_rows
from tests.support import rows
from tillflow.llm import queries
from tillflow.llm.html_text import extract_page_text

ONE = random_text(1, 60)
TWO = random_text(2, 45)
ASIDE = random_text(3, 70)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<h2>Part</h2><p>Short.</p><ul><li>first<li>second</ul><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = "\n".join(
    ["Title", ONE, "Part", "Short.", "first", "second", TWO, "End."]
)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in random_text(4, 9).split()
)

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>var p = "<p>{ASIDE}</p>"</script></head>
        <body><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{ASIDE} {ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer></body></html>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieNotice">{ASIDE}</div><div id="menu">{LINKS}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">{ASIDE}</div></div><form><p>{ASIDE}</p></form>""",
    "nameless boxes": f"""<div><ul>{LINKS}</ul></div><div><b>We</b> <i>use</i> biscuits</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><div><span>Made</span> <span>here</span></div>""",
    "nameless comments": f"""<div><p>{ASIDE}</p></div><div><div class="a1">{ARTICLE_HTML}</div>
        <div class="a2">{f"<div><b>Reader</b><p>{ASIDE}</p></div>" * 2}</div></div>""",
    "sections": f"<ul>{LINKS}</ul><div><div>{ARTICLE_HTML.replace('<ul>', '</div><div><ul>')}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><b>Made</b> <i>here</i></table>",
    "flat": f"<body><ul>{LINKS}</ul>{ARTICLE_HTML}<ul>{LINKS}</ul><div><small>Made here</small></div>",
    "form around all": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><footer>{ASIDE}</footer></form>",
    "unclosed header": f"<header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{ASIDE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>caf&eacute; &amp;amp;\n\t t<b>e</b>a&#x21;&nbsp; &lt;p&gt;</p>",
            "café &amp; tea! <p>",
        ),
        (
            "<article><header><h1>Title</h1><div>by us</div></header><p>A.<br>B.</article>",
            "Title\nA.\nB.",
        ),
        (
            "<article><p>Seen<span hidden>not</span><!-- not --><p style='display: none'>not<p>too",
            "Seen\ntoo",
        ),
        (
            "<article><p>Read <a href='/'>this</a> with care.<ul><li><a href='/'>Next</a></ul>",
            "Read this with care.",
        ),
        (
            f"<nav>{LINKS}</nav><div class='cookie'>{ASIDE}</div><footer>{ASIDE}</footer>",
            "",
        ),
        ("<p>Cut off<a href='/x", "Cut off"),
        (f"<![odd]><p>a&#{'9' * 5000};b&#{'0' * 20}65;", "a�bA"),
        ("just text", "just text"),
    ],
)
def test_markup_parsing_matches_browser_behavior(html, text):
    assert extract_page_text(html) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <tr> <nav> </nav> <article> <form> <b> </b> <svg/> <br> <h1>"


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.replace("> <", ">|<").split("|"),
                "word ",
                "<!",
                "&#",
                "<",
                "<i hidden>",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line.strip()
    )


def test_returns_one_row_per_page_for_edge_cases(spark, make_corpus):
    paragraphs = [random_text(seed, 1 + seed % 30) for seed in range(20_000)]
    long_page = "<div>" * 20_000 + "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    )
    pages = (
        texts_as_rows([None, "", long_page], "html")
        + [{"page_id": None, "url": "u", "html": "<p>😀"}] * 2
    )
    assert rows(queries.page_texts(spark, make_corpus(pages=pages))) == [
        *[(None, "u", "😀", 1)] * 2,
        (0, None, "", 0),
        (1, None, "", 0),
        (2, None, "\n".join(paragraphs), len("\n".join(paragraphs))),
    ]


def test_deeply_nested_unclosed_blockquotes_are_not_truncated():
    assert extract_page_text("<blockquote>some words here " * 60_000) == "\n".join(
        ["some words here"] * 60_000
    )


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


LEAD = random_text(5, 20)
CLOSING = random_text(6, 35)
BODY = [random_text(seed, 72) for seed in range(10, 16)]
COMMENT_THREAD = f"<div>{f'<div><b>Reader</b><p>{ASIDE}</p></div>' * 2}</div>"
SPLIT_ARTICLES = {
    "lead beside the body": (
        f"<h1>Title</h1><p>{LEAD}</p><div>{to_html_paragraphs(*BODY[:2])}</div>",
        [LEAD, *BODY[:2]],
    ),
    "lead, body and closing": (
        f"""<div class="a1"><h1>Title</h1><p>{LEAD}</p></div><div><div class="a2">{to_html_paragraphs(*BODY)}</div></div>
        <div class="ad-slot">{ASIDE}</div><div class="a3"><h2>Last</h2><p>{CLOSING}</p><p>End.</p></div>""",
        [LEAD, *BODY, "Last", CLOSING, "End."],
    ),
    "opening with the title": (
        f"""<div class="a1"><h1>Title</h1>{to_html_paragraphs(ONE, TWO)}</div>
        <div class="a2">{to_html_paragraphs(*BODY[:4])}</div>""",
        [ONE, TWO, *BODY[:4]],
    ),
    "opening, body and comments": (
        f"""<div class="a1"><h1>Title</h1>{to_html_paragraphs(ONE, TWO)}</div>
        <div class="a2">{to_html_paragraphs(BODY[0])}</div>{COMMENT_THREAD}""",
        [ONE, TWO, BODY[0]],
    ),
    "links between lead and body": (
        f"""<div class="a1"><h1>Title</h1><p>{ONE}</p></div><ul>{LINKS}</ul>
        <div class="a2">{to_html_paragraphs(*BODY)}</div>""",
        [ONE, *BODY],
    ),
}


@pytest.mark.parametrize("story", SPLIT_ARTICLES)
def test_extracts_full_article_split_across_uneven_containers(story):
    html, expected_lines = SPLIT_ARTICLES[story]
    page = f"<ul>{LINKS}</ul><div>{html}</div><ul>{LINKS}</ul><div><p>{random_text(7, 15)}</p></div>"
    assert extract_page_text(page).split("\n") == ["Title", *expected_lines]


def test_keeps_short_lead_when_sibling_body_contains_most_text():
    lead, *body = (
        random_text(seed, 90)[:n_chars].strip()
        for seed, n_chars in enumerate([150, 500, 500], start=1)
    )
    page = (
        f"<div><h1>Title</h1><p>{lead}</p><div>{to_html_paragraphs(*body)}</div></div>"
    )
    assert extract_page_text(page).split("\n") == ["Title", lead, *body]
