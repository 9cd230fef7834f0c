"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import documents, to_sorted_tuples, make_random_text

ONE, TWO, THREE = (
    make_random_text(seed, 40).replace("a ", "a, ") for seed in (1, 2, 3)
)
FILLER_TEXT = make_random_text(4, 300).replace("b ", "b, ")
LINKS = "".join(f'<li><a href="/{i}">{make_random_text(i, 4)}</a>' for i in range(30))
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><article><p>{ONE}<p>{TWO}</article><footer>{THREE}",
        f"<div><ul>{LINKS}</ul></div><div><p>{ONE}</p><p>{TWO}</p></div><div>All rights reserved</div>",
        f'<div id="story"><p>{ONE}</p><p>{TWO}</p></div><div class="userComments"><p>{FILLER_TEXT}<p>{FILLER_TEXT}</div>',
        f'<article><p>{ONE}</p><div class="ad-slot">{THREE}</div><aside>{THREE}</aside><p>{TWO}</p></article>',
        f"<article><p>{ONE}</p><form><p>{THREE}<input></form><p>{TWO}</p><ul>{LINKS}</ul></article><div>{THREE}</div>",
        f'<main><p>{ONE}</p><p hidden>{THREE}</p><p style="display: none">{THREE}</p><p>{TWO}</p></main>',
        f"<div><div><p>{ONE}</p></div><div><a href=/>{THREE}</a></div><div><p>{TWO}</p></div></div>",
        f"<article><section><div><p>{ONE}</p></div></section><section><p>{TWO}</p></section></article>",
        f"<table><tr><td><ul>{LINKS}</ul><td><p>{ONE}<p>{TWO}</table>",
        f'<form><div class="with-sidebar"><main><p>{ONE}<p>{TWO}</main><div class="sidebar">{FILLER_TEXT}</div></form>',
        f'<title>{THREE}</title><style>p{{}}</style><script>"</p><p>{THREE}"</script><p>{ONE}<!-- {THREE} --><p>{TWO}',
        f'<body class="has-sidebar"><div class="cookie-notice"><p>{THREE}</p></div><DIV><P>{ONE}<P>{TWO}</DIV>',
    ],
    ids=range(12),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == f"{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Title</h1><p>By someone</p>today</header><p>{ONE}<p>{TWO}</article>",
        f"<div><div><h1>Title</h1></div><div><p>{ONE}<p>{TWO}</div></div><div><ul>{LINKS}</ul></div>",
        f'<div class="x1"><h1>Title</h1><p>{ONE}<p>{TWO}</div><div class="x2">{f"<div><p>{THREE}</div>" * 5}</div>',
    ],
    ids=range(3),
)
def test_headline_is_preserved_and_identifies_article(page):
    assert main_text(page) == f"Title\n\n{ONE}\n\n{TWO}"


def test_decodes_entities_normalises_whitespace_and_keeps_short_blocks():
    page = """<article><h1 id="ad">A &amp; B</h1><p><b>Caf&eacute;\n\t&#x1F600;<br>un<i>clos</i>ed <p>Ok.</p>
        <ul><li>one<li><a href=/x>two</a> more words</ul><blockquote>1 &lt; 2</blockquote>tail</article>"""
    expected = [
        "A & B",
        "Café 😀 unclosed",
        "Ok.",
        "one",
        "two more words",
        "1 < 2",
        "tail",
    ]
    assert main_text(page).split("\n\n") == expected


def test_pathological_html_does_not_crash_or_hang():
    assert main_text("<div>" * 50_000 + ONE) == ONE
    assert main_text(f"<p>{ONE}" + "<!--" * 100_000) == ONE
    assert main_text(f"<p>{ONE}" + "<a " * 100_000) == ONE
    assert main_text(f"<![odd]><p>&#{'9' * 5000};") == "�"


TAGS = "p div a li ul td tr table span article main html body nav script form h1 br".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "word, ",
    "<",
    "&",
    '<span class="ad">',
    "<!--",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_trimmed_blocks(page):
    text = main_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_full_text_for_every_row(spark):
    paragraphs = [make_random_text(seed, 50) for seed in range(3000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>menu</nav>"),
        *[(3, "u", f"<p>{'<p>'.join(paragraphs)}")] * 2,
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", ""),
        *[(3, "u", "\n\n".join(paragraphs))] * 2,
    ]
    assert to_sorted_tuples(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    ) == to_sorted_tuples(expected)
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()
