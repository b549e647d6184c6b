"""Test main-text extraction on synthetic pages with various layouts and on malformed HTML."""

import html
import random
import re

import pytest

from skyledger.llm import queries
from skyledger.llm.main_text import extract_main_text, with_main_text
from skyledger.sources.scratch import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, stored

TITLE = "A short title"
BLOCKS = [
    generate_text(1, 30),
    "Yes.",
    "No.",
    "So.",
    generate_text(2, 25),
    generate_text(3, 30),
    "End.",
]
NAV_MENU_HTML = " | ".join(
    f'<a href="/{word}">{word}</a>' for word in ("Home", "News", "About us", "Contact")
)
BOILERPLATE_TEXT = generate_text("other", 25)


def render_paragraphs(blocks, tag="p"):
    return "".join(f"<{tag}>{block}</{tag}>\n" for block in blocks)


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{NAV_MENU_HTML}</nav><main><article><header><h1>{TITLE}</h1>
        <p>by nobody</p></header>{render_paragraphs(BLOCKS[:2])}<div class="ad-slot">{BOILERPLATE_TEXT}</div>
        <section>{render_paragraphs(BLOCKS[2:])}</section><section id="comments"><article>{BOILERPLATE_TEXT * 9}</article></section>
        </article><article><h2>Teaser</h2><p>{BOILERPLATE_TEXT}</p></article></main><aside>{BOILERPLATE_TEXT * 9}</aside>""",
    "named boxes": f"""<body class="nav-open"><div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div class="post tag-cookies"><h1>{TITLE}</h1>{render_paragraphs(BLOCKS)}<form><p>{BOILERPLATE_TEXT}</p></form>
        <p hidden>{BOILERPLATE_TEXT}</p></div><div class="sidebar">{render_paragraphs([BOILERPLATE_TEXT] * 9)}</div></div>""",
    "nameless boxes": f"""<div>{NAV_MENU_HTML}</div><div class="a"><h1>{TITLE}</h1><div class="b">{render_paragraphs(BLOCKS)}</div>
        </div><div class="c">{render_paragraphs([render_paragraphs(["a reader", BOILERPLATE_TEXT])] * 6, "div")}</div><div>© {NAV_MENU_HTML}</div>""",
    "split by links": f"""<div>{NAV_MENU_HTML}</div><div class="x"><h1>{TITLE}</h1>{render_paragraphs(BLOCKS[:4])}</div>
        <div class="y">{render_paragraphs([NAV_MENU_HTML] * 4, "li")}</div><div class="x">{render_paragraphs(BLOCKS[4:], "div")}</div>""",
    "bare boxes": f"""<div>{BOILERPLATE_TEXT}</div><div><h1>{TITLE}</h1>{render_paragraphs(BLOCKS[:5])}<div>{BOILERPLATE_TEXT}</div>
        {render_paragraphs(BLOCKS[5:])}<div>{render_paragraphs([BOILERPLATE_TEXT] * 2)}</div></div><div>{render_paragraphs([BOILERPLATE_TEXT] * 6)}</div>""",
    "flat": f"""<div>{BOILERPLATE_TEXT}</div><p>{NAV_MENU_HTML}</p><h1>{TITLE}</h1>{render_paragraphs(BLOCKS)}<h3>12 Comments</h3>
        {render_paragraphs([BOILERPLATE_TEXT] * 12)}<div>{BOILERPLATE_TEXT}</div>""",
    "sections": f"""<main><div><h1>{TITLE}</h1><section>{render_paragraphs(BLOCKS[:4])}</section>
        <section>{render_paragraphs(BLOCKS[4:])}</section></div><div>{render_paragraphs([BOILERPLATE_TEXT] * 2)}</div></main>""",
    "wrapped in a form": f"""<form><nav>{NAV_MENU_HTML}</nav><div><h1>{TITLE}</h1><p>{BLOCKS[0]}</p>
        <table><tr>{render_paragraphs(BLOCKS[1:4], "td")}</table>{render_paragraphs(BLOCKS[4:])}</div>
        <aside>{BOILERPLATE_TEXT}</aside></form>""",
    "table": f"""<table><tr><td>{render_paragraphs([NAV_MENU_HTML] * 3)}<td><h1>{TITLE}</h1>{"<br><br>".join(BLOCKS)}
        <tr><td>All of this is ours.</table>""",
    "unclosed": f"<title>Site</title><p class=notice>{BOILERPLATE_TEXT}<h1>{TITLE}</h1>"
    + "".join(f"<P><b>{b}" for b in BLOCKS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == "\n".join([TITLE, *BLOCKS])


def test_handles_html_entities_whitespace_inline_markup_and_scripts():
    page = """<p title="a > b"> caf&eacute;&#32;&#x26;&nbsp;\n\tt<i>ea</i>, 1 < 2 &amp;lt; <a href=x>a link</a>
        <!-- <p>no --><script>document.write("</p><p>no")</script><style>p { color: red }</style> &lt;b&gt; </p>"""
    assert extract_main_text(page) == "café & tea, 1 < 2 &lt; a link <b>"


def test_random_malformed_html_does_not_raise():
    rng = random.Random(0)
    tags = (
        "a p div article main header h1 li td br nav script title svg body html".split()
    )
    fragments = [*(f"<{tag}>" for tag in tags), *(f"</{tag}>" for tag in tags)]
    fragments += ["<div/>", "<p class>", "<![x[", "<!--", "<?"]
    fragments += [
        "word ",
        "text " * 30,
        "<",
        ">",
        "&",
        "&#xD800;",
        "&#0;",
        "&#" + "9" * 5000,
        '<a href="',
        "\0",
    ] * 2
    for _ in range(4000):
        text = extract_main_text("".join(rng.choices(fragments, k=rng.randrange(40))))
        assert all(
            line == " ".join(line.split())
            for line in text.encode().decode().split("\n")
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (NAV_MENU_HTML, ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [("<div>" * 50_000 + "deep", "deep")]
    cases += [
        (render_paragraphs(paragraphs), "\n".join(paragraphs)),
        ("<div><p>a<p>b</div><div class=x><p>c<p>d</div>", "a\nb"),
    ]
    schema = {"html": "string", "text": "int"}
    assert_same_rows(
        with_main_text(
            create_small_dataframe(spark, [(page, 7) for page, _ in cases], schema)
        ),
        cases,
    )
    assert with_main_text(create_small_dataframe(spark, [], schema)).collect() == []


def test_query_returns_article_text_for_every_page(spark, data_dir):
    expected = []
    for page in stored(data_dir, "pages").to_pylist():
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, data_dir), expected)
