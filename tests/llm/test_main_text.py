"""Tests for HTML leaf block parsing and main text extraction on unseen layouts. All pages are synthetic."""

from __future__ import annotations

import random

import pytest

from clickstrata.llm.html_blocks import leaf_blocks
from clickstrata.llm.main_text import (
    BlockLabeller,
    extract_main_text,
    labels_from_markup,
)
from tests.llm.support import sort_rows, generate_text, table, with_conflicting_columns

BOILERPLATE_TEMPLATES = [
    "<header><h1>{}</h1></header>",
    "<nav><ul><li><a href='/'>{}</a></ul></nav>",
    "<div class='cookie-notice'><p>{}</p></div>",
    "<aside><h3>More</h3><p>{}</p></aside>",
    "<div id=sideBar><ul><li>{}</ul></div>",
    "<form><label>{}</label><button>Go</button></form>",
    "<section id='comments'><article class='comment'><p>{}</p></article></section>",
    "<div class='box advert'>{}</div>",
    "<footer><p>{}</p></footer>",
]
CONTENT_TEMPLATES = [
    "<p>{}</p>",
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
    "<blockquote class='pull'>{}</blockquote>",
    "<table><tr><td>{}</table>",
    "<div class='x9 lead'><p><a href='/more'>{}</a></p></div>",
]


def make_simple_page(seed: int, num_paragraphs: int) -> tuple[str, str]:
    texts = [
        generate_text(seed * 100 + index, 1 + (seed + index * 7) % 60)
        for index in range(1 + num_paragraphs)
    ]
    menu = "".join(
        f"<li><a href='/{word}'>{word}</a>" for word in generate_text(seed, 5).split()
    )
    article = f"<article><h1>{'<p>'.join([texts[0] + '</h1>', *texts[1:]])}</article>"
    return (
        f"<body><nav><ul>{menu}</ul></nav>{article}<footer>{generate_text(seed, 9)}</footer>",
        " ".join(texts),
    )


def varied_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def make_boilerplate(max_blocks: int) -> str:
        templates = rng.sample(BOILERPLATE_TEMPLATES, rng.randint(0, max_blocks))
        return "".join(
            template.format(generate_text(seed, rng.randint(1, 60)))
            for template in templates
        )

    texts = [
        generate_text(seed + index, rng.randint(1, 60))
        for index in range(rng.randint(1, 40))
    ]
    content_blocks = [
        rng.choice(CONTENT_TEMPLATES).format(text)
        + rng.choice(["", "", *BOILERPLATE_TEMPLATES[3:8:4]]).format("x")
        for text in texts
    ]
    tag, attributes = rng.choice([("article", ""), ("main", ""), ("div", "role=main")])
    page = f"<div class='page has-sidebar'>{make_boilerplate(4)}<{tag} {attributes}>{''.join(content_blocks)}</{tag}>{make_boilerplate(5)}"
    return page, " ".join(texts)


@pytest.fixture(scope="module")
def labeller() -> BlockLabeller:
    return BlockLabeller([make_simple_page(seed, seed % 25)[0] for seed in range(100)])


BLOCK_EXTRACTION_CASES = {
    "<p>a <b>b</b>c<br>d\n\t e<p>f": ["a bc d e", "f"],
    "&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &am": ["<p> &amp; é\U0001f600 © &am"],
    "<title>t</title><SCRIPT>a='</p><p>x'</SCRIPT ><style>p{}</style>y<!-- <p>z -->w": [
        "yw"
    ],
    "<a title='a > b' href=x>link</a> 1 < 2 <3": ["link 1 < 2 <3"],
    "<!DOCTYPE html><?xml?></div></b><div>a</p>b</div><hr>c<script>never closed": [
        "a",
        "b",
        "c",
    ],
    "a<!-- never closed <p>b": ["a"],
    "a<p class='cut": ["a"],
    f"&#{'9' * 5000};": ["�"],
    "<p> &nbsp; </p>": [],
}


@pytest.mark.parametrize(
    "html", BLOCK_EXTRACTION_CASES, ids=range(len(BLOCK_EXTRACTION_CASES))
)
def test_leaf_blocks_contain_visible_text(html):
    assert [block.text for block in leaf_blocks(html)] == BLOCK_EXTRACTION_CASES[html]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "<div>", "</div>", "<p><b>", "&"]
)
def test_parses_malformed_html_in_linear_time(unit):
    assert len(leaf_blocks(unit * 100_000)) <= 1


def test_labels_fall_back_to_text_density_without_semantic_markup():
    html = f"<div><a>Home</a></div><div><h1>Title</h1><p>{generate_text(1, 50)}<ul><li>Point</ul></div><div>Small print</div>"
    assert labels_from_markup(leaf_blocks(html)).tolist() == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_extracts_exact_text_from_unseen_layouts(labeller):
    pages, expected_texts = zip(*map(varied_page, range(300)))
    assert (
        sum(
            actual == expected
            for actual, expected in zip(labeller.main_texts(pages), expected_texts)
        )
        >= 297
    )


def test_uses_context_to_extract_article_without_semantic_markup(labeller):
    pages, expected_texts = zip(
        *[make_simple_page(seed, 3 + seed % 20) for seed in range(200, 300)]
    )
    non_semantic_pages = [
        page.replace("nav>", "div>")
        .replace("article>", "div>")
        .replace("footer>", "div>")
        for page in pages
    ]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                labeller.main_texts(non_semantic_pages), expected_texts
            )
        )
        >= 95
    )


@pytest.mark.parametrize(
    "frame",
    [
        "<form id=page><nav>Home</nav><article>{}</article><footer>Small print</footer></form>",
        "<div class='content-sidebar-wrap'><article>{}</article><aside>More</aside></div>",
        "<main class='side-menu-open'><article class='post comments-open'>{}</article></main>",
        "<header><nav>Home</nav><article>{}</article>",
    ],
)
def test_keeps_article_regardless_of_wrapper_tags_and_classes(labeller, frame):
    title = generate_text(1, 5)
    body = generate_text(2, 60)
    article = f"<header><h1>{title}</h1></header><p>{body}<div class=comments>Nice</div><form>Search</form>"
    assert labeller.main_texts([frame.format(article)]) == [f"{title} {body}"]


@pytest.mark.parametrize(
    "other",
    [
        f"<aside><article><h1>Teaser</h1><p>{generate_text(3, 200)}</article></aside>",
        f"<section id=comments><article><p>{generate_text(3, 200)}</article></section>",
    ],
)
def test_treats_long_teaser_or_comment_as_boilerplate(labeller, other):
    page, text = make_simple_page(1, 4)
    assert labeller.main_texts([page + other]) == [text]


@pytest.mark.parametrize(("footer_words", "marked"), [(30, True), (9, False)])
def test_trains_on_articles_between_long_menus_and_footers(footer_words, marked):
    def make_page(seed: int) -> tuple[str, str]:
        texts = [generate_text(seed * 100 + index, 20 + index) for index in range(12)]
        menu = "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in generate_text(seed, 20).split()
        )
        footer = "".join(
            f"<p>{generate_text(seed + index, footer_words)}" for index in range(20)
        )
        article = f"<article><ul><li>{'<li>'.join(texts)}</ul></article>"
        return (
            f"<body><nav><ul>{menu}</ul></nav>{article}<footer>{footer}</footer>",
            " ".join(texts),
        )

    labeller = BlockLabeller([make_page(seed)[0] for seed in range(30)])
    pages, expected_texts = zip(*map(make_page, range(100, 120)))
    non_semantic_pages = [
        page.replace("nav>", "div>")
        .replace("article>", "div>")
        .replace("footer>", "div>")
        for page in pages
    ]
    assert labeller.main_texts(pages if marked else non_semantic_pages) == list(
        expected_texts
    )


def test_extracts_very_long_page_without_truncation(labeller):
    page, expected = make_simple_page(1, 6000)
    assert labeller.main_texts(["", page]) == ["", expected]


def test_extract_main_text_handles_edge_case_rows(spark):
    page, text = make_simple_page(1, 4)
    expected = [
        (1, page, text),
        (1, page, text),
        (None, page, text),
        (2, None, ""),
        (3, "", ""),
        (4, "<nav>Home", ""),
    ]
    expected.append((5, "Plain words &amp; no tags", "Plain words & no tags"))
    pages_df = table(
        spark,
        [(*row[:2], "mine") for row in expected],
        page_id="int64",
        html="string",
        text="string",
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert sort_rows(
        extracted_df.select("page_id", "html", "text").collect()
    ) == sort_rows(expected)
