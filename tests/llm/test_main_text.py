"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import itertools
import re
import time

import pytest

from tests.llm.support import column, random_text, read_rows
from tests.support import create_df
from tickloom.llm.decision_tree import Split
from tickloom.llm.html_blocks import flatten_page
from tickloom.llm.main_text import extract_main_text, fit_block_tree
from tickloom.llm.queries import page_texts

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
NOISE = random_text(3, 50)
MENU = "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(4))


def extract_texts(spark, pages, tree=None):
    pages_df = create_df(spark, list(enumerate(pages)), "doc_id bigint, html string")
    return column(extract_main_text(pages_df, tree), "text")


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    text_by_page_id = {
        row.page_id: row.text for row in page_texts(spark, sample_folder).collect()
    }
    for page in read_rows(sample_folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert text_by_page_id[page["page_id"]] == "\n".join(filter(None, blocks))


def test_removes_boilerplate_in_any_position(spark):
    body = f"<p>{FIRST}<div class='ad-slot'>{NOISE}</div><p>Yes.<p>{SECOND}"
    add_boilerplate = (
        f"<header><h1>Site</h1><ul>{MENU}</ul></header><div id=cookie-bar><p>{NOISE}</div>{{}}"
        f"<section class='comments'><article><p>{NOISE}</article></section>"
        f"<aside><div class=content>{NOISE}</div></aside><form><p>{NOISE}</form>"
        f"<p hidden>{NOISE}<footer>{NOISE}"
    ).format
    pages = [
        add_boilerplate(
            f"<article><header><h1>The title</h1><p>By someone</header>{body}</article>"
        ),
        add_boilerplate(
            f"<div>{NOISE}</div><main><article><h1>The title</h1>{body}</article></main>"
        ),
        add_boilerplate(
            f"<div class='post has-sidebar'><h2>The title</h2>{body}</div>"
        ),
        f"<body class=menu-open><form><div id=content><h1>The title</h1>{body}</div></form>",
    ]
    assert extract_texts(spark, pages) == [f"The title\n{FIRST}\nYes.\n{SECOND}"] * len(
        pages
    )


def test_uses_word_counts_and_link_density_without_semantic_markup(spark):
    page = (
        f"<ul>{MENU}</ul><h1>What happened today in town</h1><div>{FIRST}</div><div>He left.</div>"
        f"<div>{SECOND}</div><ul>{MENU}</ul><div>Copyright the site, all rights reserved</div>"
    )
    assert extract_texts(spark, [page]) == [
        f"What happened today in town\n{FIRST}\nHe left.\n{SECOND}"
    ]


def test_drops_unnamed_siblings_of_largest_container(spark):
    notice = random_text(4, 25)
    comment = random_text(5, 30)
    page = (
        f"<div>{notice}</div><div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}<ul><li>Last of all, this"
        f"</ul></div></div><div><div><p>A reader<p>{comment}</div></div>"
    )
    wrapped_paragraphs = "".join(
        f"<div><p>{paragraph}</div>" for paragraph in (FIRST, SECOND)
    )
    expected = [f"Title\n{FIRST}\n{SECOND}\nLast of all, this", f"{FIRST}\n{SECOND}"]
    assert extract_texts(spark, [page, wrapped_paragraphs]) == expected


def test_keeps_article_paragraphs_of_any_length(spark):
    length_combinations = list(itertools.product([1, 2, 5, 12, 40, 300], repeat=3))
    articles = [[random_text(n, n) for n in lengths] for lengths in length_combinations]
    pages = [
        f"<nav>{MENU}</nav><article><p>{'<p>'.join(a)}</article>{MENU}"
        for a in articles
    ]
    pages += [
        f"<article><div><p>{a}<p>{b}</div><div><p>{c}</div>" for a, b, c in articles
    ]
    assert (
        extract_texts(spark, pages) == ["\n".join(article) for article in articles] * 2
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&#x21; &eacute;&nbsp;\n c", ["a &lt; b! é c"]),
        ("<P>un<B>broken</B><BR>word</P>tail", ["unbroken word", "tail"]),
        (
            "<script>var t='</p>';</script>1 < 2<!-- <p>no --><style>p{}</style>!",
            ["1 < 2!"],
        ),
        ("<p title='a > b'>quoted</span></div><hr>next<a href=", ["quoted", "next"]),
        (
            "<p>see<svg><g><text>icon</text></g></svg> this<select><option>no</select>",
            ["see this"],
        ),
        ("<![if x]><?php ?>&#" + "9" * 5000 + ";<!-- open", ["\ufffd"]),
    ],
)
def test_parses_malformed_and_unusual_markup(page, blocks):
    assert [block[0] for block in flatten_page(page)] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<", "<a ", "<!--", "<script ", "<b x='", "<p><i>"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.process_time()
    flatten_page("<div>" * 20_000 + piece * 50_000)
    assert time.process_time() - start_time < 10


def test_decision_tree_fits_training_labels(spark):
    base_features = {"zone": "plain", "container": 1, "heading": 0, "words": 5}
    train_rows = [
        {"page": page, **base_features, "link_words": link_words, "main": is_main}
        for page, blocks in enumerate(
            [[(5, 0), (0, 1), (0, 0)], [(0, 0), (5, 0), (5, 1), (0, 1)]]
        )
        for link_words, is_main in blocks
    ]
    tree = fit_block_tree(spark, train_rows)
    assert tree == Split("previous_link_density", 0.5, False, True)
    assert extract_texts(spark, ["<p>a<p><a href=x>b</a><p>c<p>d"], tree) == ["c"]
    assert extract_texts(spark, ["<nav>a</nav>b", None], fit_block_tree(spark, [])) == [
        "a\nb",
        "",
    ]
