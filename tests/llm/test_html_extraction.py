import html
import re

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.html_blocks import FEATURES, extract_text_blocks
from tickloom.llm.html_examples import example_pages
from tickloom.llm.html_extraction import extract_main_text, train_block_tree

PAGES_SCHEMA = "page_id long, html string"
MENU_HTML = "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a>' for i in range(5))


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(example_pages(spark))


def test_report_matches_article_text(spark, corpus_dir):
    expected = []
    for page_id, url, page_html in read_parquet_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert as_multiset(jobs.main_texts(spark, corpus_dir)) == as_multiset(expected)


def test_tree_generalises_to_unseen_layouts(spark, tree):
    boilerplate = f"<p>{random_text(50, 45)}</p>"
    layouts = [
        f"<body class='has-sidebar'><div role=navigation>{MENU_HTML}</div><div role=main>%s</div><div>{boilerplate}</div>",
        f"<form><main><article class='tag-social'>%s</article><div class=commentList><article>{boilerplate}</main></form>",
        f"<div class=top><ul>{MENU_HTML}</ul></div><div class=story>%s</div><div class='side-bar widget'>{boilerplate}</div>",
        f"<section><ol>{MENU_HTML}</ol></section><section>%s</section><section><p>{random_text(51, 6)}</section>",
        f"<article>%s<aside>{boilerplate}</aside><p hidden>{random_text(52, 30)}</p></article><section>{boilerplate * 3}</section>",
    ]
    pages, expected = [], []
    for i, word_counts in enumerate(
        [(6, 40, 3, 70, 25), (2, 120), (9, 30, 30, 1, 1, 55, 4)]
    ):
        title, *paragraphs = (
            random_text(10 * i + j, n_words) for j, n_words in enumerate(word_counts)
        )
        pages += [
            layout % f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}</p>"
            for layout in layouts
        ]
        expected += ["\n\n".join([title, *paragraphs])] * len(layouts)
    assert [
        row.text
        for row in extract_main_text(
            frame(spark, enumerate(pages), PAGES_SCHEMA), tree
        ).collect()
    ] == expected


def test_edge_case_rows(spark, tree):
    paragraphs = [random_text(seed, 40) for seed in range(5_000)]
    cases = {
        None: "",
        "": "",
        "<html><head><title>Only a title</title><script>let p = '<p>no';": "",
        "plain words without any markup": "plain words without any markup",
        "<article><p>a <b>bo</b>ld<br>1 < 2&nbsp;&amp;\n&#x4e2d;": "a bold 1 < 2 & 中",
        "<article><p>yes<!-- <p>no --></P><p title='>'>&lt;p&gt;": "yes\n\n<p>",
        "<article><header><h1>Headline</h1></header></div></span><p>cut <a href='x": "Headline\n\ncut",
        "<article>"
        + "<div><i>" * 20_000
        + "deep"
        + "</b>" * 20_000
        + "<a " * 20_000: "deep",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    pages_df = with_clashing_columns(
        frame(
            spark,
            [(None, page, "old") for page in cases] * 2,
            f"{PAGES_SCHEMA}, text string",
        )
    )
    rows = extract_main_text(pages_df, tree).collect()
    assert [row.text for row in rows] == list(cases.values()) * 2
    assert_extra_columns_preserved(rows)
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA), tree).collect() == []


def test_block_features_include_adjacent_blocks():
    blocks = extract_text_blocks(
        "<div><a href=/>one two</a> three four</div>five<p><a href=/>six</a>"
    )
    assert [text for text, _ in blocks] == ["one two three four", "five", "six"]
    assert dict(zip(FEATURES[:6], blocks[1][1])) == {
        "words": 1,
        "link_density": 0,
        "previous_words": 4,
        "previous_link_density": 0.5,
        "next_words": 1,
        "next_link_density": 1,
    }


def test_tree_learns_from_custom_training_data(spark):
    def make_labelled_page(seed):
        before, main_text, after = (
            random_text(3 * seed + offset, 10) for offset in range(3)
        )
        return f"<p>{before}<p><a href=/>link</a><p>{main_text}<p>{after}", main_text

    training_schema = "html string, main_text string"
    custom_tree = train_block_tree(
        frame(
            spark, [*map(make_labelled_page, range(5)), (None, None)], training_schema
        )
    )
    assert (
        extract_main_text(
            frame(spark, [(1, make_labelled_page(9)[0])], PAGES_SCHEMA), custom_tree
        )
        .first()
        .text
        == make_labelled_page(9)[1]
    )
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(frame(spark, [], training_schema))
