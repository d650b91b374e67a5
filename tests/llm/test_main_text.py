"""Main text extraction tests on synthetic pages whose layouts are not in the training data."""

import html
import itertools
import random
import re
from xml.etree import ElementTree

import numpy as np
import pytest

from candlemill.llm.decision_tree import Split, fit_tree
from candlemill.llm.main_text import (
    load_built_in_examples,
    extract_main_text,
    label_blocks,
    extract_text_blocks,
    train_block_tree,
)
from candlemill.llm.queries import page_texts
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 40).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>See <a href='/s'>this</a> {SECOND}</p>"
EXPECTED_TEXT = f"The title\n{FIRST}\nYes.\nSee this {SECOND}"
MENU_HTML = "<a href='/1'>One</a> <a href='/2'>Two and more</a>"
LAYOUTS = [
    f"<div role=banner>{MENU_HTML}</div><article>{ARTICLE_HTML}<div class='adSlot'>Buy now</div></article>"
    f"<section class='reader-comments'><article><p>{OTHER} {OTHER} {OTHER}</article></section>",
    f"<body class='sidebar-left'><form><div class='nav'>{MENU_HTML}</div><div class='post has-comments'>"
    f"{ARTICLE_HTML}</div><div class='newsletter'><p>{OTHER}</div><input value=x></form>",
    f"<div class='c1'>{MENU_HTML}</div><div class='c2'><p>{OTHER}</div><div class='c3'>{ARTICLE_HTML}</div>"
    f"<div class='c4'><div><p>{OTHER}</div><div><p>{OTHER}</div></div><div class='c5'>© 2020</div>",
    f"<main>{ARTICLE_HTML}<p hidden>secret<p style='display: none'>secret</p><button>Like</button>"
    f"<aside><p>{OTHER}</aside><noscript><p>Enable scripts</noscript></main><p>{OTHER}",
    f"<article><h3>Elsewhere</h3><p>{OTHER}</article><article>{ARTICLE_HTML}<article><p>{OTHER}</article>",
    f"<p>{MENU_HTML}</p>{ARTICLE_HTML}<p>{MENU_HTML}</p><div>All rights reserved</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_built_in_examples(spark))


def extract_texts(spark, tree, pages):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(pages), "id int, html string"), "Text"
    )
    return [
        row.text for row in extract_main_text(pages_df, tree).orderBy("id").collect()
    ]


def random_markup(rng, depth, in_inline=False, in_link=False):
    if depth == 0 or rng.random() < 0.2:
        return generate_text(rng.random(), rng.choice([1, 3, 40])) + rng.choice(
            ["", " &amp;\n", "&#233; "]
        )
    tags = [
        "b",
        "span",
        *["a"] * (not in_link),
        *["div", "nav", "section", "svg"] * (not in_inline),
    ]
    tag = rng.choice(tags)
    child_context = in_inline or tag in ("a", "b", "span"), in_link or tag == "a"
    children = (
        random_markup(rng, depth - 1, *child_context) for _ in range(rng.randrange(4))
    )
    return f"<{tag} href='/'>{''.join(children)}</{tag}>"


def reference_text_fragments(element, in_link=False):
    """Yield (text, in_link) for each text node of a parsed page, and None at block boundaries."""
    in_link = in_link or element.tag == "a"
    boundary = [None] * (element.tag not in ("a", "b", "span"))
    if element.tag != "svg":
        yield from (*boundary, (element.text or "", in_link))
        for child in element:
            yield from (
                *reference_text_fragments(child, in_link),
                (child.tail or "", in_link),
            )
        yield from boundary


def reference_blocks(page):
    for is_text, group in itertools.groupby(
        reference_text_fragments(ElementTree.fromstring(page)), bool
    ):
        fragments = list(group) if is_text else []
        if words := "".join(text for text, _ in fragments).split():
            link_words = "".join(text for text, in_link in fragments if in_link).split()
            yield " ".join(words), len(words), len("".join(link_words)) / len(
                "".join(words)
            )


def reference_prediction(node, blocks, index):
    while isinstance(node, Split):
        prefix, _, name = node.feature.partition("_")
        offset = {"previous": -1, "next": 1}.get(prefix, 0)
        in_bounds = 0 <= index + offset < len(blocks)
        value = (
            blocks[index + offset][name if offset else node.feature] if in_bounds else 0
        )
        node = node.low if value <= node.threshold else node.high
    return node


def test_blocks_and_predictions_match_reference_dom_traversal(spark, tree):
    rng = random.Random(0)
    pages = [
        (f"<div>{''.join(random_markup(rng, 4) for _ in range(6))}</div>",)
        for _ in range(80)
    ]
    pages_df = spark.createDataFrame(pages, "html string")
    rows = (
        extract_main_text(pages_df, tree)
        .withColumn("blocks", extract_text_blocks(pages_df.html))
        .collect()
    )
    for page, text, blocks in rows:
        assert [block[:3] for block in blocks] == list(reference_blocks(page))
        content_texts = (
            block.text
            for i, block in enumerate(blocks)
            if reference_prediction(tree, blocks, i)
        )
        assert text == "\n".join(content_texts)
    assert (
        0
        < sum(len(row.text.splitlines()) for row in rows)
        < sum(len(row[2]) for row in rows)
    )


def test_extracts_only_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_extracts_full_article_split_across_generic_containers(spark, tree):
    continuation = f"<h2>Later on</h2><p>{OTHER}<p>No.<p>{FIRST}"
    title = "<h1>The title</h1>"
    full_text = f"{EXPECTED_TEXT}\nLater on\n{OTHER}\nNo.\n{FIRST}"
    body_text = f"{FIRST}\n{SECOND}\n{OTHER}"
    divs = f"<div><p>{FIRST}</div><div><p>{SECOND}</div><div><p>{OTHER}</div>"
    cases = {
        f"<div>{ARTICLE_HTML}</div><div>{continuation}</div>": full_text,
        f"<div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Advertisement</div><div>{continuation}</div>": full_text,
        f"<div><div>{ARTICLE_HTML}</div></div><div><div>{continuation}</div></div>": full_text,
        f"<div>{title}</div>{divs}": f"The title\n{body_text}",
        f"<div>{title}</div><div>{divs}</div>": f"The title\n{body_text}",
        f"{divs}<div><p>No.<table><tr><td>Cod<td>9 yen</table></div>": f"{body_text}\nNo.\nCod\n9 yen",
        divs: body_text,
        divs.replace("<p>", ""): body_text,
    }
    pages = [f"<body><div>{MENU_HTML}</div>{body}<div>© 2020</div>" for body in cases]
    assert extract_texts(spark, tree, pages) == list(cases.values())


def test_misleading_classes_and_ids_do_not_drop_content(spark, tree):
    sidebar = f"<div class='sidebar'><h3>About</h3><p>{OTHER}</div>"
    title, body = ARTICLE_HTML.split("</h1>")
    section_ids = ("related-work", "discussion", "legal-background", "cookies")
    sections = "".join(
        f"<section id='{name}'><p>{OTHER}</section>" for name in section_ids
    )
    full_text = "\n".join([EXPECTED_TEXT, *[OTHER] * 4])
    japanese = "港の古い防波堤は来年の春に直される。" * 4
    cases = {
        f"<article>{ARTICLE_HTML}{sections}</article>": full_text,
        f"<article>{ARTICLE_HTML}{sections.replace('section', 'div')}</article>": full_text,
        f"<div>{ARTICLE_HTML}{sections}</div>": full_text,
        f"<article>{ARTICLE_HTML}<p class='share-price'>{OTHER}</article>": f"{EXPECTED_TEXT}\n{OTHER}",
        f"<article class='post comments-open'>{ARTICLE_HTML.replace('h1', 'h2')}</article>": EXPECTED_TEXT,
        f"{title}</h1><div class='content-sidebar-wrap'><div>{body}</div>{sidebar}</div>": EXPECTED_TEXT,
        f"{title}</h1><div class='sidebar-right'><article>{body}</article>{sidebar}</div>": EXPECTED_TEXT,
        f"<article>{ARTICLE_HTML}<p>In <span id='AD_79'>AD 79</span>.</article>": f"{EXPECTED_TEXT}\nIn AD 79.",
        f"<div>{ARTICLE_HTML}</div><div>{japanese}</div>": f"{EXPECTED_TEXT}\n{japanese}",
    }
    pages = [f"<body><div>{MENU_HTML}</div>{body}<div>© 2020</div>" for body in cases]
    assert extract_texts(spark, tree, pages) == list(cases.values())


def test_drops_user_comments_by_heading_but_keeps_section_about_comments(spark, tree):
    comments = f"<p>{OTHER}</p><p>Agreed.</p>"
    comment_pages = [
        f"<div>{ARTICLE_HTML}</div><div><h2>Comments</h2>{comments}</div>",
        f"<div>{ARTICLE_HTML}</div><h3>2 replies</h3><div>{comments}</div>",
        f"<article>{ARTICLE_HTML}<div><h3>Comments (2)</h3></div><div>{comments}</div></article>",
    ]
    section_page = f"<article>{ARTICLE_HTML}<section><h2>Comments</h2>{comments}</section><h2>Loops</h2><p>{FIRST}"
    full_text = f"{EXPECTED_TEXT}\nComments\n{OTHER}\nAgreed.\nLoops\n{FIRST}"
    assert extract_texts(spark, tree, [*comment_pages, section_page]) == [
        EXPECTED_TEXT
    ] * 3 + [full_text]


def test_handles_html_entities_and_edge_case_markup(spark, tree):
    cases = {
        "<article><p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;": "a&b <i> é😀",
        "<article><p> c<b>d</b>\n\te<br>f": "cd e f",
        "<article><p>broken off <a href='/nowh": "broken off",
        "<ARTICLE><p>x<script>'</p>'</script><!-- <p>no -->y<style>p{}</style>": "xy",
        "<article><p title='a>b'><b>one<p>two</i></div> 1 < 2 <![odd]>": "one\ntwo 1 < 2",
        "<article>" + "<div><b>deep" * 20_000: "\n".join(["deep"] * 20_000),
        f"<title>Only</title><nav>{MENU_HTML}</nav>": "",
        FIRST: FIRST,
        "": "",
        None: "",
    }
    assert extract_texts(spark, tree, [*cases, *cases]) == [*cases.values()] * 2
    assert extract_texts(spark, tree, []) == []


def test_extracts_full_articles_from_sample(spark, sample):
    result = collect_by_id(page_texts(spark, sample), "page_id")
    for page in read_sample_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert result[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_trains_tree_from_custom_labels(spark):
    annotated_df = spark.createDataFrame(
        [("<p>¶<a href=x>link</a><p>plain",)], "html string"
    )
    links_only_tree = train_block_tree(label_blocks(annotated_df))
    assert extract_texts(spark, links_only_tree, [f"<p>{FIRST}<p>{MENU_HTML}"]) == [
        "One Two and more"
    ]
    assert train_block_tree(label_blocks(annotated_df.limit(0))) is True


def test_tree_split_maximizes_impurity_decrease():
    features = np.array([[0, 1], [1, 2], [0, 8], [1, 9]])
    labels = np.array([0, 0, 1, 1], bool)
    assert fit_tree(features, labels, ["noise", "size"], 3) == Split(
        "size", 5, False, True
    )
