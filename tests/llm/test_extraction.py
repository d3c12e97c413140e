"""Tests for article extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm import extraction, queries
from placematch.llm.articles import extract_article_text
from placematch.llm.extraction import extract_articles, infer_wrappers
from placematch.llm.wrappers import (
    ROOT_PART,
    decode,
    encode,
    generalise,
    page_expression,
)
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    prose,
    records,
    run_sql,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINE = prose(random.Random(0), 30)
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> </h1> <li> <a> <nav> <article> <!-- <script> &#x".split()
HTML_FRAGMENTS += '<>"=ab'


def learn_test_wrapper(*pages: str):
    wrapper, *others = map(page_expression, pages)
    for other in others:
        generalise(wrapper, other)
    return decode(encode(wrapper))


def make_non_semantic_page(
    rng: random.Random, n_paragraphs: int, n_comments: int
) -> tuple[str, str]:
    """Return a page with no semantic markup identifying the article, and the article text."""
    title, *body = [prose(rng, 5)] + [prose(rng, 40) for _ in range(n_paragraphs)]
    menu = "".join(
        f"<li><a href='/{n}'>{prose(rng, 1)}</a>" for n in range(rng.randint(2, 6))
    )
    comment_template = "<div class=r><h6>{}</h6>{}</div>"
    comments = (
        comment_template.format(prose(rng, 1), prose(rng, 30))
        for _ in range(n_comments)
    )
    page = (
        f"<div class=a><ul>{menu}</ul></div><div class=b>{prose(rng, 8)}</div>"
        f"<div class=c><h1>{title}</h1><div class=d>Tell your friends about us.</div>"
        f"<div class=e><p>{'<p>'.join(body)}</div></div><div class=f>{''.join(comments)}</div>"
        f"<div class=g>{'All rights reserved. ' * 200}</div>"
    )
    return page, "\n".join([title, *body])


def make_free_form_page(rng: random.Random, n_blocks: int = 30) -> tuple[str, str]:
    """Return a page whose article has block types in random order, and the article text."""
    templates = (
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<blockquote>{}</blockquote>",
        "<ul><li>{}</ul>",
    )
    templates += ("<ul><li><a href=/>{}</a></ul>",)
    title, *body = (prose(rng, 8) for _ in range(n_blocks + 1))
    markup = "".join(rng.choice(templates).format(text) for text in body)
    return f"<nav>menu</nav><article><h1>{title}</h1>{markup}</article>", "\n".join(
        [title, *body]
    )


def test_long_repeated_record_collapses_to_iterator():
    tags = "h2 p pre blockquote address figure".split()
    record = "".join(f"<{tag}>{{}}</{tag}>" for tag in tags)
    assert (
        learn_test_wrapper(record * 3).pattern()
        == f"({record.replace('{}', '#text')})+"
    )


def test_randomly_ordered_blocks_converge_to_one_group():
    rng = random.Random(0)
    pages = [make_free_form_page(rng)[0] for _ in range(2_000)]
    assert (
        learn_test_wrapper(*pages).pattern()
        == learn_test_wrapper(*pages[:200]).pattern()
    )
    assert learn_test_wrapper(*pages).pattern() == (
        "<nav>#constant</nav><article><h1>#text</h1>((<blockquote>#text</blockquote>)*"
        "(<h2>#text</h2>)*(<p>#text</p>)*(<ul><li>#text</li></ul>)*)+</article>"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "pre", "ul"]), max_size=7), min_size=1
    )
)
def test_wrapper_matches_all_pages_and_is_order_independent(pages):
    pages = ["".join(f"<{tag}></{tag}>" for tag in tags) for tags in pages]
    assert all(
        re.fullmatch(learn_test_wrapper(*pages).pattern(), page) for page in pages
    )
    assert encode(learn_test_wrapper(*pages)) == encode(
        learn_test_wrapper(*reversed(pages))
    )


def test_wrappers_and_texts_do_not_depend_on_partitioning(spark):
    rng = random.Random(0)
    site = [make_free_form_page(rng, 12) for _ in range(200)]
    site += [make_non_semantic_page(rng, 3, n % 3) for n in range(30)]
    rows = [(n, "http://site.example/", page) for n, (page, _) in enumerate(site)]
    partitioned_dfs = [
        create_literal_df(spark, rows, PAGES_SCHEMA).repartition(n_partitions)
        for n_partitions in (1, 4, 211)
    ]
    first, *others = (
        sorted(infer_wrappers(pages).collect()) for pages in partitioned_dfs
    )
    assert others == [first, first]
    texts = [row.text for row in sorted(extract_articles(partitioned_dfs[1]).collect())]
    assert texts == [text for _, text in site]


@pytest.mark.parametrize(
    "around",
    [
        '<div class="site has-sidebar"><article><h2>T</h2>{}</article><aside>s</aside></div>',
        '<div class="content-sidebar-wrap"><article><h2>T</h2>{}</article></div>',
        '<div class="theme-menu-dark"><article><header><h2>T</h2>by</header>{}</article></div>',
        "<form><nav>menu</nav><article><h2>T</h2>{}</article></form>",
        "<form><nav>menu</nav><h2>T</h2>{}</form>",
        '<h1>T</h1><article class="post tag-social-media">{}</article>',
        '<h1>T</h1><article class="social-media-story">{}</article>',
        "<h1>T</h1>{0}<div class=sidebar><article><h3>Teaser</h3>{0}{0}</article></div>",
        "<h1>T</h1>{0}<div class=sticky-sidebar-column>{0}{0}</div>",
        "<article><h2>T</h2>{0}</article><article><h2>U</h2>{0}</article>",
    ],
)
def test_finds_article_regardless_of_surrounding_markup(around):
    page = around.format(f"<p>{LINE}</p>")
    assert (
        extract_article_text(page)
        == extract_article_text(page, learn_test_wrapper(page))
        == f"T\n{LINE}"
    )


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ('<section id="binary-search"><p>Halve it.</section>', "Halve it."),
        ('<table><tr class="header"><th>Year<tr><td>1999</table>', "Year\n1999"),
        ('<p>The <span class="search-highlight">red</span> fox', "The red fox"),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', "x = 1 # one"),
        (
            '<p><code><i class="token comment"># two</i></code><i class=comment>no</i>',
            "# two",
        ),
        (
            "<ul><li><a>Plain flour</a> 2 cups<li><a>Salt</a></ul>",
            "Plain flour 2 cups\nSalt",
        ),
        (
            "<p>a <svg>" + "<path/><g>" * 500 + "<svg>b</svg>c</svg> kept tail",
            "a kept tail",
        ),
        ("<p>a <svg/> kept tail", "a kept tail"),
        ("<div class=acme-ad-slot>Buy now</div><p>end", "end"),
        (
            "<div class=share-buttons>Tell us</div><ol class=comment-list><li>First!</ol>end",
            "end",
        ),
        (
            "<div class=fancy-share-thing>On <a>Chirp</a> <a>Pinboard</a></div><p>end",
            "end",
        ),
    ],
    ids=lambda text: repr(text)[:30],
)
def test_removes_only_boilerplate_from_article(inside, expected):
    pages = [
        f"<article><h1>{title}</h1><p>{title} {LINE}</p>{inside}" for title in "TUV"
    ]
    for wrapper in (None, learn_test_wrapper(*pages[:2])):
        assert extract_article_text(pages[0], wrapper) == f"T\nT {LINE}\n{expected}"


@pytest.mark.parametrize(
    "container, more", [("article", ""), ("div class=post", "<li>{}")]
)
def test_keeps_list_item_shared_by_all_articles(container, more):
    pages = [
        f"<{container}><h1>{dish}</h1><p>{dish} {LINE}<ul>{more.format(dish)}<li>salt</ul>"
        for dish in ("Soup", "Stew", "Bread", "Pie")
    ]
    assert extract_article_text(pages[0], learn_test_wrapper(*pages)).endswith("\nsalt")


def test_steps_outside_semantic_article_are_not_treated_as_comments():
    steps = "".join(f"<div><p>Step {n}<p>Stir.</div>" for n in (1, 2))
    page = f"<div class=post><h1>T</h1><p>{LINE}</p>{steps}</div>"
    assert extract_article_text(page) == f"T\n{LINE}\nStep 1\nStir.\nStep 2\nStir."


def test_long_class_names_do_not_collide():
    page = "".join(f"<div class={'x' * 100}{suffix}>{suffix}</div>" for suffix in "ab")
    assert len(learn_test_wrapper(page).children) == 2


def test_mismatches_become_slots_optionals_and_iterators():
    pages = [
        "<h1>One</h1><h2>x</h2><dl><dt>a<dd>b</dl>",
        "<h1>Two</h1><h2>x</h2><p>c<dl><dt>d<dd>e<dt>f<dd>g</dl>",
        "<h1>Six</h1><h2>x</h2><dl><dt>h<dd>i</dl><ul><li>j<li>k</ul>",
    ]
    assert learn_test_wrapper(*pages).pattern() == (
        "<h1>#text</h1><h2>#constant</h2>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
        "(<ul>(<li>#text</li>)+</ul>)?"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("a < b &amp;amp; c&#33; &bogus;", "a < b &amp; c! &bogus;"),
        (
            "<P title='>'>in<B>line</B> \n text<br>next<p>cut <a href='x",
            "inline text\nnext\ncut",
        ),
        ("<title>t</title><script>'</p>'</script><p>a<!-- <p>b -->c<style>d", "ac"),
        ("<p>a <span class=ad>buy</span><button>go</button>b<p hidden>c", "a b"),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>body</p><aside>s</aside></div>",
            "T\nbody",
        ),
        (
            "<header><h1>Site</h1></header><main><p>body<table><tr><td>1<td>2</table>",
            "body\n1\n2",
        ),
        (
            "<div id=cookieBar>x</div><article><header><h1>T</h1><p>by</header><p>long body"
            "<form>f</form><h2 id=related-work>Related work</h2><section class=comments><article>"
            "a remark that goes on for a good while</article></section></article><footer>z",
            "T\nlong body\nRelated work",
        ),
        (
            f"<h1>T</h1><p>{LINE}" + "<div><p>Ann, 3 May<p>Well said!</div>" * 2,
            f"T\n{LINE}",
        ),
        (
            f"<h1>T</h1><p>{LINE}" + "<div><h2>A</h2><p>b</div>" * 2,
            f"T\n{LINE}\nA\nb\nA\nb",
        ),
        ("<div>" * 5_000 + f"deep &#{'9' * 5_000};", "deep \ufffd"),
    ],
    ids=lambda text: repr(text)[:20],
)
def test_extracts_text_from_single_page(page, expected):
    assert (
        extract_article_text(page)
        == extract_article_text(page, learn_test_wrapper(page, page, page))
        == expected
    )


@pytest.mark.parametrize("declared", ["article", "main", "div role=article"])
@pytest.mark.parametrize(
    ("tag", "opening", "is_comment"),
    [
        ("h4", "Step 1", False),
        ("h4", "3 May", False),
        ("p", "Is it open on 3 May?", False),
        ("p", "Add 2 marrows", False),
        ("p", "Ann, 3 May", True),
        ("p", "2 days ago", True),
        ("h5", "Ann says:", True),
    ],
)
def test_distinguishes_article_sections_from_comments(
    declared, tag, opening, is_comment
):
    page = (
        f"<{declared}><h1>T</h1><p>{LINE}"
        + f"<div><{tag}>{opening}</{tag}><p>text</div>" * 2
    )
    expected = f"T\n{LINE}" + ("" if is_comment else f"\n{opening}\ntext" * 2)
    assert (
        extract_article_text(page)
        == extract_article_text(page, learn_test_wrapper(page, page))
        == expected
    )


@pytest.mark.parametrize("opening", ["<div>", "<div class=has-sidebar>"])
@pytest.mark.parametrize(("around", "inside"), [(60, 0), (5_000, 0), (70, 500)])
def test_markup_hints_apply_at_any_nesting_depth(opening, around, inside):
    unclosed = "<div>" * inside
    page = opening * around + (
        f"<nav>{unclosed}menu</nav><article><h1>T</h1>{unclosed}<p>{LINE}"
        f"<div class=ad><div>buy</div>now</div><p>end</article><footer>{unclosed}small print"
    )
    assert (
        extract_article_text(page)
        == extract_article_text(page, learn_test_wrapper(page))
        == f"T\n{LINE}\nend"
    )


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_wrapper_finds_article_in_non_semantic_markup(
    spark, request, monkeypatch, fits_broadcast
):
    if not fits_broadcast:
        request.getfixturevalue("tiny_slices")
        monkeypatch.setattr(extraction, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(extraction, "_NODES_PER_TASK", 10)
    rng = random.Random(0)
    site = [
        make_non_semantic_page(rng, rng.randint(1, 9), rng.randrange(4))
        for _ in range(60)
    ]
    site.append(make_non_semantic_page(rng, 1, 30))
    assert extract_article_text(site[-1][0]) != site[-1][1]
    duplicate_page = "<p>Same <i>again</i>"
    long_text = [prose(rng, 20) for _ in range(5_000)]
    cases = [(f"http://Site.example/{n}", *case) for n, case in enumerate(site)]
    cases += [("http://copies.example/", duplicate_page, "Same again")] * 5 + [
        (None, duplicate_page, "Same again")
    ]
    cases += [("http://site.example/", None, ""), ("http://site.example/", "", "")]
    cases += [("http://long.example/", "<p>".join(long_text), "\n".join(long_text))]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    pages = create_literal_df(spark, rows, PAGES_SCHEMA).repartition(4)
    result = records(extract_articles(with_clashing_columns(pages, "text", "host")))
    assert sorted((row["page_id"], row["text"]) for row in result) == [
        (n, case[2]) for n, case in enumerate(cases)
    ]
    assert_clashing_columns_preserved(result)
    roots = infer_wrappers(pages).filter(f"part = {ROOT_PART}").collect()
    page_counts = [(host, decode(encoded).pages) for host, _, encoded in roots]
    assert sorted(page_counts) == [
        ("copies.example", 5),
        ("long.example", 1),
        ("site.example", 63),
    ]


@pytest.mark.parametrize("tasks", [1, 4])
def test_template_inference_is_unaffected_by_thousands_of_earlier_nodes(spark, tasks):
    rng = random.Random(0)

    def make_unique_page() -> str:
        names = ("".join(rng.choices("bcdfghjklm", k=12)) for _ in range(40))
        return "".join(f"<div class={name}>{name}</div>" for name in names)

    def create_pages_df(markup: list[str]):
        rows = [
            (n - len(markup), "http://site.example/", page)
            for n, page in enumerate(markup)
        ]
        partitioned_df = create_literal_df(
            spark, rows, PAGES_SCHEMA
        ).repartitionByRange(tasks, "page_id")
        return partitioned_df.sortWithinPartitions("page_id")

    def extract_texts(pages) -> list[str]:
        return [row.text for row in sorted(extract_articles(pages).collect())]

    template_pages, expected = map(
        list, zip(*(make_non_semantic_page(rng, 3, n % 3) for n in range(12)))
    )
    template_pages[-1] = (
        f"<div class=z>Only this page has this.</div>{template_pages[-1]}"
    )
    noisy_df = create_pages_df(
        [make_unique_page() for _ in range(300)] + template_pages
    )
    assert (
        extract_texts(noisy_df)[-len(template_pages) :]
        == extract_texts(create_pages_df(template_pages))
        == expected
    )
    node_counts = [
        len(list(decode(row.wrapper).walk()))
        for row in infer_wrappers(noisy_df).collect()
    ]
    assert sum(node_counts) > 24_000 and max(node_counts) < 100


def test_anchor_ids_do_not_add_wrapper_nodes():
    pages = [
        f"<div id=body><h2 id={slug}>{slug}</h2></div>"
        for slug in ("tea", "jam", "rye")
    ]
    assert learn_test_wrapper(*pages).pattern() == "<div.body><h2>#text</h2></div>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(pages):
    text = extract_article_text(pages[0], learn_test_wrapper(*pages))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_report_on_sample_data(spark, sample_dir):
    def reference_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = run_sql(sample_dir, "FROM pages").to_pylist()
    expected = [
        (page["page_id"], page["url"], reference_article_text(page["html"]))
        for page in pages
    ]
    actual = queries.page_articles(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted((*row, len(row[2])) for row in expected)


def test_empty_table(spark):
    assert records(extract_articles(create_literal_df(spark, [], PAGES_SCHEMA))) == []
