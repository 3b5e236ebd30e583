"""Tests for HTML parsing and style-tree boilerplate removal, using synthetic pages."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.llm.corpora import prose, with_conflicting_columns
from tripclock.frames import create_local_df
from tripclock.llm.page_structure import PageStructure
from tripclock.llm.scratch import scratch_tables
from tripclock.llm.style_tree import (
    extract_main_text,
    compute_node_importance,
    build_page_trees,
)

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n c<br>d<b>e</b>f<p>g",
            "a&b <i> é c def g",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>x<footer>f</footer></article>rest",
            "T x",
        ),
        (
            '<div class="has-sidebar"><p>x<div id="sidebar-2">s</div><div class="ad">a</div>y</div>',
            "x y",
        ),
        (
            '<main>x<section class="comments"><article>c</article></section><form>f</form></main>',
            "x",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>More</a></ul><p>see <a href=/c>this</a> page",
            "see this page",
        ),
        (
            '<p>a<span hidden>h</span>b<svg/>c<button>go</button><i style="display: none">n</i>',
            "abc",
        ),
        (
            "</div><table><tr><td>a<td>b<tr><td>c</table><p>cut off <a href='",
            "a b c cut off",
        ),
        ("<form>Search<article>x<form>f</form></article></form>", "x"),
        (
            '<article class="post comments-open"><h2>T</h2><p>x</p></article><ol class="comment-list"><li>c',
            "T x",
        ),
        ("<form><nav>menu</nav><div>The story</div><form>f</form></form>", "The story"),
        (
            '<article><h2 id="social-impact">S</h2><section id="related-work"><p>R</p></section></article>',
            "S R",
        ),
        (
            '<div id="header"><h1>Site</h1></div><div class="entry-header"><h1>T</h1></div><p>The story',
            "T The story",
        ),
        (
            '<div class="content-sidebar"><h1>T</h1><p>The story</p><div class="sidebar">s</div></div>',
            "T The story",
        ),
        (
            '<p>The story</p><div class="related"><article>teaser</article></div><form>A longer label',
            "The story",
        ),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="endless number"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_markup_rules_remove_boilerplate(html, text):
    assert (
        " ".join(
            text
            for _, text, is_boilerplate in PageStructure(html).blocks
            if not is_boilerplate
        )
        == text
    )


def make_unmarked_page(article: list[str], ad_text: str) -> str:
    """Build a page whose boilerplate is not identified by any tag or class."""
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return (
        f"<div><div>Welcome to the site</div><div>{ad_text}</div>"
        f"<div>{paragraphs}<div>Tell a friend</div></div><div><p>Imprint</p><p>Terms</p></div></div>"
    )


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    rng = random.Random(1)
    articles = [
        [prose(rng, 20) for _ in range(rng.randint(1, 4))] + ["Thanks for reading."]
        for _ in range(40)
    ]
    articles += [articles[0]] * 200 + [[prose(rng, 50_000)]]
    urls = ["https://News.example.org/a", "http://me@news.example.org:8080?b"]
    rows = [
        (i, urls[i % 2], make_unmarked_page(a, f"Buy {'this' if i % 3 else 'that'}"))
        for i, a in enumerate(articles)
    ]
    rows.append(
        (len(rows), "https://other.example.org/", make_unmarked_page(["Alone."], "Buy"))
    )

    texts = [
        row.text
        for row in sorted(
            extract_main_text(create_local_df(spark, rows, SCHEMA)).collect()
        )
    ]
    assert texts[:-1] == [" ".join(article) for article in articles]
    assert texts[-1] == "Welcome to the site Buy Alone. Tell a friend Imprint Terms"


def extract_texts(spark, pages: list[tuple[str, str]], **options) -> list[str]:
    rows = [
        (i, f"https://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)
    ]
    return [
        row.text
        for row in sorted(
            extract_main_text(create_local_df(spark, rows, SCHEMA), **options).collect()
        )
    ]


@pytest.mark.parametrize("use_markup", [True, False])
def test_three_page_hosts_keep_syndicated_content_and_drop_ads(spark, use_markup):
    rng, pages, expected = random.Random(2), [], []
    layouts = [
        "<article><h1>{}</h1><p>{}</p><p>{}</p></article>",
        "<main><div>{}</div><div>{}</div><div>{}</div></main>",
        "<div><div><h1>{}</h1></div><div><p>{}</p><ul><li>{}</ul></div></div>",
        "<div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<div><table><tr><th>{}<tr><td>{}<tr><td>{}</table></div>",
    ]
    for layout_index, layout in enumerate(layouts):
        for story in range(3):
            headline, body, ending = prose(rng, 5), prose(rng, 40), prose(rng, 10)
            near_duplicates = [
                (headline, body, f"{ending} v{version}") for version in range(4)
            ]
            for host, parts in enumerate(
                [*near_duplicates, (f"Our own headline {story}", body, f"{ending} v0")]
            ):
                html = f"<div>Buy item {story}</div>{layout.format(*parts)}<div><p>Imprint</p></div>"
                pages.append((f"site{layout_index}-{host}", html))
                expected.append(" ".join(parts))
    assert extract_texts(spark, pages, use_markup=use_markup) == expected


def test_near_duplicates_within_host_are_not_treated_as_boilerplate(spark):
    rng = random.Random(3)
    bodies = [prose(rng, 30) for _ in range(12)]
    pages = []
    expected = []
    for i in range(3):
        pages.append(
            (
                "small",
                f"<article><h1>Same story</h1><p>{bodies[0]} v{i}</p><div>Print</div></article>",
            )
        )
        expected.append(f"Same story {bodies[0]} v{i}")
        pages.append(
            (
                "large",
                f"<section><p>Photo desk</p></section><section><p>{bodies[i]}</p></section>",
            )
        )
        expected.append(bodies[i])
    for i, body in enumerate(bodies):
        quote = "Quoted three times" if i < 3 else ""
        pages.append(
            (
                "large",
                f"<div><p>{body}</p><blockquote>{quote}</blockquote><div>Print</div></div>",
            )
        )
        expected.append(f"{body} {quote}".strip())
    assert extract_texts(spark, pages) == expected


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (1, "https://a.example/", f"<nav>menu {i}</nav><p>Only article")
        for i in (0, 0, 1, 2, 3)
    ]
    rows += [(None, None, "plain"), (2, "junk", None), (3, "", "")]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "text", "host", "layout"
    )
    actual = sorted(
        (row.text, row.page_id) for row in extract_main_text(pages_df).collect()
    )
    assert actual == [("", 2), ("", 3), *[("Only article", 1)] * 5, ("plain", None)]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_df(spark, [], SCHEMA)).collect() == []


def test_style_tree_overrides_class_hints_only_in_main_branch(spark):
    rng, pages, expected = random.Random(4), [], []
    for _ in range(6):
        story, warning, teaser, comment = (prose(rng, 15) for _ in range(4))
        main_html = f'<p>{story}</p><div class="notice">{warning}</div><div class="share">Tell a friend</div>'
        aside_html = f'<div class="sidebar">{teaser}</div><div class="comments"><p>{comment}</p></div>'
        pages += [
            ("marked", f"<article>{main_html}</article>{aside_html}"),
            ("plain", f"<div>{main_html}</div>{aside_html}"),
        ]
        pages.append(
            (
                "gazette",
                f'<div class="cookie">We bake</div><div class="legal-notice"><p>{story}</p></div>',
            )
        )
        expected += [f"{story} {warning}", f"{story} {warning}", story]
    pages.append(("alone", f"<article>{main_html}</article>{aside_html}"))
    assert extract_texts(spark, pages) == [*expected, story]


def test_extraction_is_independent_of_nesting_depth(spark):
    rng = random.Random(5)
    stories = [(depth, prose(rng, 20)) for depth in (5, 60, 3_000) for _ in range(4)]
    pages = [
        (f"depth{depth}", "<div>" * depth + make_unmarked_page([story], "Buy"))
        for depth, story in stories
    ]
    assert extract_texts(spark, pages) == [story for _, story in stories]


def test_main_branch_length_tie_selects_first_block(spark):
    # Every text is duplicated across three hosts, so only the main branch is kept.
    layouts = [
        f"<div><div>first {n}</div></div><div><div>other {n}</div></div>"
        for n in range(3)
    ]
    pages = [
        (f"site{host}", f"{layout}{host}") for host in range(3) for layout in layouts
    ]
    assert extract_texts(spark, pages) == [f"first {n}" for n in range(3)] * 3


def reference_importances(pages: list[str]) -> dict[int, tuple[float, float]]:
    """Compute each node's host-level and section-level importance from distinct pages of one host."""
    parsed = list(map(PageStructure, pages))
    texts = defaultdict(Counter)
    styles = defaultdict(Counter)
    parents = {}
    for page in parsed:
        parents |= page.parents
        for node, text in {block[:2] for block in page.blocks}:
            texts[node][text] += 1
        for node, children in page.styles.items():
            styles[node][tuple(children)] += 1
    subtree_scores = defaultdict(list)
    for node, counts in texts.items():
        section_size = sum(node in page.parents for page in parsed)
        scores = [
            (1 - math.log(n, len(pages)), 1 - math.log(n, max(section_size, 2)))
            for n in counts.values()
        ]
        while node is not None:
            subtree_scores[node] += scores
            node = parents.get(node)

    def score_node(node: int, content_score: float) -> float:
        total = styles[node].total()
        weight = 0.9 ** len(styles[node])
        entropy = (
            -sum(n / total * math.log(n / total, total) for n in styles[node].values())
            if total > 1
            else 1
        )
        return (1 - weight) * entropy + weight * content_score

    return {
        node: tuple(score_node(node, mean(scope)) for scope in zip(*scores))
        for node, scores in subtree_scores.items()
    }


def test_node_importance_matches_reference_implementation(spark):
    rng = random.Random(6)

    def make_subtree(depth: int) -> str:
        tag = rng.choice(["div", "section"])
        text = f"<p>{rng.choice(['Home', 'About', prose(rng, 3)])}</p>"
        return f"<{tag}>{''.join(make_subtree(depth - 1) for _ in range(rng.randint(0, 2) * (depth > 0)))}{text}</{tag}>"

    pages = [f"{make_subtree(6)}<p>page {i}</p>" for i in range(25)]
    pages_df = create_local_df(
        spark,
        [(i, "https://one.example/", html) for i, html in enumerate(pages)],
        SCHEMA,
    )
    with scratch_tables(spark) as materialize:
        actual = compute_node_importance(
            materialize(build_page_trees(pages_df)), materialize
        ).collect()
    expected = {
        node: pytest.approx(scores, abs=1e-8)
        for node, scores in reference_importances(pages).items()
    }
    assert {row.node: (row.in_host, row.in_section) for row in actual} == expected
