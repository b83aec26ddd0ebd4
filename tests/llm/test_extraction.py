"""Tests for wrapper induction and article extraction. All pages and sites are synthetic."""

from __future__ import annotations

import html
import json
import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    disable_broadcast_and_coalescing,
    kept_its_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows
from tripsieve.llm import queries
from tripsieve.llm.articles import find_article_blocks
from tripsieve.llm.extraction import (
    _MAX_INLINE_WRAPPER_BYTES,
    extract_articles,
    infer_wrappers,
)
from tripsieve.llm.markup import parse_html
from tripsieve.llm.wrappers import Node
from tripsieve.sources.inputs import create_typed_df

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="adSlot">{advert}</div>
        <footer>{notice}</footer></article><section id="comments"><article>{comments}</article>
        </section></main><aside>{advert}</aside><form><p>{notice}<button>Go</button></form>""",
    "named boxes": """<div class="page has-sidebar"><div id="top">{menu}</div><div class="story">
        <h1>{title}</h1><div class="tools">{notice}</div><div class="text">{body}</div>
        <div class="more">{menu}</div></div><div class="sidebar">{advert}</div>
        <div class="comment-list">{comments}</div></div>""",
    "bare boxes": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><p>{notice}</p></div>""",
    "meaningless names": """<div class="x"><div class="y">{menu}</div><div class="z">
        <div class="z-header"><h1>{title}</h1>{advert}</div><div class="u">{body}</div>
        <div class="v"><h3>Your views</h3>{comments}</div></div><p class="w">{notice}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>{notice}</table></form>""",
    "no headline": """<div class="a">{notice}</div><div class="b"><h2>{title}</h2>{body}</div>
        <div class="c">{advert}</div>""",
    "topics as classes": """<header>{menu}</header><article class="post category-social tag-ads">
        <h1 id="search">{title}</h1><div class="text with-ads no-sidebar">{body}</div></article>
        <div id="disqus_thread">{comments}</div><aside>{advert}</aside>""",
    "framed by a form": """<form><div class="menu">{menu}</div><div><h2>{title}</h2>{body}</div>
        <div class="footer">{notice}</div></form>""",
    "framed by widgets": """<form><div class="widget"><article><h3>{title}</h3>{body}</article>
        <div class="comments">{comments}</div></div><div class="widget">{advert}</div></form>""",
    "framed with the sidebar": """<div class="sidebar-layout"><main><p>{title}</p>{body}</main>
        <aside>{advert}</aside></div><footer>{notice}</footer>""",
    "names run together": """<div id="topnav">{menu}</div><div><h1>{title}</h1>{body}
        <div class="adbox">{advert}</div><div id="commentlist">{comments}</div></div>""",
    "custom elements": """<site-header>{notice}</site-header><h1>{title}</h1>{body}
        <amp-ad>{advert}</amp-ad><site-footer><p>{advert}</p></site-footer>""",
    "adverts within": """<article><h1>{title}</h1><a class="promo" href="/x"><p>{advert}</p></a>
        {body}<div aria-label="Advertisement">{advert}</div><p aria-hidden="true">{advert}""",
}
HTML_FRAGMENTS = "<div> </div> <p> </p> <h1> <nav> <a> <td> x y < &".split()


def make_site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Return (HTML, article text) pairs. Some articles are shorter than the page's boilerplate."""
    pages = []
    for n in range(n_pages):
        blocks = [prose(n, 5)] + [
            prose(100 * n + k, 4 if n == 5 else 40) for k in range(1 + n % 5)
        ]
        markup = LAYOUTS[layout].format(
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            menu="".join(
                f"<a href='/{k}'>{prose(n + k, 2)}</a> " for k in range(3 + n % 3)
            ),
            advert=prose(-n, 12),
            notice=prose(9999, 60 if layout == "no headline" else 20),
            comments="".join(
                f"<div><h4>{k}</h4><p>{prose(n - k, 30)}</div>" for k in range(n % 7)
            ),
        )
        pages.append((markup, "\n".join(blocks)))
    return pages


def make_multi_layout_site(letters: str) -> list[tuple[str, str]]:
    """Return three variants per layout. Its headline and notice are only identifiable across them."""
    pages = []
    for n, (*class_parts, tag) in enumerate(
        product(letters, letters, ["p", "pre", "blockquote"])
    ):
        title = f"{n} {prose(n, 5)}"
        body = prose(1000 + n, 30)
        markup = f"""<div class="{"-".join(class_parts)}"><header><h1>{title}</h1></header>
            <{tag}>{body}</{tag}><div>{prose(9999, 10)}</div></div>"""
        pages.append((markup, f"{title}\n{body}"))
    return pages


def build_wrapper(*markups: str) -> Node:
    return reduce(Node.absorb, (parse_html(markup)[0] for markup in markups))


def extract_article_text(markup: str, wrapper: Node | None = None) -> str:
    page, blocks = parse_html(markup)
    (wrapper or build_wrapper(markup)).describe(page)
    return "\n".join(blocks[index] for index in find_article_blocks(page))


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_typed_df(spark, rows, "page_id long, url string, html string")
    )


def test_wrapper_generalises_mismatches_to_slots_optionals_and_repetitions():
    wrapper = build_wrapper(
        "<nav>Home</nav><div>one</div><footer>x</footer>",
        "<nav>Home</nav><aside>y</aside><div>two</div><div>three</div>",
    )
    assert wrapper.expression().replace("(#text)+", "T") == (
        "<body><-nav>T</>(<-aside>T</>)?(<div>T</>)+(<-footer>T</>)?</>"
    )
    menu, _, article, _ = (child.children[0].children[0] for child in wrapper.children)
    assert menu.fixed is not None and menu.pages == 2 and article.fixed is None


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    pages = make_site(layout, 15)
    wrapper = build_wrapper(*(markup for markup, _ in pages))
    assert [extract_article_text(markup, wrapper) for markup, _ in pages] == [
        text for _, text in pages
    ]


def test_site_wrapper_succeeds_where_single_page_wrapper_fails():
    pages = make_site("no headline", 15)
    markup, text = pages[5]
    assert extract_article_text(markup) != text
    assert (
        extract_article_text(markup, build_wrapper(*(page for page, _ in pages)))
        == text
    )


@pytest.mark.parametrize("layout", ["semantic", "bare boxes"])
def test_duplicate_pages_are_not_treated_as_boilerplate(layout):
    markup, text = make_site(layout, 5)[4]
    assert extract_article_text(markup, build_wrapper(*[markup] * 5)) == text


@pytest.mark.parametrize("n_siblings", [40, 42, 300])
def test_containers_are_classified_separately_for_any_sibling_count(n_siblings):
    boilerplate = f"<div><a href=/>{prose(1, 6)}</a></div><div>{prose(9999, 10)}</div>"
    pages = []
    for n in range(3):
        blocks = [prose(1000 * n + k, 20) for k in range(n_siblings - 2)]
        body = "".join(map("<p>{}</p><div>{}</div>".format, blocks[::2], blocks[1::2]))
        pages.append((f"<article>{body}{boilerplate}</article>", "\n".join(blocks)))
    wrapper = build_wrapper(*(markup for markup, _ in pages))
    assert [extract_article_text(markup, wrapper) for markup, _ in pages] == [
        text for _, text in pages
    ]


def test_aligns_long_sibling_lists_in_order():
    siblings = "<p>x</p><div>y</div>" * 500
    wrapper = build_wrapper(
        f"<nav>z</nav>{siblings}{siblings}", f"{siblings}<aside>z</aside>{siblings}"
    )
    optional_labels = {
        n: child.label for n, child in enumerate(wrapper.children) if child.optional
    }
    assert len(wrapper.children) == 2002 and optional_labels == {
        0: "-nav",
        1001: "-aside",
    }


@pytest.mark.parametrize(
    "inner, text",
    [
        (
            "<p>a<b>b</b>\n <i>c</i> &amp;lt; &#233;&#x41;&nbsp;d<br>e",
            "ab c &lt; éA d\ne",
        ),
        (
            "<p title='>'>1 < 2<script>'</p>'</script><!-- <p>x --> ok<P>next",
            "1 < 2 ok\nnext",
        ),
        ("<p>a<span class=ad>b<span>c</span>d</span>e<p hidden>f<p>g<svg/>h", "ae\ngh"),
        (
            "<ul><li><a href=x>one</a><li>two</ul><table><tr><td>3<td>4</table>",
            "one\ntwo\n3\n4",
        ),
        (
            "<section><p>long enough</p></section><section><p>b</p></section>",
            "long enough\nb",
        ),
        ("<div>" * 3000 + "deep<nav>menu</nav>", "deep"),
        ("<p>same</p>" * 4 + "&#" + "9" * 5000 + ";<a href='cut", "same\n" * 4 + "�"),
        (
            "<pre>x <span class=comment># why</span></pre><p><a class=related>y</a>",
            "x # why\ny",
        ),
        ("<p>a<iframe src=x /><svg><title/></svg><p>b<iframe>c</iframe>", "a\nb"),
        (
            "<div>see <b>the</b> <a class=related>next part</a> too</div>",
            "see the next part too",
        ),
        (
            "<h1>The title</h1><p>body<article class=comment><h1>no</h1>no",
            "The title\nbody",
        ),
    ],
    ids=range(11),
)
def test_converts_article_markup_to_text(inner, text):
    assert (
        extract_article_text(f"<title>no</title><nav>no</nav><article>{inner}") == text
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<form><h2>Sign in</h2><p>Enter your name</p></form>",
        "<div class=widget><h3>About us</h3><p>We write things</p></div>",
        "<div class=comments><h3>Your views</h3><div class=comment>First</div></div>",
    ],
)
def test_boilerplate_only_page_has_no_article(furniture):
    assert (
        extract_article_text(f"<nav>Home</nav>{furniture}<footer>Imprint</footer>")
        == ""
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_aligns_and_matches_malformed_html(fragment_lists):
    markups = ["".join(fragments) for fragments in fragment_lists]
    for training_pages in (markups, markups[:1]):
        wrapper = Node.from_lists(build_wrapper(*training_pages).to_lists())
        for markup in markups:
            assert set(extract_article_text(markup, wrapper).splitlines()) <= set(
                parse_html(markup)[1]
            )


def test_sample_data_extraction_matches_article_elements(spark, given_data):
    expected = []
    for page_id, url, markup in read_rows(given_data, "pages"):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, given_data), expected)


def test_large_wrapper_retains_all_layouts_for_host(spark):
    names = "abcdefghijkl", "mnopqrstuvwx"
    sites = {f"{name}.example": make_multi_layout_site(name) for name in names}
    sites["small.example"] = make_site("no headline", 15)
    pages = [
        (f"//{host}", *page)
        for host, site_pages in sites.items()
        for page in site_pages
    ]
    pages += [
        ("//abcdefghijkl.example", None, ""),
        (None, "<p>no host", "no host"),
        pages[0],
    ]
    pages_df = make_pages_df(spark, [(n, *page[:2]) for n, page in enumerate(pages)])
    with disable_broadcast_and_coalescing(spark):
        articles_df = extract_articles(pages_df)
        actual = articles_df.collect()
        filtered_rows = articles_df.filter("page_id = 7").select("text").collect()
        wrappers_by_host = dict(collect_rows(infer_wrappers(pages_df)))
    assert_same_rows([(row.url, row.html, row.text) for row in actual], pages)
    assert articles_df.columns == [*pages_df.columns, "text"] and all(
        map(kept_its_columns, actual)
    )
    assert filtered_rows == [(pages[7][2],)]
    expected_wrapper = build_wrapper(
        *(markup for markup, _ in sites["mnopqrstuvwx.example"])
    )
    inferred_wrapper = Node.from_lists(
        json.loads(wrappers_by_host["mnopqrstuvwx.example"])
    )
    assert (
        len(list(inferred_wrapper.walk())) == len(list(expected_wrapper.walk())) > 1000
    )
    assert (
        len(wrappers_by_host["small.example"])
        < _MAX_INLINE_WRAPPER_BYTES
        < len(wrappers_by_host["mnopqrstuvwx.example"])
    )


def test_handles_edge_case_rows_and_is_independent_of_partitioning(spark):
    sites = {
        f"https://{n}.example/": make_site(layout, 15)
        for n, layout in enumerate(LAYOUTS)
    }
    pages = [(url, *page) for url, site_pages in sites.items() for page in site_pages]
    pages += [
        ("//0.example", None, ""),
        (None, "", ""),
        (None, "<p>no host", "no host"),
    ] * 2
    pages += [
        (
            "http://long.example",
            "<p>x</p><div>y</div>" * 20_000,
            "\n".join("xy" * 20_000),
        )
    ]
    pages_df = make_pages_df(
        spark, [(n or None, *page[:2]) for n, page in enumerate(pages)]
    )
    with disable_broadcast_and_coalescing(spark):
        actual = extract_articles(pages_df).collect()
        wrappers = collect_rows(infer_wrappers(pages_df.repartition(5)))
    assert_same_rows([(row.url, row.html, row.text) for row in actual], pages)
    assert all(map(kept_its_columns, actual))
    assert_same_rows(infer_wrappers(pages_df.coalesce(1)), wrappers)
    assert extract_articles(make_pages_df(spark, [])).count() == 0
