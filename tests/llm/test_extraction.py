"""Tests for HTML text extraction. All pages and hosts are synthetic."""

import re
from collections import Counter
from functools import reduce
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest

from gaugeworks.llm.extraction import extract_text, learn_wrappers, extract_main_text
from gaugeworks.llm.jobs import html_extraction
from gaugeworks.llm.markup import tokenize
from gaugeworks.llm.wrappers import (
    from_json,
    generalise,
    build_page_expression,
    pattern,
    to_json,
    walk,
)
from tests.building import row_multiset, make_df
from tests.llm.texts import make_prose, collect_records

PAGES_SCHEMA = "url string, html string, text string, _host string, wrapper string"

LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{links}</nav><div class="cookie-notice">Accept
        </div><main><article><header><h1>{title}</h1></header>{body}<div class=ad-slot>{aside}</div>
        <form><p>{aside}</form></article><section id=comments>{comments}</section></main>
        <aside>{aside}</aside><footer>{aside}</footer>""",
    "unmarked": """<div class=k1>{links}</div><div class=k2><div class=k3><h1>{title}</h1>{body}
        <div class=k4>Tell your friends about us.</div></div><div class=k5>{aside}</div>
        <div class=k6>{comments}</div></div><div class=k7>All rights are reserved.</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{aside}</table>""",
    "inside a form": """<form><div class="page has-sidebar"><div class=menu>{links}</div>
        <div><h1>{title}</h1><div class=entry>{body}</div></div><div class=sidebar>{aside}""",
    "linked headline": """<div class=a><h1><a href=/>Site</a></h1>{links}</div><div class=b><h1>
        <a href=/self>{title}</a></h1><div class=c>{body}</div></div><div class=d>{aside}</div>""",
    "headline in a header": """<header><h1>Site</h1>{links}</header><div class=post><header>
        <h1>{title}</h1>{links}</header><div>{body}</div><footer>{aside}</footer></div>""",
    "roles": """<div role=navigation>{links}</div><div role=main><div class=header><h1>{title}</h1>
        </div>{body}</div><div role=complementary>{aside}</div>""",
    "unclosed header": """<header><nav>{links}</nav><article><h1>{title}</h1>{body}</article>
        <footer>{aside}</footer>""",
}


def induce_wrapper(*pages: str):
    return reduce(generalise, (build_page_expression(tokenize(page)) for page in pages))


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    title, *blocks = (
        make_prose(seed * 10 + n, 6 if n == 0 else 40) for n in range(2 + seed % 4)
    )
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks),
        links="".join(
            f"<li><a href='/{n}'>{make_prose(seed + n, 2)}</a>"
            for n in range(3 + seed % 3)
        ),
        aside=make_prose(seed + 500, 12),
        comments="".join(
            f"<div class=k9><p>{make_prose(seed + n, 45)}</div>"
            for n in range(seed % 6)
        ),
    )
    return html, " ".join(" ".join([title, *blocks]).split())


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        ("<h1>a</h1>", "<h1>b</h1><pre>c</pre>", "<h1>#</h1>(<pre>#</pre>)?"),
        (
            "<h1>a</h1><h2>b</h2>",
            "<h1>a</h1>" + "<h2>b</h2>" * 3,
            "<h1>#</h1>(<h2>#</h2>)+",
        ),
        ("<dt>a<dd>b", "<dt>a<dd>b" * 3, "(<dt>#</dt><dd>#</dd>)+"),
        (
            "<li><h3>a</h3><li><h3>b</h3>c",
            "<li><h3>d</h3>",
            "(<li><h3>#</h3>(#)?</li>)+",
        ),
    ],
)
def test_tag_mismatches_become_optional_and_repeated_groups(one, other, expected):
    assert pattern(induce_wrapper(one, other)) == expected
    assert pattern(induce_wrapper(other, one, one, other)) == expected


def test_text_mismatches_turn_constants_into_slots():
    wrapper = induce_wrapper("<h1>Shop</h1><h2>Tea</h2>", "<h1>Shop</h1><h2>Jam</h2>")
    assert [h.children[0].slot.constant is None for h in wrapper.children] == [
        False,
        True,
    ]
    assert from_json(to_json(wrapper)) == wrapper


@pytest.mark.parametrize("seed", range(15))
def test_aligning_malformed_html_preserves_all_blocks(seed):
    rng = Random(seed)
    fragments = (
        "<div> </div> <p> <h2> </h2> <ul> <li> </ul> <dt> <dd> <td> x x x x y".split()
    )
    *train_pages, new_page = (
        "".join(rng.choices(fragments, k=rng.choice([8, 60, 600]))) for _ in range(5)
    )
    page_expr = build_page_expression(tokenize(new_page), numbered=True)

    def get_block_ids(term) -> list[int]:
        return sorted(
            block_id
            for node in walk(term)
            if node.slot
            for block_id in node.slot.blocks
        )

    assert (
        get_block_ids(generalise(induce_wrapper(*train_pages), page_expr))
        == get_block_ids(page_expr)
        == [*range(len(get_block_ids(page_expr)))]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_unseen_pages(layout):
    wrapper = induce_wrapper(*(make_page(layout, seed)[0] for seed in range(6)))
    for seed in range(6, 12):
        html, article = make_page(layout, seed)
        assert extract_main_text(html, wrapper) == article


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c<br>d \n e</p><P title='a>b'>f", "abc d e f"),
        ("<p> &lt;i&gt; &amp;amp; &#233;&eacute;", "<i> &amp; éé"),
        ("<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no -->yes", "yes"),
        ("<article><p>1 < 2<p>cut off <a href='", "1 < 2 cut off"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("no markup", "no markup"),
        (
            "<section><h1>a</h1><p>long part</section><section><p>b</section>",
            "a long part b",
        ),
        ("<p class=topnav>x<p class=commentary>kept<p id=commentlist2>y", "kept"),
    ],
    ids=range(10),
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<article class='post comments-open'><h2>Title</h2><p>{}</article><article>x</article>",
        "<div class='content sidebar-right'><article><h2>Title</h2><p>{}</article></div>",
        "<div class=post><div class=entry-header><h1>Title</h1></div><div><p>{}</div></div>",
        "<header>Site</header><main><header><h1>Title</h1></header><p>{}</main>",
        "<article><h2 id=related-work>Title</h2><p>{}<h3 id=comments>No comments</h3></article>",
        "<article><h2>Title</h2><p>{0}</article><div id=comments><article>{0} {0} {0}</article>",
        "<div><h1>Title</h1><p>{0}</div><div id=comments><article>{0} {0} {0}</article></div>",
    ],
    ids=range(7),
)
def test_boilerplate_like_names_do_not_drop_article_text(html):
    body = "The whole of the story, from its start to its end."
    assert extract_main_text(html.format(body)) == f"Title {body}"


@pytest.mark.parametrize(
    "html",
    [
        "<p>o<span hidden>no</span>ne two<span style='display: none'>no<span>no</span>no</span>",
        "<p>one <ins class=adsbygoogle>buy</ins> <a class=sponsored href=/>buy<br></a> two",
        "<p>one</p><a class=ad href=/><div><p>buy</p></div></a><p>two",
        "<p>one<span hidden>never closed<p>two<span hidden>nor this",
        "<div>one<span class=ad>never closed</div><p><span hidden/>two",
        "<p>one</p><cookie-banner><p>accept</p></cookie-banner><amp-ad>buy</amp-ad><p>two",
        "<p>one <video src=x>Your browser cannot play this.</video> two",
        "<p>one</p><div role=search>find</div><p>two</p><div id=disqus_thread>first!</div>",
        "<pre>one <span class=hljs-comment>t<local-time>w</local-time>o</span></pre>",
    ],
    ids=range(9),
)
def test_removes_ads_and_hidden_text_but_keeps_surrounding_text(html):
    assert extract_main_text(f"<article>{html}") == "one two"


@pytest.mark.parametrize("depth", [3, 70, 5000])
def test_deeply_nested_end_tags_do_not_close_outer_elements(depth):
    nested = "<div>" * depth + "deep" + "</div>" * depth
    assert (
        extract_main_text(f"<div><article><p>one</p>{nested}<p>two</p></article></div>")
        == "one deep two"
    )


@pytest.mark.parametrize("depth", [3, 63, 70, 5000])
@pytest.mark.parametrize("around", ["<div>", "<div class=sidebar-right>"])
def test_detects_article_and_boilerplate_at_any_depth(around, depth):
    html = """<nav>menu</nav><p>teaser<article><header><h1>Title</h1></header><p>The whole
        <div class=ad>buy</div><p>story of the day.<footer>end</footer></article><p>more"""
    assert (
        extract_main_text(around * depth + html) == "Title The whole story of the day."
    )


def test_handles_deeply_nested_boilerplate():
    html = "<article><h1>Title</h1>" + "<nav><div class=ad><h2><aside>x" * 2000
    assert extract_main_text(html, from_json(to_json(induce_wrapper(html)))) == "Title"


def test_removes_constant_text_from_article_but_keeps_headings():
    html = "<article class='post tag-social'><h2>Summary</h2><p>{}</p><div>Like us!</div></article>"
    new_page, *train_pages = (
        html.format(f"The findings of study {n} in full.") for n in range(4)
    )
    assert (
        extract_main_text(new_page, induce_wrapper(*train_pages))
        == "Summary The findings of study 0 in full."
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [(f"https://U.invalid:80/{n}", *make_page("unmarked", n)) for n in range(8)]
    rows += [("http://copies.invalid/", *make_page("marked", 1))] * 4
    rows += [
        (None, *make_page("marked", 2)),
        ("no url", "", ""),
        ("https://u.invalid/", None, ""),
    ]
    blocks = [f"block {n}" for n in range(6000)]
    tags = Random(0).choices(["p", "h2", "pre"], k=len(blocks))
    body = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks))
    rows += [("//long.invalid", f"<article>{body}", " ".join(blocks))]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(url, html, "old", "mine", "mine") for url, html, _ in rows],
    )
    assert row_multiset(extract_text(pages_df)) == Counter(
        (*row, "mine", "mine") for row in rows
    )


def test_wrappers_are_independent_of_partitioning(spark):
    rows = [
        (f"https://h{n % 2}.invalid/{n}", make_page("unmarked", n)[0])
        for n in range(24)
    ]
    pages_df = make_df(spark, "url string, html string", rows)
    wrappers = row_multiset(learn_wrappers(pages_df))
    assert len(wrappers) == 2 and wrappers == row_multiset(
        learn_wrappers(pages_df.repartition(5))
    )


def make_post(class_name: str, seed: int) -> tuple[str, str]:
    """Build a page that needs its own layout to find the headline and host-wide data to drop the last line."""
    html, article = make_page("headline in a header", seed)
    return (
        html.replace("class=post", f"class={class_name}")
        + "<p>All rights are reserved.",
        article,
    )


def make_class_name(number: int) -> str:
    """Return a unique class name that is not treated as containing a serial number."""
    return "k" + "x".join(str(number))


def extract_single_host_texts(spark, htmls, wrappers_df=None) -> dict[str, str]:
    extracted_df = extract_text(make_single_host_df(spark, htmls), wrappers_df)
    return {row["html"]: row["text"] for row in collect_records(extracted_df)}


def make_single_host_df(spark, htmls):
    return make_df(
        spark, "url string, html string", [("//h.invalid", html) for html in htmls]
    )


@pytest.mark.parametrize("layouts", [2, 60, 300])
def test_extraction_is_independent_of_host_layout_count(spark, layouts):
    posts = dict(make_post(make_class_name(n // 3), n) for n in range(3 * layouts)) | {
        "": ""
    }
    assert extract_single_host_texts(spark, posts) == posts


def test_keeps_headlines_when_layouts_exceed_wrapper_size_limit(spark):
    posts = dict(make_post("post", n) for n in range(4))
    for n in range(12):
        html, article = make_post(make_class_name(n // 2), 10 + n)
        menu = (
            f"<div class={make_class_name(n + i)}>" * 30 + "x" + "</div>" * 30
            for i in range(40)
        )
        posts[f"<nav>{''.join(menu)}</nav>{html}"] = article
    assert extract_single_host_texts(spark, posts) == posts


def test_wrapper_learns_from_all_pages_and_generalises_despite_unique_ids(spark):
    def make_post_with_id(n: int) -> tuple[str, str]:
        html, article = make_post("post", n)
        return f"{html}<aside><div id={make_class_name(n)}>More</div></aside>", article

    train_posts = dict(map(make_post_with_id, range(600)))
    new_posts = dict(map(make_post_with_id, range(600, 604)))
    wrappers_df = learn_wrappers(make_single_host_df(spark, train_posts))
    for row in collect_records(wrappers_df):
        assert max(
            t.slot.pages for t in walk(from_json(row["wrapper"])) if t.slot
        ) == len(train_posts)
    assert row_multiset(wrappers_df) == row_multiset(
        learn_wrappers(make_single_host_df(spark, train_posts).repartition(5))
    )
    assert extract_single_host_texts(spark, new_posts, wrappers_df) == new_posts


def test_empty_input(spark):
    assert collect_records(extract_text(make_df(spark, PAGES_SCHEMA, []))) == []


def test_job_extracts_article_from_every_sample_page(spark, sample):
    result = {
        row["page_id"]: row
        for row in collect_records(html_extraction(spark, str(sample)))
    }
    for row in pq.read_table(sample / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row.pop("html"), re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert result.pop(row["page_id"]) == row | {"text": text, "n_chars": len(text)}
    assert not result
