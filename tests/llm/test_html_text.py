import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from semblance.llm import jobs
from semblance.llm.html_lines import Container, Line, strip_markup
from semblance.llm.html_text import select_main_content, extract_main_text
from tests.llm.samples import collect_by_id, prose, read_column_by_id, make_dirty_df

# Synthetic page content for the tests.
ONE, TWO, THREE = (prose(seed, 40) for seed in range(3))
MENU = "<div><ul>" + '<li><a href="/x">Entry</a></li>' * 9 + "</ul></div>"
FRAGMENTS = [
    *"<>/=\"'!-& ;#1",
    "<p>",
    "</p>",
    "<a ",
    "<div>",
    "</div>",
    "<article>",
    "<nav>",
    "word",
]
UNCLOSED = [
    "<",
    "<a ",
    '<a b="',
    "<!--",
    "<script>",
    "<div>",
    "</div>",
    "<b>x",
    "&#1",
    "1",
    "<a b='>",
]


def extract(html: str) -> str:
    return select_main_content(strip_markup(html), 3, 120)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            f"<div>Site</div>{MENU}<div><h1>Title</h1><p>{ONE}<p>End.</div><div>Small print</div>",
            f"Title {ONE} End.",
        ),
        (
            f"{MENU}<div>{ONE}</div><div>Short.</div>{MENU}<div>{TWO}</div><div>Imprint</div>",
            f"{ONE} Short. {TWO}",
        ),
        (
            f"<table><tr><td><a href=a>A</a> | <a href=b>B</a><td>{ONE}<br>{TWO}</table>",
            f"{ONE} {TWO}",
        ),
        (
            f'<div><p>{ONE}</p><div class="ad-slot">{TWO}</div><p>End.</p></div>',
            f"{ONE} End.",
        ),
        (
            f"<header>{TWO}</header><article><header>Title</header>Short.</article><p>{THREE}",
            "Title Short.",
        ),
        (
            f"<article><p>{ONE}</article><section id='comments'><article><p>{TWO}</article></section>",
            ONE,
        ),
        (
            f"<main><p>{ONE}</p><aside>{TWO}</aside><form><p>{THREE}</form></main><footer>{TWO}</footer>",
            ONE,
        ),
        (
            f'<body class="sidebar"><div class="has-sidebar">{ONE}</div><div hidden>{TWO}</div>',
            ONE,
        ),
        (f'<p class="cookie-notice">{TWO}<p>{ONE}', ONE),
        (
            "<article><p><a href=x>Only a link</a><ul><li><a href=y>More</a><li>Item</ul></article>",
            "Only a link Item",
        ),
        (
            '<p title="a>b">Un<b>broken</b>, <a href=x>linked</a>\n\t text<br>next</p>',
            "Unbroken, linked text next",
        ),
        ("<p>1 < 2 &amp;&amp; &lt;b&gt;</p>", "1 < 2 && <b>"),
        ("<p>&#233;&#xE9;&eacute;&nbsp; &amp;lt; &#0000000065;</p>", "ééé &lt; A"),
        (
            '<title>T</title><script>"</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no --><P>yes<!-- open',
            "yes",
        ),
        ("<p>text<script>never closed", "text"),
        (f"<nav>{ONE}</nav>{MENU}", ""),
        (
            f"<div class=a>{TWO}</div><div class=b><h1>T</h1>{ONE}</div><div class=c>{TWO}<p>{THREE}</div>",
            f"T {ONE}",
        ),
        (
            f"<div class=t><h1>T</h1></div><div class=p>A.</div><div class=p>{ONE}</div><div class=q>B.",
            f"T A. {ONE}",
        ),
        (
            f"<div><p>{ONE}</p>{MENU}<p>End.</p></div><div><div>{TWO[:150]}</div></div>",
            f"{ONE} End.",
        ),
        (
            f"<div><h1>T</h1>{ONE}</div><div><article>A teaser.</article></div>",
            f"T {ONE}",
        ),
        (f"<article>{ONE}<article>{TWO}</article></article>", ONE),
        (
            f"<form>{MENU}<div><h1>T</h1><p>{ONE}<p>{TWO}</div><footer>{THREE}</footer></form>",
            f"T {ONE} {TWO}",
        ),
        (
            f"<form><div class=sidebar-left><div class=sidebar>More</div><article><h1>T</h1><p>{ONE}",
            f"T {ONE}",
        ),
        (
            f"<div class=related><h1>Other</h1><p>{TWO}<p>{THREE}</div><article><p>{ONE}</article>",
            ONE,
        ),
        (f"<div class=masthead><h1>Site</h1><p>Its motto</div>{MENU}", ""),
        (
            f"<div class=masthead><h1>Site</h1></div><div id=comments><p>{ONE}<p>{TWO}</div>",
            "",
        ),
        ("no markup", "no markup"),
        (
            f'{MENU}<article class="post comments-open"><h2>T</h2><p>{ONE}</article>',
            f"T {ONE}",
        ),
        (
            f'<article><h1>T</h1><div class="story ad-free"><p>{ONE}<p>End.</div></article>',
            f"T {ONE} End.",
        ),
        (
            f'<div><h1>T</h1><p>Lead.<div class="entry-content social-enabled">{ONE}</div></div>',
            f"T Lead. {ONE}",
        ),
        (
            '<article><h1>A long title</h1><div class="story ad-free">A short story.',
            "A long title A short story.",
        ),
        (
            f'<article><p>{ONE}<section id="related-work"><h2>R</h2><p>End.</section></article>',
            f"{ONE} R End.",
        ),
        (
            f'<article><p>{ONE}<h2 id="social-impact">S</h2><h3 id=cookies>C</h3><p>{TWO}',
            f"{ONE} S C {TWO}",
        ),
        (
            f'<article>{ONE} <span class="hljs-comment">a</span><pre><i class=comment>b</i></pre>',
            f"{ONE} a b",
        ),
        (
            f'<article><p>{ONE}<ol class="commentlist"><li>{TWO}<li>{THREE}</ol></article>',
            ONE,
        ),
        (
            f'<article><p>{ONE}<div class="ad-leaderboard">Buy!</div><div class=adSlot2>{TWO}</div>End.',
            f"{ONE} End.",
        ),
        (
            f"<div>Only this.</div><div id=comments>{f'<p>{TWO}' * 20}</div>",
            "Only this.",
        ),
    ],
)
def test_extracts_main_text(html, text):
    assert extract(html) == text


def test_main_content_extends_from_density_peak_to_nearest_empty_windows():
    texts = ["menu", "", "", "", "title", "", "x" * 20, "end", "", "", "", "footer"]
    lines = [Line(text, Container(i)) for i, text in enumerate(texts)]
    assert select_main_content(lines, window=3, surge=20) == f"title {'x' * 20} end"
    assert (
        select_main_content(lines, window=4, surge=20)
        == f"menu title {'x' * 20} end footer"
    )


def test_short_lines_are_excluded_below_density_threshold():
    lines = strip_markup(
        f"<div class=tags>{'<p>a tag' * 200}</div><div class=text>{ONE}</div>"
    )
    assert select_main_content(lines, window=3, surge=120) == ONE
    assert select_main_content(lines, window=3, surge=15) == " ".join(["a tag"] * 200)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalises_whitespace_in_malformed_html(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("piece", UNCLOSED)
def test_repeated_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract("&#" + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    long_text = prose(0, 300_000)
    pages_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, f"{MENU}<p>{long_text}")], "page_id long, html string"
    )
    texts_df = make_dirty_df(pages_df, "page_id").select(extract_main_text("html"))
    assert sorted(row[0] for row in texts_df.collect()) == [""] * 6 + [long_text] * 3
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []


def test_job_extracts_article_text(spark, data_dir):
    result = collect_by_id(jobs.page_texts(spark, data_dir), "page_id")
    pages = read_column_by_id(data_dir, "pages", "page_id", "html")
    assert result.keys() == pages.keys()
    for page_id, html in pages.items():
        article = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
        text = " ".join(
            unescape(re.sub("<[^>]*>", " ", article.replace("<b>", ""))).split()
        )
        assert (result[page_id]["text"], result[page_id]["n_chars"]) == (
            text,
            len(text),
        )


def test_job_extracts_first_dense_text_block(spark, data_dir):
    result = collect_by_id(jobs.page_texts(spark, data_dir), "page_id")
    for page_id, html in read_column_by_id(
        data_dir, "pages", "page_id", "html"
    ).items():
        if text := result[page_id]["text"]:
            lines = [Line()] * 3 + strip_markup(html)
            densities = [
                sum(len(line.text) * line.weight for line in lines[i : i + 3])
                for i in range(len(lines) + 1)
            ]
            first_dense_index = next(
                i
                for i, density in enumerate(densities)
                if density >= min(120, max(densities) / 2)
            )
            start, end = max(
                i for i in range(first_dense_index) if not densities[i]
            ), densities.index(0, first_dense_index)
            assert text == " ".join(line.text for line in lines[start:end] if line.text)
            assert text != " ".join(line.text for line in lines if line.text)


def test_job_drops_duplicate_and_null_ids(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, None, "<p>text")], "page_id long, url string, html string"
    )
    make_dirty_df(pages_df, "page_id").write.parquet(str(tmp_path / "pages.parquet"))
    assert [tuple(row) for row in jobs.page_texts(spark, str(tmp_path)).collect()] == [
        (1, None, "text", 4)
    ]


def test_text_density_finds_articles_without_semantic_markup(data_dir):
    pages = [
        html
        for html in read_column_by_id(data_dir, "pages", "page_id", "html").values()
        if html
    ]
    generic_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", html)
        for html in pages
    ]
    assert sum(
        extract(original) == extract(generic)
        for original, generic in zip(pages, generic_pages)
    ) >= 0.9 * len(pages)
