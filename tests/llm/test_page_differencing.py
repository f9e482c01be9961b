"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
from random import Random

import pytest

from coverbook.llm import page_differencing, queries
from coverbook.llm.html_lines import page_lines
from coverbook.llm.page_differencing import find_lcs_indices, extract_main_text
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import make_df, random_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("cells", [4, 10**6])
def test_finds_longest_common_subsequence(cells, monkeypatch):
    monkeypatch.setattr(page_differencing, "MAX_ALIGNMENT_CELLS", cells)
    rng = Random(0)
    for length_limit in [14] * 500 + [300] * 3:
        left, right = (
            rng.choices(range(3), k=rng.randrange(length_limit)) for _ in range(2)
        )
        lengths = [0] * (len(right) + 1)
        for left_line in left:
            prev_lengths, lengths = lengths, [0]
            for i, right_line in enumerate(right):
                lengths.append(
                    max(
                        prev_lengths[i] + (left_line == right_line),
                        prev_lengths[i + 1],
                        lengths[-1],
                    )
                )
        indices, right_iter = find_lcs_indices(left, right), iter(right)
        assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
        assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<title>t</title><p>a &amp;lt;\n b<b>c<br>d&#233; 1 < 2",
            ["a &lt; bc", "dé 1 < 2"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title=">">yes',
            ["yes"],
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header>a<aside>x</aside>",
            ["h", "a"],
        ),
        (
            '<h1>h</h1><p>x<article>a</article><div id="comments"><article><p>c',
            ["h", "a"],
        ),
        ("<form>x<article><p>a</p></article></form>", ["a"]),
        ("<article><p>a<article><p>a comment", ["a"]),
        (
            '<div class="cookie-bar">x</div><div class="lead has-sidebar">a</div><form>f',
            ["a"],
        ),
        ('<div class="sidebar-layout"><article><p>a</p></article><p>x</div>', ["a"]),
        ('<ul><li><a href="/">home</a><li>see <a href="/">this</a></ul>', ["see this"]),
        ("<p hidden>x<p>a", ["a"]),
        ("<![odd[ x ]]></i></div>" + "<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_parses_html_into_text_lines(page, lines):
    assert [text for text, _ in page_lines(page)] == lines


def test_removes_unmarked_boilerplate_using_nearest_url(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = []
    # Each section has its own template and two pages, often split across range partitions.
    for page_id in range(42):
        section = page_id // 2
        body = f"<div>Menu {section}</div><p>{random_text(page_id)}</p><p>Buy {section}!<p>end {page_id}"
        rows.append(
            (
                page_id,
                f"http{'s' * (page_id % 2)}://Example.org/{section}/{page_id}#top",
                body,
            )
        )
    texts_df = extract_main_text(make_df(shuffling_spark, rows, PAGES_SCHEMA))
    assert collect_sorted(texts_df, "page_id", "text") == [
        (n, f"{random_text(n)} end {n}") for n in range(42)
    ]


def test_consecutive_near_duplicates_are_paired_with_nearest_distinct_page(
    shuffling_spark,
):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    article = random_text(0)
    lead = random_text(1, 20)
    menu = random_text(2)
    cases = [
        ("a.example/blog/1", f"<p>Blog menu<p>{random_text(3)}", random_text(3)),
        ("a.example/blog/2", f"<p>Blog menu<p>{random_text(4)}", random_text(4)),
        ("a.example/news/2", f"<p>News menu<p>{random_text(5)}", random_text(5)),
        ("b.example/1", f"<p>Menu<p>{random_text(6)}", random_text(6)),
        # A short page that is mostly boilerplate is not a near-duplicate of adjacent articles.
        ("e.example/1", f"<p>{menu}<p>Closed today", "Closed today"),
        ("e.example/2", f"<p>{menu}<p>{random_text(7)}", random_text(7)),
        ("e.example/3", f"<p>{menu}<p>{random_text(8)}", random_text(8)),
    ]
    # The long runs span several range partitions; the short runs are the only pages on their hosts.
    duplicate_runs = [
        (40, "a.example/news/1", f"<p>News menu<p>{article}", article),
        (40, "b.example/2", f"<p>Menu<p>{article}", article),
        (3, "c.example/1", f"<nav>Menu</nav><p>{article}", article),
        (
            3,
            "d.example/1",
            f"<article><p>{lead}</p><div>{article}</div>",
            f"{lead} {article}",
        ),
    ]
    for size, url, body, text in duplicate_runs:
        cases += [
            (f"{url}?{n}", f"{body}<p>{n} views", f"{text} {n} views")
            for n in range(size)
        ]
    rows = [(n, url, body) for n, (url, body, _) in enumerate(cases)]
    text_by_url = dict(
        collect_sorted(
            extract_main_text(make_df(shuffling_spark, rows, PAGES_SCHEMA)),
            "url",
            "text",
        )
    )
    assert [url for url, _, text in cases if text_by_url[url] != text] == []


def test_handles_duplicates_shared_paragraphs_and_edge_case_rows(spark):
    def wrap_in_article(text):
        return f"<article><p>Both say this.</p><p>{text}</p><div>Print this page</div></article>"

    article = random_text(0)
    long_article = random_text(1, 60_000)
    cases = [
        (1, "a.example/1", wrap_in_article(article), f"Both say this. {article}"),
        (
            2,
            "a.example/2",
            wrap_in_article(long_article),
            f"Both say this. {long_article}",
        ),
        (3, "b.example/x", f"<p>Menu<p>{article}", article),
        (3, "b.example/x", f"<p>Menu<p>{article}", article),
        (4, "b.example/x?again", f"<p>Menu<p>{article}", article),
        (5, "b.example/y", f"<p>Menu<p>{random_text(2)}", random_text(2)),
        (None, "alone.example", "<p>Menu<p>kept", "Menu kept"),
        (6, None, "<nav>Menu</nav>kept", "kept"),
        (7, "a.example/3", None, ""),
        (8, "", "", ""),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert collect_sorted(extract_main_text(pages_df)) == sort_rows(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_full_article_text_from_sample_crawl(spark, medium_data):
    pages_df = queries.read_table(spark, medium_data, "pages")
    rows = queries.page_texts(spark, medium_data).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)
