"""Tests for HTML main text extraction. All sites and pages are synthetic."""

from random import Random

import pytest

from posmart.llm.html_extraction import infer_templates, extract_main_text
from posmart.llm.markup import Page
from posmart.llm.templates import ClassMembership, get_main_text, find_valid_classes
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import build_pages_df, prose

BOILERPLATE_TEXT = prose(Random(0), 150)


def generate_non_semantic_page(rng: Random) -> tuple[str, str]:
    """Return the HTML and article text of a page with no semantic markup to identify its boilerplate."""
    headline, *paragraphs = (prose(rng, 12) for _ in range(rng.randint(3, 6)))
    comments = "".join(
        f"<div><i>A reader writes:</i> {prose(rng, 5)}</div>"
        for _ in range(rng.randint(2, 3))
    )
    body = f"<h1>{headline}</h1><p>Printed from our site.</p>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
    html = f"<div><a href=/>Home</a> Welcome!</div><div>{body}</div><div>{comments}</div><div><p>{BOILERPLATE_TEXT}</p></div>"
    return html, " ".join([headline, *paragraphs])


def test_removing_unmarked_boilerplate_requires_host_template(spark):
    rng = Random(1)
    htmls, articles = zip(*(generate_non_semantic_page(rng) for _ in range(21)))
    pages = build_pages_df(
        spark,
        [(n, f"https://News.example/{n}", html) for n, html in enumerate(htmls[:20])],
    )
    templates = infer_templates(pages)
    assert count_rows(
        extract_main_text(pages, templates), "page_id", "text"
    ) == expected_counts(*enumerate(articles[:20]))

    unseen_pages = build_pages_df(
        spark,
        [
            (1, "http://news.example/new", htmls[20]),
            (2, "http://other.example/", htmls[20]),
        ],
    )
    texts = dict(
        extract_main_text(unseen_pages, templates).select("page_id", "text").collect()
    )
    assert texts[1] == articles[20] != texts[2]


def test_duplicate_articles_and_frequent_quotes_are_not_treated_as_boilerplate(spark):
    rng = Random(2)
    quote = "A line that many articles quote."
    duplicate_article = [prose(rng, 5), prose(rng, 40)]
    articles = [
        ("a", [prose(rng, 5), prose(rng, 40), *[quote] * (n % 2)]) for n in range(12)
    ]
    articles += [("a", duplicate_article)] * 6 + [
        ("only-copies", duplicate_article)
    ] * 6
    layout = (
        "<nav>Menu</nav><article><h1>{}</h1><p>{}</article><footer>Page {}</footer>"
    )
    rows = [
        (
            n,
            f"http://{host}.example/",
            layout.format(blocks[0], "<p>".join(blocks[1:]), n),
        )
        for n, (host, blocks) in enumerate(articles)
    ]
    expected = [" ".join(blocks) for _, blocks in articles]
    assert count_rows(
        extract_main_text(build_pages_df(spark, rows)), "page_id", "text"
    ) == expected_counts(*enumerate(expected))


def test_excludes_trailing_content_and_returns_empty_text_without_article(spark):
    rng = Random(4)
    layout = "<div class=c1>Our site</div><div class=c2>{}</div><div class=c3><p>Made by nobody.</div>"
    article_layout = "<h1>{}</h1><p>{}<div class=c4><p>{}</div><div class=c5><div class=c6><p>{}</div></div>"
    parts = [[prose(rng, num_words) for num_words in (5, 10, 80, 20)] for _ in range(8)]
    htmls = [
        layout.format(""),
        *(layout.format(article_layout.format(*texts)) for texts in parts),
    ]
    result_df = extract_main_text(
        build_pages_df(
            spark, [(n, "http://a.example/", html) for n, html in enumerate(htmls)]
        )
    )
    assert count_rows(result_df, "page_id", "text") == expected_counts(
        *enumerate(["", *(" ".join(texts[:3]) for texts in parts)])
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>Fish &amp; chips&#33; &#x1F642; &lt;b&gt; &amp;amp;</p>",
            "Fish & chips! 🙂 <b> &amp;",
        ),
        (
            "<p> un<b>broken</b>\n\t word<br>next</p><ul><li>one<li>two</ul>",
            "unbroken word next one two",
        ),
        (
            '<script>var a = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<title>No</title><header>No</header><main><p>yes</main><aside>No</aside><form>No</form>",
            "yes",
        ),
        (
            '<article><h1>Head</h1><p>yes<div class="ad">No</div><p>too<div id=comments><p>No</div>',
            "Head yes too",
        ),
        (
            "<article><header><h1>Head</h1></header><p>see <a href=x>this</a>.</article><p>No",
            "Head see this.",
        ),
        (
            "<article><p>1 < 2<table><tr><td>a<td>b</table><p hidden>No<pre>c\n d</pre>",
            "1 < 2 a b c d",
        ),
        ("<p>cut off <a href='never closed", "cut off"),
        ("plain text", "plain text"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(f"<p>&#{'9' * 5000};", "�", id="overlong reference"),
    ],
)
def test_falls_back_to_page_structure_without_template(html, text):
    assert get_main_text(Page(html), {}) == text


SPLIT_LAYOUTS = [
    "<main><section><h1>{}</h1><p>{}</p></section><section><p>{}</p></section></main><p>No",
    "<main><div><p>{}</div><div><p>{}</div><aside>No</aside><div><div><p>{}</div></div></main>",
    "<section><h1>{}</h1><div><p>{}</div></section><section><div><p>{}</div></section><div>No</div>",
    "<div><div class=lead><h1>{}</h1><p>{}</div><div class=ad><p>No</div><div class=rest><p>{}</div></div>",
    "<div><h1>{}</h1><div><div><p>{}</div></div><p>{}</div><div>No</div>",
    "<h1>{}</h1><div><p>{}</div><div><div><p>{}</div></div>",
]


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_sibling_elements(layout):
    texts = ["Head", prose(Random(5), 60), "And more."]
    assert get_main_text(Page(layout.format(*texts)), {}) == " ".join(texts)


def test_removes_boilerplate_between_article_sections(spark):
    rng, rows, expected = Random(6), [], []
    for host, layout in list(enumerate(SPLIT_LAYOUTS)) * 6:
        headline, body, continuation = (
            prose(rng, num_words) for num_words in (5, 60, 10)
        )
        html = layout.format(headline, body, f"Printed from our site.<p>{continuation}")
        rows.append((len(rows), f"http://site{host}.example/", html))
        expected.append(f"{headline} {body} {continuation}")
    assert count_rows(
        extract_main_text(build_pages_df(spark, rows)), "page_id", "text"
    ) == expected_counts(*enumerate(expected))


def test_equivalence_class_is_valid_only_if_ordered_and_nested():
    page = Page("".join(f"<p>{letter}</p>" for letter in "abcbcxdyfe"))
    keys = {token.text: token.key for token in page.tokens}
    supports = {"ad": 9, "bc": 9, "xy": 5, "ef": 9}
    template = {
        keys[letter]: ClassMembership(class_id, rank, 2, supports[letters], 0)
        for class_id, letters in enumerate(supports)
        for rank, letter in enumerate(letters)
    }
    assert find_valid_classes(page, template) == {0: 1, 1: 2}


def test_handles_edge_case_rows(spark):
    long_text = prose(Random(3), 200_000)
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, None, "<p>no address"),
        (4, "::", "<p>odd"),
        (5, url, f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        build_pages_df(
            spark, [*rows, *[(None, url, "<div>first</div><div>other</div>")] * 2]
        )
    )
    assert count_rows(result_df, "page_id", "text") == expected_counts(
        (1, ""),
        (2, ""),
        (3, "no address"),
        (4, "odd"),
        (5, long_text),
        (None, "first"),
        (None, "first"),
    )
