import html
import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.html_blocks import ContentHint, parse_page
from tallyhouse.llm.html_extraction import BoilerplateRules, extract_main_text
from tallyhouse.sources.inputs import create_literal_df
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

# All sites, pages and reader comments in this module are synthetic test data.
LAYOUTS = {
    "marked": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class='ad-slot'>{advert}</div><footer>{footer}</footer></article>"
        "<section id=comments><article><p>{comment}</article></section></main><aside>{comment}"
    ),
    "named": (
        "<form><div class='page with-sidebar'><div id=mainMenu>{menu}</div>"
        "<div class=cookie-notice>{advert}</div><h1>{title}</h1>{body}"
        "<div class=comment-list><p>{comment}</div></div></form>"
    ),
    "nested": (
        "<div><div>{menu}</div><div><h1>{title}</h1>{body}<p>{footer}</p><div>{advert}</div></div>"
        "<div><p>{comment}<p><a href=/>{comment}</a></div></div>"
    ),
    "split": (
        "<div class=a>{menu}</div><h1>{title}</h1><div class=b><div class=c>{body}</div>"
        "<div class=d><div><p>{comment}</div></div></div>{footer}"
    ),
    "table": (
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><div>"
        + "<div><p>{comment}</div>" * 9
    ),
    "flat": "<p>{menu}<p>{title}</p>{body}<div>{advert}</div><p>{footer}",
}


def generate_sentence(seed, num_words):
    return " ".join(generate_text(seed, num_words).split())


def generate_site_pages(layout, num_pages):
    """Yield (url, html, main text) for each page. Every third article includes the same sentence."""
    for page in range(num_pages):
        title = generate_sentence(f"{layout}{page}", 6)
        paragraphs = [generate_sentence(f"{layout}{page}/{i}", 40) for i in range(3)]
        paragraphs += [generate_sentence("stock", 14)] * (page % 3 == 0)
        content = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu=generate_sentence("menu", 200),
            footer=generate_sentence("footer", 20),
            advert=generate_sentence(f"advert{page % 2}", 12),
            comment=generate_sentence(f"comment{page}", 30),
        )
        yield f"https://{layout}.example/{page}", content, " ".join(
            [title, *paragraphs]
        )


def run_extraction(spark, rows, **rules):
    pages = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    texts = extract_main_text(
        with_conflicting_columns(pages), BoilerplateRules(**rules)
    )
    return sort_rows(texts.collect())


def assert_extracts(spark, pages, **rules):
    rows = [(page_id, url, content) for page_id, (url, content, _) in enumerate(pages)]
    expected = [(page_id, url, text) for page_id, (url, _, text) in enumerate(pages)]
    assert run_extraction(spark, rows, **rules) == sort_rows(expected)


@pytest.mark.parametrize(
    ("content", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<P>e &amp;lt; &#233;&nbsp;f", ["ab c d", "e &lt; é f"]),
        (
            "<title>t</title><script>x='</p><p>y'</SCRIPT ><!-- <p>z --><style>p{}</style>a",
            ["a"],
        ),
        ("<p title='1 > 0' hidden>a<p data-x=\"<p>\">1 < 2</i></div>b", ["1 < 2", "b"]),
        (
            "<ul><li class=ad>a<li>b</ul><span class=share><span>c</span>d</span>e",
            ["b", "e"],
        ),
        (
            "<nav>a long menu</nav><article class=has-comments><h1>a</h1>b</article>",
            ["a", "b"],
        ),
        (
            "<svg/>a<button>b</button><div role=navigation>c</div><p>d<script>e",
            ["a", "d"],
        ),
        ("<div>" * 50_000 + "a" + "<a b='" * 50_000, ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=[
        "spaces",
        "invisible",
        "attributes",
        "names",
        "wrapper",
        "furniture",
        "deep",
        "overlong",
    ],
)
def test_parses_visible_blocks(content, blocks):
    parsed = parse_page(content).blocks
    assert [
        block.text for block in parsed if block.mark != ContentHint.FURNITURE
    ] == blocks


@pytest.mark.parametrize("lane_pages", [200, 12])
def test_extracts_only_article_text_from_every_layout(spark_at_scale, lane_pages):
    pages = [page for layout in LAYOUTS for page in generate_site_pages(layout, 48)]
    assert_extracts(spark_at_scale, pages, lane_pages=lane_pages)


def test_detecting_unmarked_boilerplate_requires_other_pages_from_same_host(spark):
    pages = list(generate_site_pages("flat", 6))
    rows = [
        (page_id, f"https://host{page_id}.example/", pages[page_id][1])
        for page_id in range(6)
    ]
    assert all(
        generate_sentence("menu", 200) in text
        for _, _, text in run_extraction(spark, rows)
    )
    assert_extracts(
        spark,
        pages
        + list(generate_site_pages("marked", 1))
        + list(generate_site_pages("named", 1)),
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    text = generate_sentence("article", 200)
    pages = [("http://exact.example/", f"<p>{text}", text)] * 9
    for seed in range(9):
        variant = replace_random_words(text, seed, 2)
        pages.append(("http://near.example/", f"<article>{variant}</article>", variant))
    assert_extracts(spark, pages)


@pytest.mark.parametrize("lane_pages", [200, 10, 1])
def test_extracted_text_is_independent_of_host_partitioning(spark, lane_pages):
    text = generate_sentence("article", 200)
    versions = [
        f"<p>{text}</p><div class=ad>{generate_sentence(seed, 12)}</div>"
        for seed in range(2)
    ]
    pages = [("http://copies.example/", content, text) for content in versions] * 20
    flat_pages = list(generate_site_pages("flat", 6))
    assert_extracts(
        spark, pages + flat_pages + flat_pages[:1] * 40, lane_pages=lane_pages
    )


def test_extracts_body_following_headline_container(spark):
    title = generate_sentence("title", 6)
    lead = generate_sentence("lead", 70)
    comment = generate_sentence("comment", 10)
    paragraphs = [generate_sentence(seed, 35) for seed in range(4)]
    bodies = [
        "<div><p>{}<p>{}<p>{}<p>{}</div>",
        "<div class=a><p>{}<p>{}</div><div class=ad>buy</div><div class=b><p>{}<p>{}</div>",
        "<div><div><p>{}<p>{}<p>{}<p>{}</div></div>",
        "<div><div><p>{} {} {} {}</div></div>",
        "<div><p>{}</div>" * 4,
        "<section><p>{}<p>{}<p>{}<p>{}</section>",
    ]
    header = f"<div><h1>{title}</h1><p>{lead}</div>"
    comments = f"<div><p>{comment}</div>" * 2
    contents = [
        f"{header}{body.format(*paragraphs)}<div>{comments}</div>" for body in bodies
    ]
    contents += [f"<div>{content}</div>" for content in contents]
    text = " ".join([title, lead, *paragraphs])
    pages = [
        (f"http://host{n}.example/", content, text)
        for n, content in enumerate(contents)
    ]
    assert_extracts(spark, pages)


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence("long", 60_000)
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://b.example/", "<nav>only a menu</nav><article> </article>", ""),
        (4, None, f"<p>{long_text}", long_text),
        (4, None, f"<p>{long_text}", long_text),
        (None, "no address", "plain\x00 text", "plain\x00 text"),
        (None, None, None, ""),
    ]
    result = run_extraction(spark, [row[:3] for row in rows])
    assert result == sort_rows((page_id, url, text) for page_id, url, _, text in rows)
    assert run_extraction(spark, []) == []


def test_job_extracts_sample_articles_and_parses_pages_once(spark, largest_sample_dir):
    expected = []
    for page_id, url, content in read_stored_rows(
        largest_sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", content, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    result = jobs.main_texts(spark, largest_sample_dir)
    assert sort_rows(result.collect()) == sort_rows(expected)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ArrowEvalPython") == 1
