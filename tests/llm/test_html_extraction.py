"""Test article extraction on synthetic pages with known main content."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm.html_blocks import read_page
from basketloom.llm.html_extraction import extract_articles, learn_content_paths
from tests.llm.corpora import prose, collect_multiset, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
FILLER = prose(200, "filler")
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><div><a href=/a>About us</a></div><li><a href=/b><b>Big</b> shop</a></ul>"
HTML_FRAGMENTS = [
    *"<div> </div> <p> </p> <td> <ul> <li> <a> </a> <nav> </nav> <main> <!-- < > = ' & x".split(),
    NAV_LINKS_HTML,
]

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just   text, 1 < 2": "just text, 1 < 2",
    "<nav><a href='/'>Home</a></nav><footer>Legal</footer>": "",
    "<article><h1>A&amp;B</h1><p><b>un<i>bro</i>ken<br>line<p>&lt;p&gt; &#233;&#x1F642; &amp;amp;</article>": (
        "A&B unbroken line <p> é🙂 &amp;"
    ),
    "<title>T</title><style>p{}</style><script>a='</p><p>x'</script><!-- <p>y --><P Title='a>b'>Body</P>": "Body",
    f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{FILLER}</div>
    <div class="page with-sidebar"><div class="story"><h2>Head</h2><p>One.</p><div class="ad-slot">{FILLER}</div>
    <ul><li>Two<li class="share">Share<li>Three</ul><form>Sign up<input></form><p hidden>No<p>Four.</div>
    <aside>{FILLER}</aside>
    <section id="comments"><article>{FILLER}</article></section></div>""": "Head One. Two Three Four.",
    f"<p>Teaser</p><article><header><h1>Head</h1></header><div><p>{FILLER}</div><footer>Tags</footer></article>": (
        f"Head {FILLER}"
    ),
    "<form><div>Search</div><main><p>Wrapped in a form.</p></main></form>": "Wrapped in a form.",
    f"<table><tr><td><a href=/a>One</a> <a href=/b>Two</a><td class=text><p>{FILLER}</table>": FILLER,
    f"<div class=content-sidebar-wrap><main>Story.</main><div class=sidebar>{FILLER}</div></div>": "Story.",
    "<div id=nav-open><article class='post comments-open'><h1>Head</h1><p>Story.<p class=comment>No": "Head Story.",
    f"<div><h1>Head</h1>Story.</div><div id=comments><article><h1>Re</h1>{FILLER}</article></div>": "Head Story.",
    f"<aside><article><h1>Teaser</h1>{FILLER}</article></aside><div hidden><main>Old</main></div>Story.": "Story.",
    f"{NAV_LINKS_HTML * 3}<h1>Head</h1><p>Story.<ol><li><a>One</a><li><a>Two</a><li>Three</ol>": "Head Story. One Two Three",
    f"<article><p>See these:{NAV_LINKS_HTML}</article>": "See these: Home About us Big shop",
    "<div>" * 50_000 + "deep": "deep",
    "<article>" + f"<p>{FILLER}</p>" * 2000: " ".join([FILLER] * 2000),
    f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
    '<p>Cut off<a href="x': "Cut off",
}


def test_extracts_expected_article_text(spark):
    rows = [
        (i, None if i % 2 else f"http://host{i}.example/", html)
        for i, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    edge_case_rows = [(None, "::not a url::", "<p>Twice")] * 2
    articles_df = extract_articles(
        with_conflicting_columns(spark.createDataFrame(rows + edge_case_rows, SCHEMA))
    )
    expected = [*enumerate(EXPECTED_TEXT_BY_HTML.values()), *[(None, "Twice")] * 2]
    assert collect_multiset(articles_df, "page_id", "text", "host") == Counter(
        (*row, "mine") for row in expected
    )


def make_post_html(post_id, text):
    return f'<div class="about">{prose(40, "about")}</div><div class="post-{post_id} wide"><p>{text}</p></div>'


def test_host_content_path_takes_precedence_for_short_articles(spark):
    texts = [*(prose(300, seed) for seed in range(6)), "Short.", ""]
    rows = [
        (i, f"https://Blog.example:8080/{i}", make_post_html(i, text))
        for i, text in enumerate(texts)
    ]
    rows += [(8, "http://blog.example/other", "<main>Another template.</main>")]
    rows += [(9, "//alone.example", make_post_html(9, "Short."))]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    assert dict(learn_content_paths(pages_df).collect()) == {
        "blog.example": ["body/div.post", "body/div.about"]
    }
    actual = dict(extract_articles(pages_df).select("page_id", "text").collect())
    assert actual == dict(enumerate([*texts, "Another template.", prose(40, "about")]))


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(spark.createDataFrame([], SCHEMA)).collect() == []


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_parses_with_valid_container_bounds(fragments):
    page = read_page("".join(fragments))
    assert all(
        0 <= container.start <= container.stop <= len(page.blocks)
        for container in page.containers
    )
