"""Test main text extraction on synthetic sites with known article text."""

import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    collect,
    pages,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.session import overridden

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp;\n b&#33;<p><b>c<br>d<p>e<i>f</i> </b>g</p>": "a & b!\nc\nd\nef g",
    "<title>t</title><script>'</p><p>no'</script><style>p{}</style><!-- no --><p>yes": "yes",
    "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<header><h1>Site</h1></header><nav>n</nav><p>body</p><aside>s</aside><footer>f": "body",
    "<div><a href=a>Home</a> <a href=b>News</a></div><p>See <a href=c>this long link</a>": (
        "See this long link"
    ),
    """<p>teaser</p><article><header><h1>Title</h1>today</header><p>body<div class="ad-slot">buy
    </div><p hidden>no<form>mail</form></article>
    <div id=userComments><article>first!</article>""": (
        "Title\nbody"
    ),
    "<form><div class='has-sidebar'><h1>Title</h1><p>body<div class=sidebar>s": "Title\nbody",
    "<div><div><header><h1>Title</h1>by me</header><p>the story</div><div><p>nice post</div>": (
        "Title\nthe story"
    ),
    "<div><div><h1>Title</h1><p>lead</div><div><p>the much longer story</div></div><p>other": (
        "Title\nlead\nthe much longer story"
    ),
    "<article><h2>Teaser</h2></article><article><h1>Title</h1>body</article>": "Title\nbody",
    "<article class='post tag-social'><h1>T</h1>body</article><nav>"
    + "entry " * 50: "T\nbody",
    "<![if odd]><![bogus[x]]><p>kept</div></span><p": "kept",
    "<P title='a>b'>1 < 2<svg/> &#"
    + "9" * 5000
    + ";<SCRIPT>never closed": "1 < 2 \ufffd",
    "<!-->before" + "<a b='" * 50_000: "before",
    "<div>" * 20_000 + "deep": "deep",
    "<p>word " * 30_000: "\n".join(["word"] * 30_000),
}


def test_extracts_from_markup_when_url_is_null(spark):
    pages_df = pages(
        spark, [(None, None, html) for html in SINGLE_PAGE_CASES]
    ).selectExpr("*", "1 AS text")
    for row in collect(extract_main_text(pages_df)):
        assert row["text"] == SINGLE_PAGE_CASES[row["html"]]


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "SortMergeJoin"), (10_000, "BroadcastHashJoin")]
)
def test_learns_templates_per_host_and_preserves_articles(spark, limit, join):
    slogan = generate_text(1, 12)
    footer = generate_text(2, 12)
    quote = generate_text(3, 12)
    expected = []
    for n in range(10, 50):
        body = generate_text(n, 30)
        div_html = f"<div class=v{n}><p>{slogan}</p></div><div><p><b>Note</b> {body}</div><p>{footer}"
        paragraphs = [body, quote] if n % 4 else [body]
        article_html = f"<article><p>{'<p>'.join(paragraphs)}<p>{footer}</article>"
        expected += [
            (f"http://Plain.example/{n}", div_html, f"Note {body}"),
            (f"http://marked.example/{n}", article_html, "\n".join(paragraphs)),
            (f"http://mirror.example/{n}", f"<nav>{n}</nav><p>{quote}", quote),
            (f"http://own{n}.example/", div_html, f"{slogan}\nNote {body}\n{footer}"),
        ]
    expected += expected[:4]
    with overridden(spark, LARGE_SCALE_CONF):
        pages_df = pages(
            spark, [(n, url, html) for n, (url, html, _) in enumerate(expected)]
        )
        extracted_df = extract_main_text(pages_df, max_broadcast_bytes=limit)
        assert join in get_executed_plan(extracted_df)
        rows = collect(extracted_df)
    assert sorted((row["url"], row["html"], row["text"]) for row in rows) == sorted(
        expected
    )
