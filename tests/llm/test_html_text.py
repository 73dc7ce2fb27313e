"""Test main-text extraction against known article text. All pages and comments are synthetic."""

import random

import pytest

from tests.llm.corpora import row_multiset, random_text, with_clashing_columns
from txnrisk.llm.html_text import extract_main_text
from txnrisk.storage.intermediate import create_small_table

_RNG = random.Random(8)
ONE, TWO, THREE, CHATTER = (random_text(_RNG, n_words) for n_words in (60, 50, 40, 300))
BLURB = random_text(_RNG, 16)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
ARTICLE_HTML = f"<p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"{ONE} Yes. More {TWO} End."

PAGES = {
    "semantic tags": (
        f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1><p>{BLURB}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{ARTICLE_HTML}
        <footer>Filed under things</footer></article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{THREE}</p></aside><form><p>{BLURB}</p><input></form><footer>{BLURB}</footer>""",
        f"Title {ARTICLE_TEXT}",
    ),
    "named boxes": (
        f"""<body class="sidebar"><div id="cookieNotice">{BLURB}</div><div class="has-sidebar">
        <div class="post-header"><h1>Title</h1></div><div class="text">{ARTICLE_HTML}</div>
        <div class="right-sidebar">{THREE}</div><div class="comment-list">{CHATTER}</div></div>""",
        f"Title {ARTICLE_TEXT}",
    ),
    "nameless boxes": (
        f"""<div><div>Welcome</div><ul>{LINKS}</ul></div><div><p>{BLURB}</p></div>
        <div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>{BLURB}</p></div><div>&copy; 2024</div>""",
        f"Title {ARTICLE_TEXT}",
    ),
    "nameless comments and a notice above the headline": (
        f"""<div class=a><p>{THREE}</p><p>{BLURB}</p></div><div class=b><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class=c>{f'<div class=d><a href=u>reader</a><p>{BLURB}</p></div>' * 20}</div>""",
        f"Title {ARTICLE_TEXT}",
    ),
    "sections, and comments under a heading": (
        f"""<section><p>{ONE}</p></section><section><h2>More</h2><p>End.</p></section>
        <section><h2>2 Comments</h2><p>{CHATTER}</p></section>""",
        f"{ONE} More End.",
    ),
    "a box per paragraph": (
        f"<div><div>So.</div><div>{ONE}</div><div>End.</div></div><div><div>{BLURB}</div></div>",
        f"So. {ONE} End.",
    ),
    "table layout": (
        f"""<TABLE><TR><TD class=l><UL>{LINKS}</UL>Hello<TD class=m>{ONE}<BR><BR>{TWO}
        <TR><TD class=b>All mine</TABLE>""",
        f"{ONE} {TWO}",
    ),
    "clutter inside the article": (
        f"""<div><p>{ONE}</p><div class="ad-slot">{BLURB}</div><ul>{LINKS}</ul>
        <p hidden>secret</p><p>Short<span class="share">Share</span>.</p></div>""",
        f"{ONE} Short.",
    ),
    "lists, tables, quotes and links": (
        f"""<article><p>{ONE}<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>
        <div><div><blockquote>q</blockquote></div></div><p>See <a href="x">this long report</a>""",
        f"{ONE} a b 1 2 q See this long report",
    ),
    "a form around everything": (
        f"<form><div class=menu>{LINKS}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
        f"Title {ARTICLE_TEXT}",
    ),
    "a form around a page without a headline": (
        f"<form><div class=menu>{LINKS}</div><div class=content>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "a frame named after its sidebar": (
        f"<div class=layout-sidebar><article>{ARTICLE_HTML}</article><aside>{BLURB}</aside></div>",
        ARTICLE_TEXT,
    ),
    "a long sidebar is no frame": (
        f"<div class=post>{BLURB}</div><div class=sidebar><div class=content>{CHATTER}</div></div>",
        BLURB,
    ),
    "classes that tell the article's settings": (
        f'<article class="comments-open share-enabled">{ARTICLE_HTML}</article>',
        ARTICLE_TEXT,
    ),
    "comments as articles within the article": (
        f"<article>{ARTICLE_HTML}<div><article><p>{CHATTER}</p></article></div></article>",
        ARTICLE_TEXT,
    ),
    "an article made of articles": (
        f"<article><h1>Title</h1><article>{ONE}</article><article>{TWO}</article></article>",
        f"Title {ONE} {TWO}",
    ),
    "coloured code and linkable headings": (
        f"""<article><p>{ONE}</p><h2 id="related-work">Related work</h2>
        <pre>x <span class="token comment"># why</span></pre></article>""",
        f"{ONE} Related work x # why",
    ),
    "teasers are not the article": (
        f"<div>{ARTICLE_HTML}</div><div><article><p>{BLURB}</p></article></div>",
        ARTICLE_TEXT,
    ),
    "a very short article": (
        f'<div class="ad">{BLURB}</div><article><h1>Hi</h1><p><b>Hi<br></article><footer>{BLURB}',
        "Hi Hi",
    ),
    "references and white space": (
        "<p title='a>b'>un<i>br</i>oken \n\t&amp;lt; &eacute;&#233;&#xE9;&nbsp; 1 < 2 &lt;p&gt;",
        "unbroken &lt; ééé 1 < 2 <p>",
    ),
    "scripts and comments": (
        '<script>s = "</p><p>no"</script><p>a<!-- <p>no</p> -->b</p><script src="x"/>c<!-- open',
        "ab c",
    ),
    "no article": (
        f"<nav>{LINKS}</nav><p><a href=x>Home</a></p><footer>{BLURB}</footer>",
        "",
    ),
    "plain text": ("just text", "just text"),
    "an overlong reference": (f"a&#{'9' * 5000};b", "a\ufffdb"),
    "very long and very deep": (
        f"<div><p>{BLURB}" * 30_000,
        " ".join([BLURB] * 30_000),
    ),
    "unclosed markup": ("</div>text" + '<a href="' * 30_000, "text"),
}


def create_pages_df(spark, rows):
    return create_small_table(spark, rows, "page_id string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    return dict(
        extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [("null", None), ("empty", ""), (None, "<p>a"), (None, "<p>a")]
    source_df = with_clashing_columns(create_pages_df(spark, rows)).selectExpr(
        "*", "1 AS text"
    )
    result_df = extract_main_text(source_df)
    assert result_df.columns == source_df.columns
    texts_df = result_df.select("page_id", "text")
    assert row_multiset(texts_df) == {("null", ""): 1, ("empty", ""): 1, (None, "a"): 2}
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
