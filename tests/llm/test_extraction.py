"""Tests for extracting the main text from web pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetbook.llm import queries
from streetbook.llm.extraction import extract_main_text, main_text
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import table

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the lane and the mill were under water."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, although the bridge will stay closed until spring."
ASIDE_TEXT = "I remember the last flood, which was worse, much worse, and nobody, not one person, came to help us at all."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
RELATED_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you may like</a></li>'
    for n in range(9)
)
COOKIE_NOTICE_HTML = "<p>We use cookies to measure, to remember, and to improve, and by staying you accept them.</p>"
USER_COMMENT_HTML = f'<div><span><a href="/u">reader7</a> 2 days ago</span><p>{ASIDE_TEXT}</p><a href="#r">Reply</a></div>'
ARTICLE_COMMENT_HTML = (
    f"<article><p>{ASIDE_TEXT} {ASIDE_TEXT} {ASIDE_TEXT}</p></article>"
)
TEASER_HTML = (
    f'<article><h3><a href="/other">Other news</a></h3><p>{ASIDE_TEXT}</p></article>'
)
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a </a> <svg> <![ <!-- & &#9999999; > x <b/> '".split()
FRAGMENTS += [
    "<article>",
    "</article>",
    "<h1>",
    "<main>",
    "<header>",
    "<label>",
    "<ul>",
    STORY,
    USER_COMMENT_HTML,
    TEASER_HTML,
]

PAGES = {
    "semantic": (
        f"<header>Daily</header><nav>Home</nav><main>{STORY}</main><aside>{ASIDE_TEXT}</aside><footer>©</footer>",
        TEXT,
    ),
    "nameless boxes": (
        f"<div><ul>{RELATED_LINKS_HTML}</ul></div><div>{STORY}</div><div>Made in 1999</div>",
        TEXT,
    ),
    "boxes as paragraphs": (
        f"<div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div><ul>{RELATED_LINKS_HTML}</ul></div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{RELATED_LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Made in 1999</table>",
        TEXT,
    ),
    "split by an advert": (
        f'<div>{STORY}</div><div class="adSlot">{ASIDE_TEXT}</div><div>{STORY}</div>',
        f"{TEXT} {TEXT}",
    ),
    "longer comments": (
        f'<div>{STORY}</div><div id="comments">{f"<article><p>{ASIDE_TEXT}</article>" * 9}</div>',
        TEXT,
    ),
    "nameless comments": (
        f"<div>{STORY}</div><section><h2>9 comments</h2>{f'<p>{ASIDE_TEXT}' * 9}</section>",
        TEXT,
    ),
    "comments in the same box": (
        f"<div>{STORY}<h3>Comments</h3><div>{ASIDE_TEXT}</div><p>{ASIDE_TEXT}</div>",
        TEXT,
    ),
    "misleading names": (
        f'<div class="sidebar-left"><article class="comments-open"><h1>Flood</h1></article></div><footer>{ASIDE_TEXT}',
        "Flood",
    ),
    "furniture inside": (
        f"<article><p>{FIRST_PARAGRAPH}<form>{ASIDE_TEXT}</form><ul>{RELATED_LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}<p hidden>No</article>",
        TEXT,
    ),
    "in a form": (
        f'<form><div class="menu">Home</div><div class="content has-ads">{STORY}</div></form>',
        TEXT,
    ),
    "title beside the body": (
        f'<div><h1>Flood</h1><div class="body">{STORY}</div></div>',
        f"Flood {TEXT}",
    ),
    "short blocks stay": (
        f"<article><header><h1>Flood</h1></header><section>{STORY}</section><ul><li>Yes<li>No</ul></article>",
        f"Flood {TEXT} Yes No",
    ),
    "links in prose stay": (
        f'<div><p><a href="/">{FIRST_PARAGRAPH}</a></p>{STORY * 2}</div>',
        f"{FIRST_PARAGRAPH} {TEXT} {TEXT}",
    ),
    "inline": (
        "<p>A<b>B</b> &amp;lt; &#233;&nbsp;\n <i>c</i><!-- no --><script>'</p>'</script>d",
        "AB &lt; é cd",
    ),
    "signed comments": (f"<div>{STORY}</div><div>{USER_COMMENT_HTML * 6}</div>", TEXT),
    "dated story, signed comments": (
        f"<div><p>3 hours ago</p>{STORY}</div><div>{USER_COMMENT_HTML * 2}</div>",
        f"3 hours ago {TEXT}",
    ),
    "nothing but signed posts": (
        f"<div>{USER_COMMENT_HTML * 2}</div>",
        " ".join([f"reader7 2 days ago {ASIDE_TEXT} Reply"] * 2),
    ),
    "comments as inner articles": (
        f"<article>{STORY}<section>{ARTICLE_COMMENT_HTML * 3}</section></article>",
        TEXT,
    ),
    "comments as later articles": (
        f"<article><h1>Flood</h1>{STORY}</article><div>{ARTICLE_COMMENT_HTML * 3}</div>",
        f"Flood {TEXT}",
    ),
    "parts as articles": (
        f"<article>{f'<article>{STORY}</article>' * 2}</article>",
        f"{TEXT} {TEXT}",
    ),
    "teasers": (f"<div>{STORY}</div><div>{TEASER_HTML * 3}</div>", TEXT),
    "microdata": (
        f'<div>{STORY}<div itemscope itemtype="https://schema.org/Comment">{ASIDE_TEXT}</div></div>',
        TEXT,
    ),
    "labelled advert": (
        f'<div aria-label="Share prices">{STORY}<div aria-label="Advert">{ASIDE_TEXT}</div></div>',
        TEXT,
    ),
    "inline furniture": (
        f'<div><p>{FIRST_PARAGRAPH}<span class="advert">Buy <b>now</b></span><p>{SECOND_PARAGRAPH}</p><ins class="adsbygoogle">Sale</ins>'
        "<cookie-bar>Accept</cookie-bar><label>Your name <input></label></div>",
        TEXT,
    ),
    "comments in code stay": (
        f'<div>{STORY}<pre>x <span class="comment"># one</span></pre></div>',
        f"{TEXT} x # one",
    ),
    "nameless notices": (
        f"<div>{COOKIE_NOTICE_HTML}</div><div>{STORY}</div><p>© 2024 The Daily, and all its partners.</p>",
        TEXT,
    ),
    "notices in the story stay": (
        f"<div>{STORY}<p>All rights reserved.</p></div>",
        f"{TEXT} All rights reserved.",
    ),
    "menu as a paragraph": (
        f"<div><p>{' | '.join(['<a href=/>News</a>'] * 3)}</p>{STORY}</div>",
        TEXT,
    ),
    "uneven sections": (
        f"<section><h2>A</h2><p>{SECOND_PARAGRAPH}</section><section><h2>B</h2><div>{STORY * 30}</div></section><ul>{RELATED_LINKS_HTML}</ul>",
        " ".join(["A", SECOND_PARAGRAPH, "B", *[TEXT] * 30]),
    ),
    "long list": (
        f"<div><p>{FIRST_PARAGRAPH}</p><ul>{f'<li>{ASIDE_TEXT}' * 9}</ul><h2>After</h2><p>End.</p></div>",
        " ".join([FIRST_PARAGRAPH, *[ASIDE_TEXT] * 9, "After End."]),
    ),
    "long quotation": (
        f"<div><p>It read:</p><blockquote>{STORY * 9}</blockquote><p>End.</p></div>",
        " ".join(["It read:", *[TEXT] * 9, "End."]),
    ),
    "heading between boxes": (
        f"<div><div>{STORY * 4}</div><h2>Later</h2><p>At noon.</p><div>{STORY * 2}</div><h2>More</h2></div>",
        " ".join([*[TEXT] * 4, "Later At noon.", TEXT, TEXT]),
    ),
    "header of the main part": (
        f"<main><header><h1>Flood</h1></header>{STORY}</main>",
        f"Flood {TEXT}",
    ),
    "headings of the site": (
        f"<div><h2>The Daily</h2></div><div>{STORY}</div><h3>Most read</h3>",
        TEXT,
    ),
    "heading of a dropped list": (
        f"<div>{STORY}<h3>Related stories</h3><ul>{RELATED_LINKS_HTML}</ul></div>",
        TEXT,
    ),
    "a last heading stays": (
        f"<article>{STORY}<h3>The end</h3></article><ul>{RELATED_LINKS_HTML}</ul>",
        f"{TEXT} The end",
    ),
    "table beside a motto": (
        f"<div><p>News</p><table><tr><td>{STORY}</table><div>Made in 1999</div></div>",
        TEXT,
    ),
    "an interview stays": (
        f"<article>{STORY}{f'<div><p>The mayor says:<p>{SECOND_PARAGRAPH}</div>' * 2}</article>",
        TEXT + f" The mayor says: {SECOND_PARAGRAPH}" * 2,
    ),
    "a table of dates stays": (
        f"<article>{STORY}<table><tr><td>Built<td>90 years ago<tr><td>Mended<td>2 years ago</table></article>",
        f"{TEXT} Built 90 years ago Mended 2 years ago",
    ),
    "no markup": ("Just  text", "Just text"),
    "only furniture": (
        '<title>T</title><nav>Home</nav><div class="ad">Buy, now</div><article></article>',
        "",
    ),
    "very deep": ("<div>" * 20_000 + STORY + "</span>" * 20_000, TEXT),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.main_text(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, html string, text string"
    long_text = " ".join([TEXT] * 5000)
    rows = [
        (1, None, "stale"),
        (1, None, "stale"),
        (None, "<p>😀", None),
        (2, "", None),
        (3, STORY * 5000, None),
    ]
    assert_same_rows(
        extract_main_text(table(spark, schema, rows)).select(
            "page_id", "text", "n_chars"
        ),
        [
            (1, "", 0),
            (1, "", 0),
            (None, "😀", 1),
            (2, "", 0),
            (3, long_text, len(long_text)),
        ],
    )
    assert extract_main_text(table(spark, schema, [])).isEmpty()
