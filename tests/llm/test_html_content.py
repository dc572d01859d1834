"""Page text on held-out pages and made-up markup, and the model's marginals against full enumeration."""

from __future__ import annotations

import html
import itertools
import math
import re

import pytest

from aqspark.llm import html_content as hc


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))


@pytest.fixture(scope="module")
def model(pages):
    return hc.train(pages.where("page_id % 2 = 0"))


def article_text(source):
    """What stands between the page's article tags, without tags."""
    inner = re.search(r"<article>(.*?)(</article>|$)", source, re.S)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>?", lambda m: "" if m[0] in ("<b>", "</b>") else " ", inner)).split())


def test_held_out_pages(pages, model):
    out = {r.page_id: r.text for r in hc.extract(pages.where("page_id % 2 = 1"), model).collect()}
    rows = pages.where("page_id % 2 = 1").collect()
    assert len(out) == len(rows)
    for r in rows:
        assert out[r.page_id] == article_text(r.html)


def test_held_out_pages_without_article_tags(pages, model):
    rows = pages.where("page_id % 2 = 1").collect()
    right = [model.text(re.sub("(</?)article", r"\1div", r.html)) == article_text(r.html) for r in rows]
    assert sum(right) > 0.9 * len(right)


def test_frames_inside_and_around_an_article(model):
    """The page is made up."""
    source = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header>Top</header><nav><a href='/'>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First <i>par</i>t &lt;1&gt;,<br>next line.<!-- <p>no</p> -->
    <aside><p>Read this too</p></aside><ul><li>one<li>two</ul><table><tr><td>x<td>y</table><form>Mail <input> <button>Send</button></form>
    <p>Last paragraph of the article.</p><section id=comments><h2>Comments</h2><p>I disagree with all of this!</p></section></article>
    <div class="sidebar"><p>Popular</p></div><footer>&copy; 2020</footer></body></html>"""
    assert model.text(source) == "A & B First part <1>, next line. one two x y Last paragraph of the article."


@pytest.mark.parametrize(
    "hidden",
    [
        "<script>for(i=0;i<n;i++){f(i)}</script>",
        "<SCRIPT>if(i<n)s='</p>'</Script >",
        "<script><!-- if(i<n)f(i)\n</script>",
        "<script><!-- write('<script>i<n</script>') --></script>",
        "<style>/* a<b */</style>",
        "<title>a<b</title>",
        "<textarea>i<n</textarea>",
        "<template><script>i<n</script></template>",
        "<svg><title/><style>a<b</style><path d='M0'/></svg>",
    ],
)
def test_text_after_hidden_elements_stays(model, hidden):
    page = f"<html><body><article><p>Before.</p>{hidden}<p>After it.</p><script>f()</script><p>The end.</p></article></body></html>"
    assert model.text(page) == "Before. After it. The end."


@pytest.mark.parametrize(
    "part,text",
    [
        ('<p class="a"">First words</p>', "First words"),
        ("<p title=it's>One</p><p>Don't</p><p>stop</p>", "One Don't stop"),
        ("<p>a<svg><svg><text>icon</text></svg><text>icon</text></svg>b</p>", "ab"),
        ("<p><acronym>HTML</acronym>s, <ruby>漢<rt>kan</rt></ruby>ji, <my-note>own</my-note>ed</p>", "HTMLs, 漢kanji, owned"),
        ("<p><a href=x?a='b'>li</a>nk <a title='a > b'>two</a></p>", "link two"),
        ("<p title = \"a > b\" =>One</p><p a=>two</p>", "One two"),
    ],
)
def test_markup_is_read_as_browsers_do(model, part, text):
    """The pages are made up."""
    assert model.text(f"<html><body><nav>Menu</nav><article>{part}</article></body></html>") == text


TEXT = "<p>A short paragraph of the text.</p>"
COMMENTS = "<div class=comments-area><ol><li class=comment><article class=comment-body><p>I disagree with this!</p></article></ol></div>"


@pytest.mark.parametrize(
    "wrapped",
    [
        f"<main class=has-sidebar>{TEXT}</main>",
        f"<article class='post comments-open'>{TEXT}</article>{COMMENTS}",
        f"<main><article class='post comments-open'>{TEXT}</article>{COMMENTS}</main>",
        f"<div class='sidebar layout'><article>{TEXT}</article></div>",
        f"<main><div class='text has-sidebar'>{TEXT}</div></main>",
        f"<div class='text has-sidebar'>{TEXT * 3}</div>",
    ],
)
def test_names_that_mention_a_frame_hide_no_text(model, wrapped):
    """The pages are made up."""
    sidebar = "<div class=sidebar><p>Popular</p><p>Read more of this here.</p></div>"
    page = f"<html><body>{wrapped}{sidebar}</body></html>"
    assert model.text(page) == " ".join(["A short paragraph of the text."] * page.count(TEXT))


def test_pages_with_named_wrappers_are_labelled_as_content():
    page = hc.parse(f"<div class=has-sidebar><article class=comments-open>{TEXT}<div class=share><p>Share</div></article></div>")
    assert hc.labels(page) == [hc.OUTSIDE, hc.OUTSIDE, hc.CONTENT, hc.CONTENT, hc.FRAME, hc.FRAME]


def test_odd_pages(spark, model):
    rows = [(1, None, None, "t"), (2, "u", "", "t"), (3, "u", "<article><p>cut o", "t"), (3, "u", "<article><p>cut &am<di", "t"), (None, "u", "</div></p><article>x</b>", "t")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [r.text for r in hc.extract(table, model).collect()] == ["", "", "cut o", "cut &am", "x"]
    assert hc.extract(table.limit(0), model).collect() == []
    assert hc.train(table.limit(0)).text("<nav>menu</nav><article><p>some text</p></article>") == "some text"


def test_marginals_match_enumeration(model):
    page = hc.parse("<div class=x><p>one two</p><ul><li><a>l</a></ul></div><article><p>three</p><nav>n</nav></article>")
    own = [model.evidence(e) for e in page.elements]
    weight = [0.0] * len(own)
    total = 0.0
    for states in itertools.product(hc.STATES, repeat=len(own)):
        log = sum(o[s] for o, s in zip(own, states))
        log += sum(model.steps[states[e.parent]][s] for e, s in zip(page.elements, states) if e.parent >= 0)
        total += math.exp(log)
        for i, s in enumerate(states):
            weight[i] += (s == hc.CONTENT) * math.exp(log)
    assert model.marginals(page) == pytest.approx([w / total for w in weight])
