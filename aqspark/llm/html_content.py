"""Main text of web pages by a probabilistic model on the page's element tree.

Every block element is content, part of a frame such as a menu, or neither. How
an element looks (its tag, names, amount of text, share of links) speaks for
one of these, and a child mostly agrees with its parent. Both are counted on
labelled pages. Messages passed from the leaves up to the root and back down
combine them into each element's probability of being content, exactly, since
the elements form a tree.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages the model is counted on, at most; chosen by a hash of their id.
MAX_TRAINING_PAGES = 1000

# Feature values seen less often tell nothing.
MIN_COUNT = 3

# As browsers read a tag: a quote opens a value only directly after "=", and is an ordinary character elsewhere.
VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*|(?=>))"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?>[^=>]+|{VALUE})*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME = re.compile(r"[A-Za-z]+")
CUT_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# These start and end a line of their own; all others, unknown ones too, stand within a line.
BLOCK = frozenset(
    "address article aside blockquote body button caption center colgroup dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li listing main menu nav noframes ol optgroup option p plaintext pre search "
    "section summary table tbody td tfoot th thead tr ul xmp".split()
)

# What these hold is never text of the page.
HIDDEN = frozenset("script style noscript template textarea title select iframe svg math object".split())

# These hold plain text up to their own end tag; a "<" in it starts no tag.
PLAIN = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in "style noscript textarea title iframe".split()}

# In a script, an end tag within a comment that also opens a script belongs to that inner script.
SCRIPT_MARK = re.compile(r"(<!--)|(-->)|<(/?)script(?=[\s/>])[^>]*>", re.I)

# Elements that an opening tag of the same kind ends, up to the element around them.
SELF_CLOSING = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

# Names of elements that frame a page or ask something of the reader. They label training pages.
FRAME_TAGS = frozenset("nav header footer aside form button dialog menu".split())
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer form "
    "header menu nav navbar navigation newsletter notice popup promo promotion related reply replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))

STATES = OUTSIDE, CONTENT, FRAME = range(3)

# How much more likely, in log odds, elements named like a frame or like the main part are just that.
# A frame's name among other words, as in "has-sidebar", may only say what else is on the page.
FRAME_EVIDENCE = 30.0
MENTION_EVIDENCE = 5.0
MAIN_EVIDENCE = 100.0

# Likelihood of a look that a state was never seen with.
UNSEEN = 0.1

# Added to the counted shares of child states, by parent state: what frames hold is frame.
STEP_PRIOR = ((0.05, 0.05, 0.05), (1e-9, 0.5, 1e-4), (1e-9, 1e-9, 0.5))


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    names: list[str]
    chars: int = 0
    link_chars: int = 0
    frame: float = 0.0  # how strongly its own tag or names speak for a frame, in log odds


@dataclass(slots=True)
class Page:
    """Block elements in page order, and the pieces of text with the element each belongs to; a new block starts at ``None``."""

    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, str | None]] = field(default_factory=list)


def plain_end(source: str, tag: str, begin: int) -> int:
    """Where a script or an element of ``PLAIN`` that holds text from ``begin`` ends; the end of the page if it is not closed."""
    if tag != "script":
        found = PLAIN[tag].search(source, begin)
        return found.end() if found else len(source)
    comment = inner = False
    for found in SCRIPT_MARK.finditer(source, begin):
        opened, closed, slash = found.groups()
        if opened or closed:
            comment, inner = bool(opened), inner and bool(opened)
        elif not slash:
            inner = comment
        elif inner:
            inner = False
        else:
            return found.end()
    return len(source)


def parse(source: str) -> Page:
    """The element tree of a page, however broken: unclosed elements end with those around them."""
    page = Page([Element("", -1, [])])
    stack = [("", 0)]  # open elements, inline ones too, each with its block element
    links, at, hidden, resume = 0, 0, None, 0
    nested = 0  # open elements of the hidden one's kind within it

    def text(begin: int, end: int) -> None:
        if begin < end and hidden is None:
            piece = html.unescape(source[begin:end])
            block = stack[-1][1]
            page.pieces.append((block, piece))
            size = len(piece.strip())
            page.elements[block].chars += size
            page.elements[block].link_chars += size if links else 0

    def close(depth: int) -> None:
        nonlocal links
        while len(stack) > depth:
            tag, block = stack.pop()
            links -= tag == "a"
            if tag in BLOCK:
                page.pieces.append((stack[-1][1], None))

    while found := TAG.search(source, resume):
        closing, tag, rest = found.groups()
        tag = (tag or "").lower()
        resume = found.end()
        if not closing and (tag == "script" or tag in PLAIN) and not (hidden in ("svg", "math") and rest.endswith("/")):
            resume = plain_end(source, tag, resume)
            if hidden is None:
                text(at, found.start())
                at = resume
            continue
        if hidden is not None:
            if tag == hidden and closing and not nested:
                hidden, at = None, found.end()
            elif tag == hidden and tag != "select" and not rest.endswith("/"):
                nested += -1 if closing else 1
            continue
        text(at, found.start())
        at = found.end()
        if not tag:
            continue
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in HIDDEN:
            hidden = None if rest.endswith("/") and tag in ("svg", "math") else tag
            continue
        if tag in VOID:
            page.pieces.append((stack[-1][1], None if tag in ("br", "hr") else ""))
            continue
        if tag not in BLOCK:
            stack.append((tag, stack[-1][1]))
            links += tag == "a"
            continue
        ends = "p" if tag not in SELF_CLOSING else tag
        limit = SELF_CLOSING.get(tag, ("div", "td", "th", "li", "article", "section", "main", "body", "blockquote"))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == ends:
                close(depth)
                break
            if stack[depth][0] in limit:
                break
        tokens = [NAME.findall(t.lower()) for groups in ATTRIBUTE.findall(rest) for t in "".join(groups).split()] if rest else []
        page.pieces.append((stack[-1][1], None))
        page.elements.append(Element(tag, stack[-1][1], [n for t in tokens for n in t], frame=name_evidence(tokens)))
        stack.append((tag, len(page.elements) - 1))
    if hidden is None:
        cut = CUT_TAG.search(source, at)
        text(at, cut.start() if cut else len(source))
    mark_frames(page.elements)
    return page


def name_evidence(tokens: list[list[str]]) -> float:
    """What an element's names, each split in words, say for a frame."""
    if any(t and FRAME_NAMES.issuperset(t) for t in tokens):
        return FRAME_EVIDENCE
    return MENTION_EVIDENCE if any(not FRAME_NAMES.isdisjoint(t) for t in tokens) else 0.0


def mark_frames(elements: list[Element]) -> None:
    """Complete each element's evidence for being a frame, which so far is that of its names, by its tag and place.

    Names say nothing about the main part and the elements around it: a
    ``has-sidebar`` there is no sidebar. An ``article`` within a frame, such as
    one comment of many, is judged by its names like any other element.
    """
    around = _around_main(elements)
    inside: list[bool] = []
    for i, e in enumerate(elements):
        held = i > 0 and inside[e.parent]
        if e.tag in FRAME_TAGS:
            e.frame = FRAME_EVIDENCE
        elif i in around or e.tag in ("html", "body") or (e.tag in MAIN_TAGS and not held):
            e.frame = 0.0
        inside.append(held or e.frame > 0)


def _around_main(elements: list[Element]) -> set[int]:
    """The first ``main`` and the first ``article`` outside tagged frames, with all elements that hold them.

    Beside a ``main``, an article with a frame's name may be a comment and does not count.
    """
    first: dict[str, int] = {}
    framed: list[bool] = []
    for i, e in enumerate(elements):
        framed.append(e.tag in FRAME_TAGS or (i > 0 and framed[e.parent]))
        if e.tag in MAIN_TAGS and not framed[i]:
            first.setdefault(e.tag, i)
    if len(first) == 2 and elements[first["article"]].frame:
        del first["article"]
    around = set()
    for at in first.values():
        while at >= 0:
            around.add(at)
            at = elements[at].parent
    return around


def features(element: Element) -> list[str]:
    """What is visible of an element, as words."""
    share = element.link_chars / element.chars if element.chars else 0
    size = min(10, element.chars.bit_length())
    return [f"tag {element.tag}", f"size {size}", f"links {round(share * 4)}", *{f"name {n}" for n in element.names}]


def labels(page: Page) -> list[int] | None:
    """Each element's state by the page's own markup, with its ``article`` or ``main`` as content; None if it has neither."""
    if not any(e.tag in MAIN_TAGS for e in page.elements):
        return None
    states: list[int] = []
    for e in page.elements:
        above = states[e.parent] if states else OUTSIDE
        states.append(FRAME if above == FRAME or e.frame == FRAME_EVIDENCE else CONTENT if above == CONTENT or e.tag in MAIN_TAGS else OUTSIDE)
    return states


@dataclass(frozen=True)
class Model:
    """Log likelihoods of each feature by state, and log probabilities of a child's state (second) given its parent's (first)."""

    looks: dict[str, tuple[float, ...]]
    steps: tuple[tuple[float, ...], ...]

    def evidence(self, element: Element) -> list[float]:
        known = [self.looks[f] for f in features(element) if f in self.looks]
        sums = [sum(values) for values in zip(*known)] if known else [0.0] * len(STATES)
        if element.frame:
            sums[CONTENT] -= element.frame
            sums[OUTSIDE] -= element.frame
        elif element.tag in MAIN_TAGS:
            sums[CONTENT] += MAIN_EVIDENCE
        return sums

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, by sum-product message passing."""
        elements = page.elements
        belief = [self.evidence(e) for e in elements]
        sent: list[list[float]] = [[]] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            own = belief[i]
            sent[i] = [_log_sum([o + s for o, s in zip(own, step)]) for step in self.steps]
            above = belief[elements[i].parent]
            for s in STATES:
                above[s] += sent[i][s]
        into = tuple(zip(*self.steps))
        for i in range(1, len(elements)):
            rest = [p - m for p, m in zip(belief[elements[i].parent], sent[i])]
            own = [o + _log_sum([r + s for r, s in zip(rest, step)]) for o, step in zip(belief[i], into)]
            total = _log_sum(own)
            belief[i] = [o - total for o in own]
        return [math.exp(b[CONTENT] - _log_sum(b)) for b in belief]

    def text(self, source: str | None) -> str:
        page = parse(source or "")
        keep = [p > 0.5 for p in self.marginals(page)]
        return " ".join("".join(" " if t is None else t for block, t in page.pieces if t is None or keep[block]).split())


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def train(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Model:
    """Count the model on pages that mark their main part.

    ``max_pages`` pages are tried. Without any, only the names of frames and
    the agreement of children with their parents tell elements apart.
    """
    chosen = pages.where("html is not null").select(F.col("page_id").alias("chosen_id")).orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(max_pages)
    sample = pages.join(F.broadcast(chosen), F.col("page_id").eqNullSafe(F.col("chosen_id"))).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for source in batch["html"].to_pylist():
                page = parse(source)
                states = labels(page)
                for i, e in enumerate(page.elements if states else ()):
                    seen += [(f, states[i]) for f in features(e)]
                    seen += [(f"under {states[e.parent]}", states[i])] if i else []
            names, values = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.int32())], names=["feature", "state"])

    by_state = [F.count_if(F.col("state") == s) for s in STATES]
    rows = sample.mapInArrow(count, "feature string, state int").groupBy("feature").agg(*by_state).collect()
    counts = {name: numbers for name, *numbers in rows}
    total = [1 + sum(c[s] for f, c in counts.items() if f.startswith("tag ")) for s in STATES]
    for tag in MAIN_TAGS:
        counts.setdefault(f"tag {tag}", [0, MIN_COUNT, 0])
    looks = {
        f: tuple(math.log(numbers[s] / total[s] + UNSEEN) for s in STATES)
        for f, numbers in counts.items()
        if sum(numbers) >= MIN_COUNT and not f.startswith("under ")
    }
    steps = []
    for parent in STATES:
        numbers = counts.get(f"under {parent}", [0] * len(STATES))
        mixed = [n / max(1, sum(numbers)) + prior for n, prior in zip(numbers, STEP_PRIOR[parent])]
        steps.append(tuple(math.log(m / sum(mixed)) for m in mixed))
    return Model(looks, tuple(steps))


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text, white space as single spaces; empty for NULL or empty ``html``.

    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.text(source) for source in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id bigint, url string, text string")
