"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page becomes a sequence of words and tags. Elements that never belong to an article
(menus, footers, forms, adverts, comments, ...) are taken out first, by element name or
by what their class, id or role says, unless they lie around the article themselves, as
a layout of class "has-sidebar" does. Of the rest, words score by the element they stand
in and tags score negative, with weights learnt from pages whose main text is known. One
scan finds the contiguous run with the highest sum; its text is the article.

Text is returned in blocks (headings, paragraphs, list items, table rows, ...) joined by
an empty line, character references decoded and white space inside a block made one
space. Null and empty pages, and pages without text, give an empty text. Broken markup
is read as browsers do: an end tag closes what is open inside its element.
"""

from __future__ import annotations

import html
import re
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import once, texts_of

# Elements whose content is never part of an article's text: those that end a block of text,
# and those that may stand inside a sentence.
LEFT_OUT = set("aside datalist dialog fieldset footer form head legend menu nav optgroup option search".split())
LEFT_OUT_INLINE = set("""annotation annotation-xml audio button canvas embed iframe input label map meter noscript object
    picture progress select svg template textarea video""".split())
# Words for such elements in a class, id or role.
MARKS = re.compile(r"""ad|ads|advert\w*|adbox|adsense|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|
    cookies?|consent|disqus|dialog|disclaimer|footer|gdpr|hidden|legal|masthead|menu|modal|nav|navbar|navigation|newsletter|
    notice|notification|outbrain|pager|pagination|popup|promo\w*|recommend\w*|related|replies|reply|responses|search|share|
    sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|subscription|taboola|toolbar|topbar|widgets?""", re.I | re.X)
# Words that may stand beside a mark in one name, as in "site-footer" or "related-posts". Any other
# word makes the name one of a topic, as in "market-share" or "related-work".
BESIDE_MARKS = re.compile(r"""\d*|area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|inner|items?|js|left|
    links?|list|main|overlay|page|panel|posts?|primary|right|secondary|section|site|slot|stories|thread|top|unit|wrap|wrapper""", re.I | re.X)
# Headings often take their id from their words, and paragraphs are an article's own.
NEVER_MARKED = set("html h1 h2 h3 h4 h5 h6 p".split())
# Marks of parts that often hold articles of their own, such as comments and teasers.
OTHER_ARTICLES = re.compile(r"comment|disqus|repl(?:y|ies)|responses|related|recommend|outbrain|taboola|promo|sponsor", re.I)
# Elements that start and end a block of text.
BLOCKS = set("""address article blockquote body caption center dd details dir div dl dt figcaption figure h1 h2 h3 h4 h5
    h6 header hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
SPACES = {"br", "td", "th", "wbr"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article body div main section table ul ol header".split())
# An opened element ends these when they are still open right inside the same parent.
ENDS_OPEN = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}} | {name: {"p"} for name in BLOCKS - {"li", "dt", "dd", "tr", "html", "body", "caption", "tbody", "thead", "tfoot"}}

# Scores where nothing was learnt, and how far learnt ones may go.
WORD, TAG = 1.0, -0.2
LABELLED_PAGES = 4_000

_pieces = re.compile(r"""
    <!--.*?(?:--!?>|\Z)
    | <(script|style|textarea|title|xmp|noembed|noframes)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)
    | <[!?][^>]*>
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>
    | ([^<]+|<)""", re.I | re.S | re.X)
_named = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_hidden = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _left_out(name: str, attributes: str, inside: list[str]) -> bool:
    """Whether an element is left out of the text whatever it holds."""
    if name in LEFT_OUT or name in LEFT_OUT_INLINE or name == "header" and not {"article", "main"} & set(inside):
        return True
    return bool(attributes) and name not in ("html", "body", "article", "main") and bool(_hidden.search(attributes))


def _is_mark(name: str) -> bool:
    """Whether a class, id or role, taken as a whole, names a part that is no article."""
    parts = re.split("[-_]+", name)
    return any(map(MARKS.fullmatch, parts)) and all(MARKS.fullmatch(part) or BESIDE_MARKS.fullmatch(part) for part in parts)


def _marks(name: str, attributes: str) -> str:
    """The class, id and role of an element if they say that it is no part of an article."""
    if not attributes or name in NEVER_MARKED or name in ("body", "article", "main") and "comment" not in attributes.lower():
        return ""
    said = " ".join(a or b or c for a, b, c in _named.findall(attributes))
    return said if any(map(_is_mark, said.split())) else ""


def _gap(name: str) -> str:
    """The item that stands for an element left out; only some end the block of text around them."""
    return "left out" if name in BLOCKS or name in LEFT_OUT else "left out inline"


def page_items(page: str) -> list[tuple[str, str, int]]:
    """The words and tags of a page that may belong to its article, in order.

    Items are ``(feature, text, words)``. Tags have no words; a text that starts a new
    block follows an item whose feature names a block tag.
    """
    items: list[tuple[str, str, int]] = []
    # Words outside of links before each item: menus and lists of teasers have few.
    plain = [0]
    open_elements: list[str] = []
    left_out: Optional[int] = None
    # Marked elements as [first item, item after the last, marks]; those still open by depth.
    marked: list[list] = []
    open_marked: list[tuple[int, list]] = []
    article: Optional[int] = None

    def add(feature: str, text: str = "", words: int = 0) -> None:
        items.append((feature, text, words))
        plain.append(plain[-1] + (words if words and "a" not in open_elements else 0))

    def close(depth: int) -> None:
        while open_marked and open_marked[-1][0] >= depth:
            open_marked.pop()[1][1] = len(items)

    for match in _pieces.finditer(page):
        end, name, attributes, text = match.group(2, 3, 4, 5)
        if text is not None:
            if left_out is None:
                container = next((e for e in reversed(open_elements) if e in CONTAINERS), "body")
                decoded = html.unescape(text)
                add(f"word {container}", decoded, len(decoded.split()))
            continue
        if name is None:
            continue
        name = name.lower()
        if end:
            if name in open_elements:
                at = len(open_elements) - 1 - open_elements[::-1].index(name)
                del open_elements[at:]
                close(at + 1)
                if left_out is not None and at <= left_out:
                    left_out = None
                    add(_gap(name))
                elif left_out is None and "math" not in open_elements:
                    add(f"tag {name}")
                close(at)
                continue
        else:
            ended = ENDS_OPEN.get(name, ())
            while open_elements and open_elements[-1] in ended and (left_out is None or len(open_elements) - 1 > left_out):
                open_elements.pop()
                close(len(open_elements))
            if name not in VOID and not attributes.endswith("/"):
                if left_out is None and _left_out(name, attributes, open_elements):
                    left_out = len(open_elements)
                    add(_gap(name))
                elif left_out is None:
                    marks = _marks(name, attributes)
                    if marks:
                        marked.append([len(items), 0, marks])
                        open_marked.append((len(open_elements), marked[-1]))
                    elif article is None and name in ("article", "main"):
                        article = len(items)
                open_elements.append(name)
        # The tags of a formula say nothing about where its text belongs.
        if left_out is None and "math" not in open_elements:
            add(f"tag {name}")
    close(0)

    kept, at = [], 0
    for first, after, marks in marked:
        if first < at:
            continue
        holds = article is not None and first <= article < after
        most = 2 * (plain[after] - plain[first]) > plain[-1]
        if holds and most if OTHER_ARTICLES.search(marks) else holds or article is None and most:
            continue
        kept += items[at:first]
        kept.append(("left out", "", 0))
        at = after
    return kept + items[at:]


def _best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, the longest of equals."""
    best, run = (0.0, 0, 0, 0), 0.0
    start = 0
    for at, score in enumerate(scores):
        if run < 0:
            run, start = 0.0, at
        run += score
        if (run, at + 1 - start) > best[:2]:
            best = (run, at + 1 - start, start, at + 1)
    return best[2:]


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of text in the best-scoring part of a page."""
    items = page_items(page)
    scores = [words * weights.get(feature, WORD) if feature.startswith("word") else 0.0 if feature.startswith("left out") else
              weights.get(feature, TAG) for feature, _, words in items]
    start, end = _best_run(scores)
    blocks, block = [], []
    for feature, text, _ in items[start:end]:
        name = feature.partition(" ")[2]
        if feature.startswith("word"):
            block.append(text)
        elif name in SPACES:
            block.append(" ")
        elif name in BLOCKS or feature == "left out":
            blocks.append(block)
            block = []
    blocks.append(block)
    joined = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature lies inside and outside of the known main text."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for page, known in zip(texts_of(batch.column(0)), texts_of(batch.column(1))):
            known = "".join(known.split())
            items = page_items(page)
            inside = [words > 0 and "".join(text.split()) in known for _, text, words in items]
            if not any(inside):
                continue
            first, last = inside.index(True), len(inside) - 1 - inside[::-1].index(True)
            # The tags right around the text, up to the next container, are part of it.
            while first and items[first - 1][0].startswith("tag") and items[first - 1][0][4:] not in CONTAINERS:
                first -= 1
            while last + 1 < len(items) and items[last + 1][0].startswith("tag") and items[last + 1][0][4:] not in CONTAINERS:
                last += 1
            for at, ((feature, _, words), own) in enumerate(zip(items, inside)):
                own = own if words else first <= at <= last
                counts.setdefault(feature, np.zeros(2))[0 if own else 1] += max(1, words)
    yield pa.RecordBatch.from_pydict({
        "feature": pa.array(list(counts), type=pa.string()),
        "inside": pa.array([float(c[0]) for c in counts.values()], type=pa.float64()),
        "outside": pa.array([float(c[1]) for c in counts.values()], type=pa.float64())})


def learn_weights(labelled: DataFrame, page: str, text: str) -> dict[str, float]:
    """Weights of words by container and of tags, from pages whose main ``text`` is known.

    Log-odds of lying inside the text. Words go from -WORD to WORD; tags are always
    negative, but cost so little inside articles that a one-word paragraph pays for its own.
    """
    counts = labelled.select(page, text).mapInArrow(_count_features, "feature string, inside double, outside double")
    # Names of elements come from the pages, so only frequent ones are brought back.
    sums = counts.groupBy("feature").agg(F.sum("inside"), F.sum("outside")).where("sum(inside) + sum(outside) >= 20")
    weights = {}
    for feature, inside, outside in sums.orderBy(F.desc("sum(inside)"), "feature").limit(1000).collect():
        odds = float(np.log((inside + 1) / (outside + 1)))
        weights[feature] = float(np.clip(odds, -WORD, WORD)) if feature.startswith("word") else float(np.clip(odds, -3, -0.05))
    return weights


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of each page."""
    return once(lambda pages: pa.array([main_text(p, weights) for p in texts_of(pages)], type=pa.string()), "string")(page)
