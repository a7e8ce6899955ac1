"""Main text of web pages by tree scoring.

Paragraphs pass points for their length and commas to the elements around them.
An element's points are discounted by the share of its text that stands in
links.  The best container is kept with those siblings that carry text of the
same kind.  Menus, forms, adverts, comments and the like never take part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^\"'>]+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)[^>]*>"
    r"|<[!?/][^>]*>",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = set("iframe noembed noframes noscript script style textarea title xmp".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# A start tag closes the open elements of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
          "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("article aside blockquote body div dl html main ol section table td th ul".split())
NEVER_TEXT = set(
    "aside audio button canvas datalist dialog embed footer form head iframe input link map menu meta "
    "nav noscript object script select style svg template textarea title video".split()
)
NEVER_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "status toolbar".split()
)
# Words in class and id that mark what is not the article.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs byline comment "
    "comments commentlist consent cookie cookies copyright disclaimer discussion disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted promotion recommended related replies respond share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split()
)
# Words beside "header" that tell an article's own header from the page's.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SCORED = {"p", "pre", "blockquote", "td", "li", "dd"}


@dataclass(eq=False)
class Element:
    name: str
    parent: Element | None = None
    attributes: str = ""
    parts: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    letters: int = 0
    linked: int = 0
    commas: int = 0

    def link_share(self) -> float:
        return self.linked / self.letters if self.letters else 0.0


def parse(page: str) -> Element:
    """Element tree of a page; unclosed and stray tags are tolerated."""
    root = current = Element("html")
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            current.parts.append(page[at : found.start()])
        at = found.end()
        name = (found["name"] or found["name2"] or "").lower()
        if not name:
            continue
        if found["end"] or found["end2"]:
            opened = current
            while opened is not root and opened.name != name:
                opened = opened.parent
            if opened is not root:
                current = opened.parent
            continue
        if name in BLOCKS or name in CLOSES:
            current = _closed(current, CLOSES.get(name, set()) | {"p"} | (HEADINGS if name in HEADINGS else set()))
        child = Element(name, current, found["attributes"] or "")
        current.parts.append(child)
        if name in RAW_TEXT:
            end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            current = child
    if at < len(page):
        current.parts.append(page[at:])
    return root


def _closed(current: Element, names: set[str]) -> Element:
    """Where a new element goes after elements that it ends are closed."""
    place = opened = current
    while opened.parent is not None and (opened.name in names or opened.name not in SCOPES):
        if opened.name in names:
            place = opened.parent
        opened = opened.parent
    return place


def is_aside(element: Element, in_article: bool) -> bool:
    """Whether an element is a menu, form, advert, comment or the like."""
    if element.name in NEVER_TEXT or (element.name == "header" and not in_article):
        return True
    if not element.attributes or element.name in ("html", "body", "article", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(element.attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key == "role" and value.lower() in NEVER_ROLES:
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if key in ("class", "id"):
            for name in value.split():
                words = [word.lower() for word in NAME_WORD.findall(name)]
                if not {"has", "with", "no", "without"} & set(words) and ASIDE_WORDS & set(words):
                    return "header" not in words or not (in_article or ARTICLE_WORDS & set(words))
    return False


def prune(root: Element) -> list[Element]:
    """Drop asides and return the other elements, parents first."""
    kept, todo = [], [(root, False)]
    while todo:
        element, in_article = todo.pop()
        kept.append(element)
        in_article = in_article or element.name in ("article", "main")
        element.parts = [x for x in element.parts if isinstance(x, str) or not is_aside(x, in_article)]
        todo += [(x, in_article) for x in element.parts if isinstance(x, Element)]
    return kept


def score(elements: list[Element]) -> None:
    """Count each element's text and pass paragraphs' points to their ancestors."""
    for element in reversed(elements):
        own = [x for x in element.parts if isinstance(x, str)]
        element.letters += sum(len(x.strip()) for x in own)
        element.commas += sum(x.count(",") for x in own)
        if element.name == "a":
            element.linked = element.letters
        if element.parent is not None:
            element.parent.letters += element.letters
            element.parent.linked += element.linked
            element.parent.commas += element.commas
        direct = element.name not in SCORED and any(x.strip() for x in own) and element.name in BLOCKS
        if element.letters and (element.name in SCORED or direct) and element.name not in HEADINGS:
            points = 1 + element.commas + min(element.letters / 100, 3)
            above = element if direct else element.parent
            for share in (1, 2, 4):
                if above is not None:
                    above.points += points / share
                    above = above.parent
    for element in elements:
        element.points *= 1 - element.link_share()


def chosen_parts(elements: list[Element]) -> list[Element]:
    """The best container, or its parent's children that belong to it, in order."""
    best = max(elements, key=lambda x: x.points)
    around = best
    while around is not None:
        if around.name in ("article", "main"):
            return [around]
        around = around.parent
    if best.parent is None or best.name == "body":
        return [best]
    return [
        x for x in best.parent.parts
        if isinstance(x, Element) and (
            x is best or x.name in HEADINGS or x.points >= 0.2 * best.points
            or (x.name in SCORED and x.link_share() < 0.25)
        )
    ]


def text_blocks(element: Element) -> Iterator[str]:
    """Text of each block below ``element``, references decoded, spaces joined.

    Blocks that are nearly all links are left out, but not in an article, where they
    list sources.
    """
    whole = element.name in ("article", "main")
    inline: list[str] = []
    todo: list[Element | str | None] = [element]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            inline.append(part)
        elif part is None or part.name in BLOCKS:
            if text := " ".join(html.unescape("".join(inline)).split()):
                yield text
            inline = []
            if part is not None and (whole or part.name not in ("ul", "ol", "div", "table") or part.link_share() <= 0.8):
                todo += [None, *reversed(part.parts)]
        else:
            todo += [" "] if part.name == "br" else reversed(part.parts)
    if text := " ".join(html.unescape("".join(inline)).split()):
        yield text


def main_text(page: str | None) -> str:
    """The article of one page, a line for each block; empty if there is none."""
    if not page:
        return ""
    elements = prune(parse(page))
    score(elements)
    return "\n".join(block for part in chosen_parts(elements) for block in text_blocks(part))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null and empty html give an empty text.  Repeated rows stay, and other
    columns are left out.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long"
    )


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
