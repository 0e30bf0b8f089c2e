"""The main text of web pages, by composite text density.

A page is read into a tree of its block elements.  A block's density is its
characters per tag, lowered by the share of them that stands in links.  The
subtree whose children have the greatest sum of densities lies in the article.
The article is the outermost element around it that is marked as content, with
all its blocks but the menus: lists of links that no ``article`` element holds.
Parts beside that element belong to it too if they are a title or at least as
dense as the thinnest element on the path from the body.  On a page that marks
no content, all parts belong to it but those mostly of links.

A form with less than half of the page's text is left out; a form around the
whole page is not.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from wxlake.llm.words import pieces

#: What a tag holds after its name: quotes enclose a value only after an equals sign.
_INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>])(?:(?:/|{_INSIDE}(?<=[\s\"']/))>|{_INSIDE}>.*?(?:</\1\s*>|\Z))"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_INSIDE})(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements inside a line of text; every other element is a block.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words of a class, id or role, that never belong to an article.
_NOT_TEXT = set("head nav footer aside button select dialog menu".split())
_NOT_TEXT_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices "
    "alert popup modal overlay newsletter subscribe signup login search sidebar aside menu nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments reply replies respond disqus discussion related recommended share sharing social widget toolbar pagination".split()
)

#: Words that may stand beside those in the name of such an element within an article.
_PART_WORDS = set(
    "area bar block body bottom box button buttons container content footer form group header holder inner item items left link links list main "
    "module news page panel post posts primary right section secondary site slot text title top unit wrap wrapper".split()
)
#: Words that mark a part of a line as an advert.
_ADVERT_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo".split())

#: Words of a class, id or role that mark an element with the whole article.
_CONTENT_WORDS = set("article content entry main post story".split())


@dataclass
class _Block:
    tag: str
    parent: _Block | None
    skipped: bool = False
    in_article: bool = False
    is_content: bool = False
    in_content: bool = False
    depth: int = 0
    children: list[_Block] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    def density(self, link_share: float) -> float:
        """Characters per tag, lowered by links; 1 is added wherever a count may be 0."""
        if not self.chars:
            return 0.0
        plain = self.chars - self.link_chars
        base = math.log(self.chars * self.link_chars / (plain + 1) + link_share * self.chars + math.e)
        ratio = self.chars / (self.link_chars + 1) * (self.tags + 1) / (self.link_tags + 1)
        return self.chars / max(1, self.tags) * math.log(ratio + 1) / math.log(base + 1)


def _marks(attributes: str) -> tuple[list[set[str]], bool]:
    """The words of each class, id and role of an element, and whether it is hidden."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            names += [set(re.findall("[a-z]+", one)) for one in value.split()]
        elif name == "style":
            hidden |= bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
        hidden |= name == "hidden"
    return names, hidden


def _is_skipped(tag: str, names: list[set[str]], around: _Block) -> bool:
    """Whether an element never belongs to an article.

    Within an article, a name counts only if it says nothing else: ``related-posts`` does, ``related-work`` doesn't.
    """
    if tag in _NOT_TEXT or tag == "header" and not around.in_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    if around.in_content:
        outside = _NOT_TEXT_WORDS - {"discussion"}
        return any(words & outside and words <= outside | _PART_WORDS for words in names)
    return any(words & _NOT_TEXT_WORDS or "header" in words for words in names)


def _is_content(tag: str, names: list[set[str]]) -> bool:
    return tag in ("article", "main") or tag not in ("html", "body") and any(words & _CONTENT_WORDS for words in names)


def _read(page: str) -> tuple[_Block, list[tuple[_Block, str]]]:
    """The tree of blocks, and the page's stretches of text with the block each stands in."""
    root = _Block("", None)
    here, links, at = root, 0, 0
    texts: list[tuple[_Block, str]] = []
    line: list[str] = []
    muted: list[tuple[str, int]] = []  # open adverts within a line, and the depth of their blocks

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text and not here.skipped:
            texts.append((here, text))
            here.chars += len(text)

    for match in _TAG.finditer(page):
        if not muted:
            line.append(page[at : match.start()])
        if links and not here.skipped and not muted:
            here.link_chars += len(" ".join(html.unescape(page[at : match.start()]).split()))
        at = match.end()
        closing, tag, attributes = match[2], (match[3] or "").lower(), match[4] or ""
        if not tag:
            continue
        if tag in _INLINE:
            if muted or attributes and not closing:
                if closing:
                    last = max((i for i, (name, _) in enumerate(muted) if name == tag), default=len(muted))
                    del muted[last:]
                elif tag not in _EMPTY:
                    names, hidden = _marks(attributes)
                    if muted or hidden or any(words & _ADVERT_WORDS and words <= _ADVERT_WORDS | _PART_WORDS for words in names):
                        muted.append((tag, here.depth))
            if tag == "a":
                links = 0 if closing else 1
                here.link_tags += not closing
            continue
        end_line()
        if closing:
            block = here
            while block is not root and block.tag != tag:
                block = block.parent
            here = block.parent if block is not root else here
            while muted and muted[-1][1] > here.depth:
                muted.pop()
        elif tag not in _EMPTY:
            block = here
            while block.tag in _INLINE or block.tag in _SIBLINGS.get(tag, ()):
                block = block.parent
            names, hidden = _marks(attributes) if attributes else ([], False)
            here = _Block(tag, block, block.skipped or hidden or _is_skipped(tag, names, block), depth=block.depth + 1)
            here.in_article = block.in_article or tag in ("article", "main")
            here.is_content = _is_content(tag, names)
            here.in_content = block.in_content or here.is_content
            block.children.append(here)
        links = 0 if tag != "br" else links
    if not muted:
        line.append(page[at:])
    end_line()
    return root, texts


def _skip_forms(order: list[_Block]) -> None:
    """Leave out forms with less than half of the page's text (``order``: parents first)."""
    sizes = {id(block): block.chars for block in order}
    for block in reversed(order[1:]):
        sizes[id(block.parent)] += sizes[id(block)]
    for block in order[1:]:
        if block.parent.skipped or block.tag == "form" and 2 * sizes[id(block)] < sizes[id(order[0])]:
            block.skipped = True
            block.chars = block.link_chars = block.link_tags = 0


def _is_menu(block: _Block) -> bool:
    """Whether a list or division holds several links and hardly any other text."""
    return block.tag in ("ul", "ol", "dl", "div", "section", "table") and block.link_tags > 1 and 10 * block.link_chars >= 9 * block.chars


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one to a line, white space within them as one space."""
    root, texts = _read(page or "")
    if not texts:
        return ""
    order = [root]
    for block in order:
        order += block.children
    if any(block.tag == "form" for block in order):
        _skip_forms(order)
    for block in reversed(order):
        if block.parent:
            for name in ("chars", "link_chars", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
            block.parent.tags += block.tags + (not block.skipped)
    link_share = root.link_chars / max(1, root.chars)
    density = {id(b): b.density(link_share) for b in order}
    best = max(order, key=lambda b: sum(density[id(c)] for c in b.children) or density[id(b)] * (b.chars == root.chars))
    path, block = [], best
    while block:
        path.append(block)
        block = block.parent
    content = next((b for b in reversed(path) if b.is_content), None)
    least = min(density[id(b)] for b in path) if content else 0.0
    chosen = {id(best)}
    for block in path[1:]:
        chosen |= {id(c) for c in block.children if (density[id(c)] >= least or c.tag == "h1") and 2 * c.link_chars <= c.chars}
    on_path = {id(b) for b in path[1:]}
    chosen -= on_path
    menus: set[int] = set()
    if content:
        chosen.add(id(content))
        inner = next(b for b in path if b.is_content)
        held = {id(inner)} if inner is not content else set()
        for block in order[1:]:
            if block.tag == "article" or id(block.parent) in held:
                held.add(id(block))
            elif block is not best and id(block) not in on_path and _is_menu(block):
                menus.add(id(block))

    cut: set[int] = set()
    for block in order[1:]:  # parents first
        if block.skipped or id(block) in menus or id(block.parent) in cut:
            cut.add(id(block))
        elif id(block.parent) in chosen:
            chosen.add(id(block))
    # Text directly in an element around the article belongs to it.
    taken = (chosen | on_path) - cut
    return "\n".join(text for block, text in texts if id(block) in taken)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null or empty page
    has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [main_text(page) for page in piece.column("html").to_pylist()]
                yield piece.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string")
