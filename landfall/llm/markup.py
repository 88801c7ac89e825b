"""The text blocks of an HTML page, with the branch of the page that each stands in.

Reads any text as a browser would: unclosed, misnested and truncated markup is
no error.  What the markup itself calls a menu, a footer, an advert or the like
is left out here; :mod:`landfall.llm.site_tree` judges the rest by comparing pages.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

import xxhash

#: A comment, an element whose content is no markup, a tag, or a declaration.  Each alternative
#: ends at the end of the page at the latest, so every character is read once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|xmp|iframe|noembed|noframes)(?=[\s/>]|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands apart from the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: An element that a new one of these ends, where the first is still open.
ENDED_BY = {
    "p": BLOCKS - {"button", "option", "select", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html", "head"},
    "li": frozenset({"li"}),
    "dd": frozenset({"dd", "dt"}),
    "dt": frozenset({"dd", "dt"}),
    "option": frozenset({"option"}),
    "td": frozenset({"td", "th", "tr"}),
    "th": frozenset({"td", "th", "tr"}),
    "tr": frozenset({"tr"}),
    "head": frozenset({"body"}),
}
#: What may enclose the main text by mistake or for layout, so an article inside is kept.
LAYOUT_TAGS = frozenset({"form", "header"})
LAYOUT_WORDS = frozenset("sidebar header masthead search login signin toolbar".split())
#: What never holds the main text.
ASIDE_TAGS = frozenset("nav aside footer menu dialog noscript template svg select button datalist object canvas audio video".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager footer cookie cookies consent gdpr notice popup modal newsletter subscribe subscription share sharing social related "
    "recommended comment comments reply replies respond disqus".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
MAIN_TAGS = frozenset({"article", "main"})
#: Page-wide elements, which are never judged as a whole.
PAGE_TAGS = frozenset({"html", "body"})

#: Elements nested more deeply are taken as siblings, as browsers do.
DEEPEST = 512

KEPT, LAYOUT, ASIDE = range(3)


#: An element is judged by what it holds up to so many levels below it.
LEVELS = 16


def style_hash(text: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


@dataclass
class Element:
    tag: str
    style: int  #: a hash of the tags and classes from the top of the page down to here
    above: tuple[int, ...]  #: this style and those of the elements around it, innermost first
    verdict: int
    main: bool
    children: list[str] = field(default_factory=list)


@dataclass
class Part:
    """What an element of some style holds: a block of text, or elements of some styles in order."""

    above: tuple[int, ...]
    content: int
    chars: int
    main: bool = False


@dataclass
class Page:
    texts: list[str] = field(default_factory=list)
    parts: list[Part] = field(default_factory=list)


def _verdict(tag: str, named: dict[str, str], above: Element | None) -> tuple[int, bool]:
    """Whether the markup leaves an element out, and whether it holds main text."""
    before, inside = (above.verdict, above.main) if above else (KEPT, False)
    words = {w.lower() for name in ("class", "id") for w in WORD.findall(named.get(name, ""))}
    role = named.get("role", "").lower()
    if before == ASIDE or tag in ASIDE_TAGS or role in ASIDE_ROLES or (tag not in PAGE_TAGS and words & ASIDE_WORDS):
        return ASIDE, False
    if tag in MAIN_TAGS or role == "main" or named.get("itemprop", "").lower() == "articlebody":
        return KEPT, True
    if tag == "form" or (not inside and tag not in PAGE_TAGS and (tag in LAYOUT_TAGS or words & LAYOUT_WORDS)):
        return LAYOUT, False
    return before, inside


def read_page(html: str | None, removed: Collection[int] = ()) -> Page:
    """The text blocks of a page in order (null: none), and the parts that other pages may share.

    Inside a block white space is one space, and character references are decoded.
    Elements of a style in ``removed`` are left out.  An element that the markup
    declares main text is one part, whatever it holds.
    """
    page, stack, held = Page(), [], []

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            page.texts.append(text)
            owner = next((e for e in reversed(stack) if e.tag in BLOCKS), None)
            if owner and owner.above and not owner.main:
                page.parts.append(Part(owner.above, style_hash(text), len(text)))

    def leave(depth: int) -> None:
        if any(e.tag in BLOCKS for e in stack[depth:]):
            close_block()
        while len(stack) > depth:
            element = stack.pop()
            if element.children and element.above and not element.verdict and not element.main:
                page.parts.append(Part(element.above, style_hash(" ".join(element.children)), 1))

    def end(tag: str) -> None:
        """Close the innermost element of this tag; a tag of inline text closes no block."""
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag == tag:
                leave(depth)
            elif tag in BLOCKS or stack[depth].tag not in BLOCKS:
                continue
            break

    def begin(tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            open_block = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag in BLOCKS), None)
            if open_block is not None and tag in ENDED_BY.get(stack[open_block].tag, ()):
                leave(open_block)
            close_block()
        if len(stack) >= DEEPEST:
            leave(DEEPEST - 1)
        above = stack[-1] if stack else None
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        verdict, main = _verdict(tag, named, above)
        label = ".".join([tag, *sorted(named.get("class", "").split())])
        style, around = style_hash(f"{above.style if above else 0}/{label}"), above.above if above else ()
        if tag in BLOCKS and tag not in PAGE_TAGS:
            if above:
                above.children.append(label)
            around = (style, *around[: LEVELS - 1])
            if main and not (above and above.main):
                page.parts.append(Part(around, 0, 1, True))
            elif not main and style in removed:
                verdict = ASIDE
        stack.append(Element(tag, style, around, verdict, main))

    html, at = html or "", 0
    for found in MARKUP.finditer(html):
        if not (stack and stack[-1].verdict):
            held.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if found["end"]:
            end(tag)
        elif tag in VOID:
            held.append(" " * (tag == "br"))
            if tag == "hr":
                close_block()
        elif tag and not (tag == "svg" and found["attributes"].endswith("/")):
            begin(tag, found["attributes"])
    if not (stack and stack[-1].verdict):
        held.append(html[at:])
    leave(0)
    close_block()
    return page
