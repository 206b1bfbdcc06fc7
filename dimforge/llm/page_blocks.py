"""The text blocks of a web page, and pages with known main text to learn from."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

_UNSEEN = frozenset("script style noscript template head title svg iframe object select textarea".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br img".split())
# An opening tag ends open elements of these kinds, up to the nearest element that may hold them.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile("<[a-zA-Z/!?]")


class Place:
    """An element's place in a page: what its tag and names add to those of the elements around it."""

    __slots__ = ("parent", "fresh", "near", "named", "score")

    def __init__(self, parent: Place | None, marks: tuple[str, ...], fresh: tuple[str, ...]) -> None:
        self.parent, self.fresh = parent, fresh
        # The two nearest marks, and the nearest name.
        self.near = (*marks[::-1], *(parent.near if parent else ()))[:2]
        self.named = next((mark for mark in reversed(marks) if mark[0] == "."), parent.named if parent else "")
        self.score: float | None = None

    def marks(self) -> Iterator[str]:
        """Every different mark of the element and those around it."""
        place = self
        while place:
            yield from place.fresh
            place = place.parent


class Block(NamedTuple):
    """A leaf block: its text, its place in the page, and how much of it is linked."""

    text: str
    place: Place
    linked: int


class BlockParser(HTMLParser):
    """Collects the leaf blocks of one page, whatever its tags leave open.

    The time is in proportion to the page's length: the open elements of each
    tag are known, so none has to be searched for.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.places = [Place(None, (), ())]
        # Per tag, and under "" for all that aren't inline, the depths of its open elements; and how often each mark is open.
        self.depths: dict[str, list[int]] = {"": []}
        self.marked: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.places[-1], self.linked))
        self.text, self.linked = [], 0

    def _nearest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element with one of ``tags``, -1 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=-1)

    def _open(self, tag: str, marks: tuple[str, ...]) -> None:
        for name in (tag,) if tag in _INLINE else (tag, ""):
            self.depths.setdefault(name, []).append(len(self.open))
        fresh = tuple(mark for mark in dict.fromkeys(marks) if not self.marked[mark])
        self.marked.update(marks)
        self.open.append((tag, marks))
        self.places.append(Place(self.places[-1], marks, fresh) if marks else self.places[-1])

    def _close_from(self, depth: int) -> None:
        for tag, marks in reversed(self.open[depth:]):
            for name in (tag,) if tag in _INLINE else (tag, ""):
                self.depths[name].pop()
            self.marked.subtract(marks)
        del self.open[depth:], self.places[depth + 1:]

    def _end_head(self) -> None:
        """Close a head whose end tag was left out."""
        depth = self._nearest(("head",))
        if depth >= 0:
            self._close_from(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in _IN_HEAD and self.open and self.open[-1][0] == "head":
            self._end_head()
        if tag in _INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self._end_block()
            ends, within = _ENDS.get(tag, ({"p"}, {"article", "body", "div", "td", "section"}))
            depth = self._nearest(ends)
            if depth > self._nearest(within):
                self._close_from(depth)
        if tag in _VOID:
            return
        marks = () if tag in _INLINE else (tag,)
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                marks += tuple("." + word.lower() for word in _NAMES.findall(value))
            elif name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", ""):
                marks += (".hidden",)
        self._open(tag, marks)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        depth = self._nearest((tag,))
        # An inline element can't end outside of the block that it is in.
        if depth >= 0 and (tag not in _INLINE or depth > self._nearest(("",))):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if self._nearest(_UNSEEN) < 0:
            self.text.append(data)
            if self.depths.get("a"):
                self.linked += len(data)


def _without_open_end(html: str) -> str:
    """The page up to a comment or tag that never ends, which hides all that follows.

    Within a script or style, the start of a comment has no meaning.
    """
    lower = html.lower() if len(html.lower()) == len(html) else html
    at = html.rfind("-->") + 3 if "-->" in html else 0
    while (start := html.find("<!--", at)) >= 0:
        raw = next((tag for tag in ("script", "style")
                    if lower.rfind("<" + tag, at, start) > lower.rfind("</" + tag, at, start)), None)
        if raw is None:
            html = html[:start]
            break
        at = lower.find("</" + raw, start)
        if at < 0:
            break
    cut = _TAG_START.search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in their order."""
    parser = BlockParser()
    parser.feed(_without_open_end(html))
    parser.close()
    parser._end_block()
    return parser.blocks


# Parts around an article: the tags and names that sites give them, and what they hold.
_AROUND = {
    "menu": ("nav ul div", "nav navigation menu navbar breadcrumb breadcrumbs toc pagination tabs", "links"),
    "header": ("header div", "header masthead topbar banner logo branding toolbar", "short"),
    "footer": ("footer div", "footer copyright colophon legal bottom credits", "short"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended trending popular more archive", "links"),
    "notice": ("div section p", "notice cookie consent gdpr alert warning popup modal overlay disclaimer", "prose"),
    "advert": ("div aside ins p", "ad ads advert advertisement sponsor sponsored promo promotion banner", "prose"),
    "form": ("form", "form subscribe newsletter login signup search contact register", "short"),
    "comments": ("div section ol", "comments comment replies reply discussion responses disqus respond", "prose"),
    "share": ("div ul", "share social sharing follow buttons tags", "links"),
}
_ARTICLE = ("article main div section td", "article post content entry story main body text page single")
_PLAIN = "div section span td p".split()


class _Writer:
    """Writes one page at random and notes which blocks are its main text."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.main: set[str] = set()

    def words(self, least: int, most: int) -> str:
        pick = self.random
        return " ".join("".join(pick.choices("aeioubcdlmnprstvéñüß", k=pick.randint(1, 9)))
                        for _ in range(pick.randint(least, most)))

    def sentences(self, most: int) -> str:
        count = self.random.randint(1, most)
        return " ".join(self.words(2, 18).capitalize() + self.random.choice("....!?") for _ in range(count))

    def opened(self, tags: str, names: str, named: float) -> tuple[str, str]:
        pick = self.random
        tag = pick.choice(tags.split())
        if tag in _PLAIN or pick.random() < named:
            names = names.split()
            name = pick.choice("-_ ").join(pick.sample(names, pick.randint(1, min(2, len(names)))))
            return f'<{tag} {pick.choice(("class", "class", "id"))}="{name}">', f"</{tag}>"
        return f"<{tag}>", f"</{tag}>"

    def around(self, kind: str) -> str:
        tags, names, holds = _AROUND[kind]
        pick = self.random
        # Most sites call a part what it is.
        start, end = self.opened(tags, kind if pick.random() < 0.5 else names, 0.4)
        if kind in ("header", "footer", "sidebar") and pick.random() < 0.3:
            holds = "prose"
        if holds == "links":
            inner = "".join(f'<li><a href="/">{self.words(1, 4)}</a></li>' for _ in range(pick.randint(2, 8)))
            inner = inner if start.startswith(("<ul", "<ol")) else f"<ul>{inner}</ul>"
        elif holds == "short":
            # The name of the site often is a headline, too.
            shapes = ("h1", "h1", "h2", "p", "div") if kind == "header" else ("p", "div", "h1", "span", "label")
            inner = "".join(f"<{tag}>{pick.choice(('', '© ', '| '))}{self.words(1, 8)}</{tag}>"
                            for tag in pick.choices(shapes, k=pick.randint(1, 3)))
        else:
            # A paragraph can't hold other blocks.
            forms = ("{}",) if start.startswith("<p") else ("<p>{}</p>", "<div>{}</div>", "{}")
            inner = "".join(pick.choice(forms).format(self.sentences(3))
                            for _ in range(pick.randint(1, 3)))
        return start + inner + end

    def block(self, tag: str, text: str) -> str:
        self.main.add(text)
        return f"<{tag}>{escape(text)}" + ("" if tag in ("p", "li") and self.random.random() < 0.2 else f"</{tag}>")

    def article(self) -> str:
        pick = self.random
        parts = [self.block("h1", self.words(2, 10))] if pick.random() < 0.8 else []
        for _ in range(pick.randint(1, 9)):
            draw = pick.random()
            if draw < 0.7:
                parts.append(self.block("p", self.sentences(6)))
            elif draw < 0.78:
                parts.append(self.block(pick.choice(("h2", "h3")), self.words(1, 7)))
            elif draw < 0.84:
                parts.append("<ul>" + "".join(self.block("li", self.words(2, 12)) for _ in range(3)) + "</ul>")
            elif draw < 0.9:
                parts.append(self.block(pick.choice(("blockquote", "pre", "td", "figcaption")), self.sentences(2)))
            else:
                parts.append(self.around(pick.choice(("advert", "share", "sidebar", "form", "notice"))))
        if pick.random() < 0.25:
            parts.append(self.around("comments"))
        draw = pick.random()
        if draw < 0.25:
            # No element of its own, or none that tells what it is.
            return "".join(parts) if draw < 0.15 else "<div>" + "".join(parts) + "</div>"
        start, end = self.opened(*_ARTICLE, 0.3)
        return start + "".join(parts) + end

    def page(self) -> str:
        pick = self.random
        bare = pick.random() < 0.1
        before = pick.sample(("menu", "header", "notice", "advert", "form"), 0 if bare else pick.randint(1, 4))
        after = pick.sample(("comments", "sidebar", "share", "advert", "footer", "form"), 0 if bare else pick.randint(0, 5))
        parts = [*map(self.around, before), self.article(), *map(self.around, after)]
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_page(seed: int) -> tuple[list[Block], list[bool]]:
    """The blocks of a made-up page, and which of them are its main text."""
    writer = _Writer(seed)
    blocks = page_blocks(writer.page())
    return blocks, [block.text in writer.main for block in blocks]
