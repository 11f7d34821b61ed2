"""The leaf blocks of a web page: stretches of text that no block element divides."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: Features are hashed to so many places.
PLACES = 1 << 14

#: A comment, a tag with its attributes, or other markup.  Nothing is tried twice, so
#: long pages take time in proportion to their length.
TAG = re.compile(r"""<!--(?:-?>|.*?-->|.*)
                   | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+)>
                   | <(?:[!?]|/(?=[^a-z]))[^>]*+>""", re.I | re.S | re.X)
#: A tag or comment that the page's end cuts off.
UNENDED = re.compile(r"<[a-z/!?].*", re.I | re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)

#: Elements whose content isn't text of the page.
SILENT = frozenset("script style template noscript iframe noembed noframes object title svg".split())
#: Elements that begin and end on lines of their own, or hold a control's text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td textarea tfoot th thead tr ul".split())
#: Elements that end when one of these begins, unless a container lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "optgroup": {"option", "optgroup"}}
#: Elements that say what a part of the page is for, like elements with a class or id.
TELLING = frozenset("article aside footer form header main nav section".split())
#: Attribute of labelled pages: whether an element belongs to the main text.
LABEL = "data-main"


@lru_cache(maxsize=1 << 16)
def place(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % PLACES


@lru_cache(maxsize=1 << 14)
def _names(value: str) -> frozenset[str]:
    """The lower-cased words of a class, id or role."""
    return frozenset(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value) if len(w) > 1)


class _Open(NamedTuple):
    """An open block element and the features of its path: of all elements on it,
    and of the innermost two that say what they are for."""

    tag: str
    path: frozenset[int]
    near: tuple[str, ...]
    outer: tuple[str, ...]
    label: bool


class Page:
    """``blocks``: (text, features, label) of each leaf block, in page order."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, list[int], bool]] = []
        self._open = [_Open("html", frozenset(), (), (), False)]
        self._count: dict[str, int] = {}
        self._text: list[str] = []
        self._link, self._linked = False, 0
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        """Walk through tags once.  What follows the last ">" is text, up to a tag
        that never ends."""
        at, last, endless = 0, html.rfind(">") + 1, set()
        while at < last and (tag := TAG.search(html, at, last)):
            self._add(html[at:tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if tag["close"]:
                self._end(name)
            elif name in SILENT:
                end = None if name in endless else re.compile(f"</{name}[^>]*+>", re.I).search(html, at)
                if end:
                    at = end.end()
                elif name in ("script", "style"):
                    return
                else:
                    endless.add(name)
            elif name:
                self._start(name, tag["attrs"])
        self._add(UNENDED.sub("", html[at:]))

    def _add(self, text: str) -> None:
        if text:
            self._text.append(unescape(text))
            self._linked += len(self._text[-1]) if self._link else 0

    def _start(self, tag: str, attrs: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._link = self._link and tag not in ("li", "p")
            last = self._open[-1].tag
            if last == "p" or tag in ENDED_BY.get(last, ()):
                self._leave()
                if tag == "tr" and self._open[-1].tag == "tr":
                    self._leave()
            self._enter(tag, {n.lower(): unescape(v.strip("\"'")) for n, v in ATTRIBUTE.findall(attrs)} if "=" in attrs else {})
        elif tag == "a":
            self._link = True
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif tag in BLOCKS:
            self._end_block()
            if self._count.get(tag):
                while self._leave() != tag:
                    pass

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        above = self._open[-1]
        names = frozenset().union(*(_names(value) for name, value in attrs.items() if name != LABEL))
        own = {place("in:" + tag) if tag not in ("html", "body") else place("any"), *(place("has:" + n) for n in names)}
        near, outer = above.near, above.outer
        if names or tag in TELLING:
            telling = ["near:" + tag, *("near has:" + n for n in names)]
            near, outer = tuple(telling), tuple("outer " + t for t in near)
        label = attrs[LABEL] == "yes" if LABEL in attrs else above.label
        self._open.append(_Open(tag, above.path if own <= above.path else above.path | own, near, outer, label))
        self._count[tag] = self._count.get(tag, 0) + 1

    def _leave(self) -> str:
        tag = self._open.pop().tag
        self._count[tag] -= 1
        return tag

    def _end_block(self) -> None:
        raw = "".join(self._text)
        text = " ".join(raw.split())
        if text:
            last = self._open[-1]
            shape = _shape(text, self._linked / len(raw))
            self.blocks.append((text, [*last.path, *map(place, [*last.near, *last.outer, "on:" + last.tag, *shape])], last.label))
        self._text, self._linked = [], 0


def _shape(text: str, linked: float) -> list[str]:
    """Features of a block's text: length, links, how it ends."""
    words = text.count(" ") + 1
    size, links, ends = words.bit_length(), round(linked * 3), text[-1] in ".!?…。！？:\"”»"
    found = ["any", f"size:{size}", f"links:{links}", f"ends:{ends}", f"size:{size} links:{links} ends:{ends}"]
    return found + [f"mark:{m}" for m in "©|·»" if m in text]
