"""The main text of web pages, by classifying text blocks in two passes.

The first pass decides blocks by length, link density and the share of stop
words, and leaves short ones open. The second gives each open block the label
of its nearest decided neighbours. Containers that a page names itself help
both passes: text in menus, footers and the like is not main text, and the
bounds of an article count as decided neighbours. What is named an advert, a
notice or a comment never is. Other names are believed unless the page's article,
or nearly all of its prose, lies inside: "widget" may name the whole page's layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from dnsight.llm.batches import map_rows

#: Frequent function words of the four languages the pages are written in.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he i in is it its not of on or she that the their
    they this to was we were which will with you
    aber als auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht
    oder sich sie sind und von war wie wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par
    pas plus pour que qui sa se son sont sur un une vous
    al como con del el ella ellos era esta este ha lo los las más no o para pero por se ser si sin su
    sus también y ya
    """.split()
)

#: A block is short below this many characters, and long texts need these shares of stop words.
SHORT = 70
LONG = 200
FEW_STOP_WORDS = 0.15
MANY_STOP_WORDS = 0.30
#: More of its characters inside links makes a block boilerplate. Articles link a lot within
#: sentences, so there only what is hardly more than links is left out.
LINK_DENSITY = 0.3
LINK_DENSITY_IN_ARTICLE = 0.8

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split()
)
#: Nothing in these elements is text to read.
SILENT_TAGS = frozenset(
    "audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split()
)
#: Page furniture, by element and by the words in class, id and role attributes. A form is taken
#: for named, since some pages lie in one as a whole.
FURNITURE_TAGS = frozenset("aside dialog footer menu nav".split())
FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer form legal login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo promotion related reply replies search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those that name something which never holds a page's own text.
COMMENT_WORDS = frozenset("comment comments disqus reply replies".split())
NOTICE_WORDS = frozenset("ad ads advert advertisement advertising consent cookie cookies sponsor sponsored".split())
#: With one of these, a name tells about the page and not what the element holds: "has-sidebar".
STATE_WORDS = frozenset("active closed disabled enabled has hidden is no off on open with without".split())
CONTENT_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of their kind closes if their own end tag is missing.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())

_NAME = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_SPACE = re.compile(r"\s+")

GOOD, BAD, OPEN = "good", "bad", "open"
#: What elements mean that may hold furniture.
WRAPPERS = ("comments", "furniture", "named")


class _Blocks(HTMLParser):
    """A page as blocks ``(text, characters in links, number of the wrapper, number of the content container)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, str]] = []  # tag and what it means: a wrapper's kind, silent, content, link or nothing
        self.depth = {"silent": 0, "content": 0, "link": 0, "comments": 0}
        # What may be furniture: the number of the one around it, and whether it surely is.
        self.wrappers: list[tuple[int, bool]] = [(0, False)]
        self.wrapper = 0
        self.cleared = {0}
        self.containers = 0
        self.content: dict[str, list[int]] = {"article": [], "main": []}  # the wrappers that articles lie in
        self.parts: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            inside = self.containers if self.depth["content"] else 0
            self.blocks.append((text, self.linked, self.wrapper, inside))
        self.parts, self.linked = [], 0

    def _meaning(self, tag: str, attributes: list) -> str:
        if tag in SILENT_TAGS:
            return "silent"
        if tag == "a":
            return "link"
        names = set()
        for name in " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower().split():
            words = _NAME.findall(name)
            if STATE_WORDS.isdisjoint(words):
                names |= FURNITURE_WORDS.intersection(words)
        if tag in ("html", "body"):
            return ""
        if tag != "main" and not COMMENT_WORDS.isdisjoint(names):
            return "comments"
        if tag in CONTENT_TAGS:
            return "" if self.depth["comments"] else "content"
        if tag in FURNITURE_TAGS or tag == "header" and not self.depth["content"] or not NOTICE_WORDS.isdisjoint(names):
            return "furniture"
        return "named" if names or tag == "form" else ""

    def _clear(self, wrapper: int) -> None:
        """Neither ``wrapper`` nor what lies around it is furniture."""
        while wrapper not in self.cleared:
            self.cleared.add(wrapper)
            wrapper = self.wrappers[wrapper][0]

    def _furniture(self, surely: bool) -> list[bool]:
        """For each wrapper whether it is or lies in furniture, of all kinds or of the sure ones."""
        found: list[bool] = []
        for at, (around, sure) in enumerate(self.wrappers):
            found.append(at not in self.cleared and (sure or not surely) or at > 0 and found[around])
        return found

    def _clear_content(self, within: list[int]) -> None:
        """Clear what articles lie in; further in than others, they are teasers."""
        depths = [0]
        for around, _ in self.wrappers[1:]:
            depths.append(depths[around] + 1)
        least = min(depths[wrapper] for wrapper in within)
        for wrapper in within:
            if depths[wrapper] == least:
                self._clear(wrapper)

    def _clear_prose(self) -> None:
        """Clear the wrappers that hold nearly all prose of a page without an article, from the outermost in."""
        furniture = self._furniture(surely=True)
        own = [0] * len(self.wrappers)
        for text, linked, wrapper, _ in self.blocks:
            if not furniture[wrapper] and _first_pass(text, linked, False, 0) == GOOD:
                own[wrapper] += len(text)
        held, inside = list(own), [[] for _ in own]
        for at in range(len(held) - 1, 0, -1):
            held[self.wrappers[at][0]] += held[at]
            inside[self.wrappers[at][0]].append(at)
        seen, next_in = own[0], inside[0]
        while next_in:
            most = max(next_in, key=held.__getitem__)
            if 4 * seen >= held[most]:
                return
            self._clear(most)
            seen += own[most]
            next_in.remove(most)
            next_in += inside[most]

    def judged(self) -> list[tuple[str, int, bool, int]]:
        """The blocks, each with whether it lies in furniture in place of its wrapper."""
        if within := self.content["article"] or self.content["main"]:
            self._clear_content(within)
        else:
            self._clear_prose()
        furniture = self._furniture(surely=False)
        return [(text, linked, furniture[wrapper], inside) for text, linked, wrapper, inside in self.blocks]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self._close()
        meaning = self._meaning(tag, attributes)
        self.open.append((tag, meaning))
        if meaning in WRAPPERS:
            self.wrappers.append((self.wrapper, meaning != "named"))
            self.wrapper = len(self.wrappers) - 1
        if meaning == "content":
            self.containers += not self.depth["content"]
            self.content[tag].append(self.wrapper)
        if meaning in self.depth:
            self.depth[meaning] += 1

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def _close(self) -> None:
        _, meaning = self.open.pop()
        if meaning in WRAPPERS:
            self.wrapper = self.wrappers[self.wrapper][0]
        if meaning in self.depth:
            self.depth[meaning] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # An end tag closes what is still open inside its element; a stray one closes
        # nothing, and an inline one doesn't reach out of its block.
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._close()
                return
            if tag not in BLOCK_TAGS and self.open[at][0] in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.depth["silent"]:
            self.parts.append(data)
            if self.depth["link"]:
                self.linked += len(data.strip())


def _first_pass(text: str, linked: int, furniture: bool, container: int) -> str:
    if furniture or linked > (LINK_DENSITY_IN_ARTICLE if container else LINK_DENSITY) * len(text):
        return BAD
    if len(text) < SHORT:
        return OPEN
    if container:
        return GOOD
    words = text.lower().split()
    share = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if share >= MANY_STOP_WORDS or share >= FEW_STOP_WORDS and len(text) >= LONG:
        return GOOD
    return OPEN if share >= FEW_STOP_WORDS else BAD


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none.

    A null or empty page has none. White space inside a block becomes one
    space. A tag cut off by the end of the page is dropped.
    """
    page = _Blocks()
    page.feed(_CUT_TAG.sub("", html or ""))
    page.close()
    page._end_block()
    blocks = page.judged()
    labels = [_first_pass(*block) for block in blocks]
    before, after = _nearest(blocks, labels), _nearest(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for (text, *_), label, (far, left), (way, right) in zip(blocks, labels, before, after):
        if label == OPEN:
            # Of two unlike neighbours the nearer one decides, and at equal distance the text is kept.
            label = left if far < way else right if way < far else GOOD if GOOD in (left, right) else BAD
        if label == GOOD:
            kept.append(text)
    return "\n".join(kept)


def _nearest(blocks: list, labels: list) -> list[tuple[int, str]]:
    """For each block the characters up to the last decided one before it, and that one's label."""
    found, distance, label, container = [], 0, BAD, 0
    for (text, _, _, inside), own in zip(blocks, labels):
        if inside and inside != container:
            distance, label = 0, GOOD  # the bound of an article
        elif container and not inside:
            distance, label = 0, BAD
        container = inside
        found.append((distance, label))
        distance += len(text)
        if own != OPEN and not (inside and own == BAD):
            distance, label = 0, own
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``, repeated rows included.

    ``text`` is empty where ``html`` is null or holds no main text; a null id
    or url is passed on. Other columns are ignored.
    """

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            yield page_id, url, main_text(html)

    return map_rows(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string")
