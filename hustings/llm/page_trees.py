"""Parse web pages into trees of block elements, with one leaf per text block."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from enum import IntFlag
from html.parser import HTMLParser

import numpy as np

TEXT = "#text"
# Three pseudo-tags for nodes with no tag of their own, followed by HTML's block-level elements.
TAGS = f"""
    {TEXT} #page #inline address article aside blockquote body caption center dd details dialog
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend
    li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split()
_TAG_NUMBERS = {tag: tag_id for tag_id, tag in enumerate(TAGS)}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain body text: raw text, controls and embedded media.
_RAW_TEXT_TAGS = {"iframe", "script", "style", "textarea", "title"}
_CONTROL_TAGS = {"button", "noscript", "select", "template"}
_MEDIA_TAGS = {"audio", "canvas", "object", "svg", "video"}
_SKIPPED_TAGS = _RAW_TEXT_TAGS | _CONTROL_TAGS | _MEDIA_TAGS
_CONTROL_OR_MEDIA_PATTERN = re.compile(
    rf"<(/?)({'|'.join(sorted(_CONTROL_TAGS | _MEDIA_TAGS))})(?=[\s/>])(?![^<>]*/>)",
    re.IGNORECASE,
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes; any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}
# Keywords commonly used in the names of article and boilerplate elements.
_ARTICLE_WORDS = set("article body content entry main post prose story text".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo rail recommended related replies reply responses search share sharing side sidebar signup
    skip social sponsor sponsored subscribe toolbar topbar trending widget widgets""".split()
)
# Keywords that only describe position or shape, so they do not affect how a name is classified.
_LAYOUT_WORDS = set(
    """area bar block bottom box buttons col column container form global header inner item items
    left link links list mobile page panel posts primary right secondary section site slot top unit
    wrap wrapper""".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Hint(IntFlag):
    """An element's likely role, inferred from its attributes.

    A name is ``DOUBTFUL`` if only part of it suggests boilerplate, as in ``side-effects``.
    """

    ARTICLE = 1
    DOUBTFUL = 2
    FURNITURE = 4
    HIDDEN = 8


class PageTrees:
    """Nodes of a batch of pages in document order; the subtree of node ``n`` ends at ``ends[n]``.

    ``texts`` is empty for non-text nodes, and ``linked`` is the fraction of a leaf's text in links.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes, ends = [], []
        for html in pages:
            _TreeBuilder(nodes, ends).read(html or "")
        tags, hints, parents, depths, link_densities, self.texts = (
            zip(*nodes) if nodes else [()] * 6
        )
        self.tags, self.hints, self.parents, self.depths, self.ends = (
            np.array(column, np.int64)
            for column in (tags, hints, parents, depths, ends)
        )
        self.linked = np.array(link_densities, float)
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1

    def tagged(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes with any of the given tags."""
        return np.isin(self.tags, [_TAG_NUMBERS[tag] for tag in tags])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def per_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the sum of ``values`` over its entire page."""
        return self.below(values)[self.roots][self.pages]

    def joined(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined with newlines."""
        lines_by_page = [[] for _ in self.roots]
        leaves = np.flatnonzero(mask & self.tagged(TEXT))
        for leaf, page in zip(leaves.tolist(), self.pages[leaves].tolist()):
            lines_by_page[page].append(self.texts[leaf])
        return ["\n".join(lines) for lines in lines_by_page]


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page's nodes, closing unclosed elements as a browser would.

    An unclosed media element hides no text; an unclosed control hides only the rest of its block.
    """

    def __init__(self, nodes: list[tuple], ends: list[int]):
        super().__init__()
        self._nodes, self._ends = nodes, ends
        self._open: list[tuple[str, int]] = []
        self._open_tags = Counter()
        self._nested_inline = Counter()
        self._silent = Counter()
        self._unclosed: set[int] = set()
        self._tag_is_unclosed = self._in_control = False
        self._pieces: list[str] = []
        self._link_depth = self._linked = 0

    def read(self, html: str) -> None:
        self._unclosed = _find_unclosed_tags(html)
        self._push("#page", 0)
        self.feed(html)
        self.close()
        self._close("#page")

    def parse_starttag(self, i: int) -> int:
        """Check if the tag is unclosed by its offset, which ``handle_starttag`` does not receive."""
        self._tag_is_unclosed = len(self.rawdata) - i in self._unclosed
        return super().parse_starttag(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._tag_is_unclosed:
            self._in_control |= tag in _CONTROL_TAGS and not self._silent
        elif self._silent or tag in _SKIPPED_TAGS:
            self._silent[tag] += 1
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_text()
        elif tag in _TAG_NUMBERS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
            self._push(tag, 0 if tag in ("html", "body") else _attribute_hints(attrs))
        else:
            self._start_inline(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._silent[tag]:
            self._silent[tag] -= 1
            if not next(iter(self._silent.values())):
                self._silent.clear()
            return
        if self._silent and not self._open_tags[tag]:
            return
        self._silent.clear()
        if tag == "a":
            self._link_depth = 0
        if self._nested_inline[tag]:
            self._nested_inline[tag] -= 1
        elif self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not (self._silent or self._in_control) and (
            self._pieces or not data.isspace()
        ):
            self._pieces.append(data)
            if self._link_depth:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _start_inline(self, tag: str, attrs: list) -> None:
        """Add a node for an inline element only if it starts a block and looks like boilerplate."""
        hints = 0 if self._pieces else _attribute_hints(attrs)
        if hints >= Hint.FURNITURE:
            self._push(tag, hints)
        elif self._open_tags[tag]:
            self._nested_inline[tag] += 1
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)

    def _add(
        self, tag: str, hints: int, link_density: float = 0, text: str = ""
    ) -> None:
        parent = self._open[-1][1] if self._open else -1
        tag_id = _TAG_NUMBERS.get(tag, _TAG_NUMBERS["#inline"])
        self._nodes.append((tag_id, hints, parent, len(self._open), link_density, text))
        self._ends.append(len(self._nodes))

    def _push(self, tag: str, hints: int) -> None:
        self._end_text()
        self._add(tag, hints)
        self._open.append((tag, len(self._nodes) - 1))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._end_text()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._ends[node] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def _end_text(self) -> None:
        self._in_control = False
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                self._add(TEXT, 0, self._linked / len(raw_text), text)
            self._pieces, self._linked = [], 0


def _find_unclosed_tags(html: str) -> set[int]:
    """Return the start offsets of unclosed control and media tags, measured from the page's end."""
    offsets_by_tag = defaultdict(list)
    for match in _CONTROL_OR_MEDIA_PATTERN.finditer(html):
        offsets = offsets_by_tag[match[2].lower()]
        if match[1]:
            del offsets[-1:]
        else:
            offsets.append(len(html) - match.start())
    return {offset for offsets in offsets_by_tag.values() for offset in offsets}


def _attribute_hints(attrs: list[tuple[str, str | None]]) -> int:
    hints = 0
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            for token in (value or "").split():
                hints |= _name_hints(token)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            hints |= Hint.HIDDEN.value
    return hints & ~Hint.DOUBTFUL.value if hints >= Hint.FURNITURE else hints


def _name_hints(name: str) -> int:
    words = {word.lower() for word in _NAME_PARTS.findall(name)}
    hints = Hint.ARTICLE.value if words & _ARTICLE_WORDS else 0
    if not words & _BOILERPLATE_WORDS:
        return hints
    unknown_words = words - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _ARTICLE_WORDS
    return hints | (Hint.DOUBTFUL.value if unknown_words else Hint.FURNITURE.value)
