"""Parse a web page into lines of text with the standard library's event-based HTML parser.

A line is the text between two block boundaries, regardless of line wrapping in the source. No DOM
tree is built: each block element is stored only as the range of lines it contains.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Structural containers, and the full set of elements that start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hr li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Elements with no content, and elements whose content is not visible prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Minimum length for a paragraph to count as body text rather than a byline or a date.
PARAGRAPH_CHARACTERS = 80

# Classes that describe a post's topic or a page's state rather than the element's purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_NAME_WORDS = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_NUMBER = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """An element spanning lines ``start:end``. ``parent`` is the index of its enclosing block."""

    tag: str
    name: str
    parent: int
    start: int
    end: int = 0
    furniture: bool = False
    unseen: bool = False


@dataclass
class Line:
    """A line of text with its link character count, tag count and block index."""

    text: str
    linked: int
    tags: int
    block: int


class Page(HTMLParser):
    """A page parsed into its ``title``, ``lines`` and ``blocks``. Block 0 is the page root."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self.blocks = [Element("body", "", 0, 0)]
        self._open = [self.blocks[0]]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._block = self._linked = self._tags = 0
        self._article_begun = False
        # Truncate character references: int() rejects huge ones, and 8 digits exceed any code point.
        self.feed(
            _LONG_NUMBER.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
        )
        # Do not flush a truncated trailing tag or comment as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most forms."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while self.blocks[self._block].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if not self._open[-1].unseen:
                self._end_line()
        elif tag == "a" and self._open[-1].tag == "a":
            self._pop()
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._linked += len(data.strip())
        elif self._open[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(
            tag, attributes.get("class", ""), self._block, len(self.lines)
        )
        element.furniture = self._furniture_by_tag(tag)
        element.unseen = self._open[-1].unseen or tag in SKIPPED_TAGS
        if attributes and tag not in ("html", "body"):
            element.furniture |= self._furniture_by_name(tag, attributes)
            hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            )
            element.unseen |= bool(hidden) or (
                element.furniture and tag not in BLOCK_TAGS
            )
        if tag in BLOCK_TAGS:
            self._block = len(self.blocks)
            self.blocks.append(element)
        self._open.append(element)
        self._depths[tag] += 1

    def _furniture_by_tag(self, tag: str) -> bool:
        """Return whether the tag marks the element as boilerplate.

        An ``<article>`` nested in an article's body text is treated as a user comment. Section
        headers within an article count as content.
        """
        if tag == "article":
            return self._article_begun
        is_section_header = (
            tag == "header" and self.blocks[self._block].tag == "section"
        )
        return tag in BOILERPLATE_TAGS and not (
            is_section_header and self._depths["article"]
        )

    def _furniture_by_name(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the class, role or id marks the element as boilerplate.

        Classes inside code are ignored because they only control syntax highlighting. A heading's
        id must match in full because it is usually a slug of the heading text.
        """
        if self._depths["pre"] or self._depths["code"]:
            return False
        classes = _DESCRIPTIVE_CLASS.sub("", attributes.get("class", ""))
        names = f"{classes} {attributes.get('role', '')}"
        element_id = attributes.get("id", "")
        if tag in HEADINGS:
            words = {
                element_id.lower(),
                *map(str.lower, _NAME_WORDS.findall(names)),
            } - {"header"}
        else:
            words = map(str.lower, _NAME_WORDS.findall(f"{names} {element_id}"))
        return not BOILERPLATE_WORDS.isdisjoint(words)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if depth := self._depths[tag]:
            while self._depths[tag] == depth:
                self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            if not element.unseen:
                self._end_line()
            self._block, element.end = element.parent, len(self.lines)
            self._article_begun &= self._depths["article"] > 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, min(self._linked, len(text)), self._tags, self._block)
            )
            self._tags = 0
            if self._depths["article"] == 1 and not self._depths["header"]:
                is_paragraph = self.blocks[self._block].tag == "p"
                self._article_begun |= (
                    is_paragraph and len(text) >= PARAGRAPH_CHARACTERS
                )
        self._pieces, self._linked = [], 0
