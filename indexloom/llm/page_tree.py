"""Parse HTML into a flat list of nodes in document order, using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline formatting elements, which are merged into the surrounding text run.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Void elements, plus the structural elements represented by the root node.
_SKIPPED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Class prefixes that describe the content, not the element: "has-sidebar" is not a sidebar.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Class suffixes that describe a state, not the element, as in "comments-open".
_STATE_WORDS = frozenset("closed disabled enabled open".split())
# Combined with one of these, "header" refers to the article header rather than the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Node:
    """An element, or a text run if ``tag`` is empty. Counts initially exclude descendants."""

    tag: str
    parent: "Node | None"
    position: int
    css_class: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    tags: int = 0
    is_dated: bool = False
    link_tags: int = 0
    chars: int = 0
    link_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    text: list[str] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)
    first_run: "Node | None" = None
    open_run: "Node | None" = None


def parse(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes, with the body first and parents before children."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.finish()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None, 0, tags=1)]
        self._open = self.nodes[:]
        self._open_tags = Counter()
        # Depth of the open element stack when the current link started, or 0 outside a link.
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SKIPPED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = dict(attrs)
        is_hidden = tag in _NON_CONTENT_TAGS
        is_boilerplate = tag in _BOILERPLATE_TAGS
        if attributes.keys() - {"href"}:
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            is_boilerplate |= self._is_named_furniture(tag, attributes)
        if tag == "header" and (self._open_tags["article"] or self._open_tags["main"]):
            is_boilerplate = False

        # An inline element only needs a node to exclude its text or to match the correct end tag.
        if tag in _INLINE_TAGS and not (
            is_hidden or is_boilerplate or self._open_tags[tag]
        ):
            if tag == "a" and "href" in attributes:
                run, self._link_depth = self._run(), len(self._open)
                run.tags, run.link_tags = run.tags + 1, run.link_tags + 1
            elif tag == "time":
                self._run().is_dated = True
            return
        if tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            while (
                open_tag := self._open[-1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close_last()
            self._open[-1].open_run = None
        parent = self._open[-1]
        css_class = attributes.get("class") or ""
        is_hidden |= parent.is_unseen
        node = Node(
            tag,
            parent,
            len(self.nodes),
            css_class,
            is_boilerplate,
            is_hidden,
            1 - is_hidden,
        )
        self.nodes.append(node)
        parent.children.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._close_last() != tag:
                pass
        elif tag == "p":
            self._open[-1].open_run = None

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        num_chars = len(data.strip())
        if parent.is_unseen or not (num_chars or parent.open_run):
            return
        run = self._run()
        run.text.append(data)
        run.chars += num_chars
        run.link_chars += num_chars if self._link_depth else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, like browsers, so unknown sections do not raise."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> None:
        """Flush trailing text, ignoring a truncated tag or comment at the end of the page."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()

    def _is_named_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        # Syntax highlighters use the "comment" class for code comments, which are not boilerplate.
        if self._open_tags["pre"]:
            return False
        # Ignore heading ids, which just repeat the heading text.
        keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        for name in " ".join(attributes.get(key) or "" for key in keys).split():
            parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
            if not parts or parts[0] in _MODIFIER_WORDS or parts[-1] in _STATE_WORDS:
                continue
            words = set(parts)
            if self._open_tags["article"] or words & _ARTICLE_WORDS:
                words.discard("header")
            if words & _BOILERPLATE_WORDS:
                return True
        return False

    def _run(self) -> Node:
        parent = self._open[-1]
        if parent.open_run is None:
            parent.open_run = Node("", parent, len(self.nodes))
            self.nodes.append(parent.open_run)
            parent.children.append(parent.open_run)
        return parent.open_run

    def _close_last(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
