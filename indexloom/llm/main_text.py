"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, penalised for links. The node with the largest sum of child
densities contains the article. The lowest density on the path from the body to that node is the
threshold for including further blocks. Candidates come from the whole page; article elements and
headlines extend the top candidate or distinguish an article from a preceding notice.

Text marked up as boilerplate (menus, adverts, comments and so on) counts as link text and is never
returned. The same applies to comment threads after the article, which are detected by structure.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.llm import page_tree
from indexloom.llm.arrays import chunked_udf
from indexloom.llm.page_tree import Node

# Inside the article, a block with several links is a menu if its link density exceeds this value.
_MENU_LINK_DENSITY = 0.7
_PROSE_TAGS = page_tree.HEADINGS | {"p", "blockquote", "pre"}
# Tags for article content, as opposed to article containers. The empty tag denotes a text run.
_ARTICLE_PART_TAGS = _PROSE_TAGS | {
    "",
    "dd",
    "dl",
    "figure",
    "li",
    "ol",
    "table",
    "tbody",
    "ul",
}
# A text run up to this length may be a name or a date; a longer one is prose.
_MAX_BYLINE_CHARS = 80
_MIN_THREAD_POSTS = 3
# Minimum share of text and of density for a block under a headline to compete with a denser one.
_HEADED_BLOCK_RATIO = 0.25


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the article extracted from each page, and ``n_chars``, its code point count.

    Character references are decoded, and whitespace and block boundaries collapse to single
    spaces. A null, empty or boilerplate-only page yields an empty string. Ties in density sum are
    broken by document order. Time and memory are linear in page size, regardless of nesting depth.

    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives an empty result. Existing columns are kept unless an output column has the same name.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page or "") for page in chunk.to_pylist()], pa.string()
        )

    text = chunked_udf(extract_chunk, "string")(F.make_valid_utf8(html))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_main_text(html: str) -> str:
    """Extract the main text of one page."""
    content_nodes = [
        node for node in compute_node_densities(html) if not node.is_furniture
    ]
    selected = set().union(
        *(
            _expand_to_article(content_nodes, candidate)
            for candidate in _select_top_candidates(content_nodes)
        )
    )
    return " ".join(
        " ".join(
            "".join(node.text) for node in content_nodes if node in selected
        ).split()
    )


def compute_node_densities(html: str) -> list[Node]:
    """Parse a page and return its nodes with subtree counts, densities and density sums."""
    nodes = page_tree.parse(html)
    content_containers = set()
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.tags += node.tags
        if node.chars:
            node.parent.first_run = node.first_run or node
        if node.tag in ("h1", "main") or node in content_containers:
            content_containers.update([node, node.parent])

    body = nodes[0]
    for node in nodes[1:]:
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        if node.is_furniture and node.tag != "header" and node in content_containers:
            node.is_furniture = 2 * node.chars <= body.chars
        node.is_furniture |= node.parent.is_furniture
    if comments := set(_find_unlabelled_comments(nodes)) - content_containers:
        for node in nodes[1:]:
            node.is_furniture |= node in comments or node.parent.is_furniture
    for node in reversed(nodes[1:]):
        if node.is_furniture:
            node.link_chars, node.link_tags = node.chars, node.tags
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags

    page_link_density = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        if node.chars and not node.is_furniture:
            node.density = _composite_density(node, page_link_density)
            if node.parent:
                node.parent.density_sum += node.density
    return nodes


def _composite_density(node: Node, page_link_density: float) -> float:
    """Compute composite text density as in the paper, replacing zero counts in divisors with 1."""
    chars, tags = node.chars, node.tags or 1
    link_penalty = (
        chars / (chars - node.link_chars or 1) * node.link_chars
        + page_link_density * chars
    )
    text_to_link_ratio = chars / (node.link_chars or 1) * tags / (node.link_tags or 1)
    return (
        chars
        / tags
        * math.log(text_to_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


def _find_unlabelled_comments(nodes: list[Node]) -> Iterator[Node]:
    """Yield the posts and headings of comment threads that follow the article's first prose.

    A thread is several siblings with the same tag and first CSS class that either all start with
    a byline or are article elements nested in the main article.
    """
    content_nodes = [node for node in nodes if not node.is_furniture]
    start = next(
        (index for index, node in enumerate(content_nodes) if node.tag == "h1"), 0
    )
    first_prose = next(
        (
            node
            for node in content_nodes[start:]
            if _count_non_link_chars(node) > _MAX_BYLINE_CHARS
        ),
        None,
    )
    if first_prose is None:
        return
    article_nodes = {_enclosing_article(first_prose)} - {None}
    previous_sibling = {}
    for parent in content_nodes:
        if parent.parent in article_nodes:
            article_nodes.add(parent)
        if len(parent.children) < 2:
            continue
        children = [child for child in parent.children if child.chars]
        sibling_groups = defaultdict(list)
        previous_sibling.update(zip(children[1:], children))
        for child in children:
            sibling_groups[child.tag, child.css_class.partition(" ")[0]].append(child)
        for (tag, _), posts in sibling_groups.items():
            if (
                len(posts) < _MIN_THREAD_POSTS
                or posts[0].position <= first_prose.position
            ):
                continue
            if (
                tag == "article"
                and parent in article_nodes
                or all(map(_has_byline, posts))
            ):
                yield from posts
                heading = previous_sibling.get(posts[0]) or previous_sibling.get(parent)
                if heading and heading.tag in page_tree.HEADINGS:
                    yield heading


def _has_byline(node: Node) -> bool:
    """Check if a block starts with a short line holding a date or, except in list items, a link."""
    line = node.first_run
    if (
        line is None
        or node.tag in _PROSE_TAGS | {"tr"}
        or line.parent.tag in page_tree.HEADINGS
    ):
        return False
    has_attribution = (
        line.is_dated or node.tag != "li" and 2 * line.link_chars >= line.chars
    )
    return (
        has_attribution and line.chars <= _MAX_BYLINE_CHARS and line.chars < node.chars
    )


def _count_non_link_chars(node: Node) -> int:
    """Count the characters outside links in a text run; return 0 for an element."""
    return 0 if node.tag else node.chars - node.link_chars


def _select_top_candidates(content_nodes: list[Node]) -> list[Node]:
    """Select the node with the largest density sum and any close runner-up under a later headline.

    If there is such a runner-up, a top node with no leading heading or enclosing article element
    is treated as a notice and dropped.
    """
    best = _find_densest_node(content_nodes)
    headline = next((node for node in content_nodes if node.tag == "h1"), None)
    if headline is None:
        return [best]
    following_nodes = [
        node for node in content_nodes if node.position > headline.position
    ]
    runner_up = _find_densest_node(
        [*reversed(_path_to_body(headline)), *following_nodes]
    )
    if (
        runner_up is best
        or runner_up.density_sum
        < _HEADED_BLOCK_RATIO * (runner_up.density_sum + best.density_sum)
        or sum(map(_count_non_link_chars, following_nodes))
        < _HEADED_BLOCK_RATIO * sum(map(_count_non_link_chars, content_nodes))
    ):
        return [best]
    return (
        [best, runner_up]
        if _enclosing_article(best) or _starts_with_heading(best)
        else [runner_up]
    )


def _find_densest_node(nodes: list[Node]) -> Node:
    """Return the first node with the largest density sum, ranking link-only nodes last."""
    return max(nodes, key=lambda node: (node.chars > node.link_chars, node.density_sum))


def _starts_with_heading(node: Node) -> bool:
    return (
        node.first_run is not None and node.first_run.parent.tag in page_tree.HEADINGS
    )


def _expand_to_article(content_nodes: list[Node], candidate: Node) -> set[Node]:
    """Expand a candidate to all nodes whose text belongs to the same article."""
    threshold = min(node.density for node in _path_to_body(candidate))
    main_block = _enclosing_article(candidate) or _outermost_container(candidate)
    if main_block.chars <= main_block.link_chars:
        return set()

    selected = {main_block, *_find_related_blocks(content_nodes, main_block, threshold)}
    if headline_article := _find_headline_article(content_nodes, main_block):
        selected.add(headline_article)
    for node in content_nodes:
        if node.parent in selected and (
            node.density >= threshold or not _is_menu(node)
        ):
            selected.add(node)
    return selected


def _find_headline_article(content_nodes: list[Node], main_block: Node) -> Node | None:
    """Find the article element holding the headline (and any lead) of a main block without one.

    A short element is treated as a teaser and skipped if its headline is a link, or if the main
    block is an article with its own heading.
    """
    headlines = [node for node in content_nodes if node.tag == "h1"]
    preceding = [node for node in headlines if node.position < main_block.position]
    if not preceding or not (article := _enclosing_article(preceding[-1])):
        return None
    if (following := headlines[len(preceding) :]) and main_block in _path_to_body(
        following[0]
    ):
        return None
    is_short = article.chars < _HEADED_BLOCK_RATIO * (article.chars + main_block.chars)
    is_separate = (
        preceding[-1].link_chars
        or main_block.tag == "article"
        and _starts_with_heading(main_block)
    )
    return None if is_short and is_separate else article


def _outermost_container(node: Node) -> Node:
    """Return the outermost list, table or quotation containing a node, or the node itself."""
    while node.tag in _ARTICLE_PART_TAGS and node.parent.tag in _ARTICLE_PART_TAGS:
        node = node.parent
    return node


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _enclosing_article(node: Node) -> Node | None:
    return next(
        (ancestor for ancestor in _path_to_body(node) if ancestor.tag == "article"),
        None,
    )


def _is_menu(node: Node) -> bool:
    is_prose = node.tag in _PROSE_TAGS or node.parent.tag in _PROSE_TAGS
    return (
        not is_prose
        and node.link_tags > 1
        and node.link_chars > _MENU_LINK_DENSITY * node.chars
    )


def _find_related_blocks(
    content_nodes: list[Node], main_block: Node, threshold: float
) -> Iterator[Node]:
    """Yield the headline above the main block and the siblings that continue the article.

    A sibling must reach the density threshold. Headings and short paragraphs never do, so they are
    included if they share the main block's headline, or if the main block is itself only a content
    element such as a list.
    """
    if main_block.parent is None:
        return
    headline, header = _find_preceding_headline(content_nodes, main_block)
    if headline:
        yield headline
    has_sibling_header = (
        header is not None
        and header.parent is main_block.parent
        and main_block.parent is not content_nodes[0]
    )
    for node in main_block.parent.children:
        is_dense = node.density >= threshold
        is_headline = node.tag == "h1" and node.position < main_block.position
        if node.is_furniture or is_headline or not is_dense and _is_menu(node):
            continue
        follows_header = has_sibling_header and node.position > header.position
        if node.tag in _ARTICLE_PART_TAGS:
            is_prose = node.tag in _PROSE_TAGS or not node.tag
            is_continuation = (
                follows_header
                or main_block.tag in _ARTICLE_PART_TAGS
                or is_dense
                and is_prose
            )
        elif (node.tag, node.css_class) != (main_block.tag, main_block.css_class):
            is_continuation = False
        elif node.tag == "section" or node.css_class:
            is_continuation = is_dense or follows_header
        else:
            is_continuation = is_dense and follows_header
        if is_continuation:
            yield node


def _find_preceding_headline(
    content_nodes: list[Node], main_block: Node
) -> tuple[Node | None, Node | None]:
    """Find the preceding headline for a main block that has none of its own.

    Returns the headline and the outermost element that contains it but not the main block.
    """
    preceding = [
        node
        for node in content_nodes
        if node.tag == "h1" and node.position < main_block.position
    ]
    leading_tag = (main_block.first_run or main_block).parent.tag
    if (
        not preceding
        or preceding[-1].link_chars
        or main_block.tag == "article"
        or leading_tag == "h1"
    ):
        return None, None
    headline = preceding[-1]
    ancestors = set(_path_to_body(main_block))
    header = next(node for node in _path_to_body(headline) if node.parent in ancestors)
    is_site_header = (
        header.parent is content_nodes[0]
        or _is_menu(header)
        or leading_tag in page_tree.HEADINGS
    )
    return (
        (None, None)
        if header is not headline and is_site_header
        else (headline, header)
    )
