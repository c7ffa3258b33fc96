"""Text and markup features for classifying DOM nodes as main content or boilerplate."""

import math
import re
from dataclasses import replace
from itertools import pairwise

import numpy as np

from visitplan.llm.dom import HEADING_TAGS, Node

FEATURES = (
    "prose_share",
    "text",
    "length",
    "sentence",
    "paragraph",
    "item",
    "headline",
    "notice",
    "link_share",
    "in_furniture",
    "in_article",
    "beside_article",
    "beside_story",
    "content_name",
)

# Tags, roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright discussion disqus foot footer gdpr legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset("head header hdr".split())
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Class names such as has-sidebar describe the layout or the topic, not the element.
_LAYOUT_NAME = re.compile(
    r"(?<!\S)(?:has|with|no|category|tag)-\S*|-(?:with|has|and)-\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and suffixes around the keyword in compound names such as sitefooter or commentlist.
_NAME_AFFIX = re.compile(
    "^(?:left|main|page|right|site|sub|top|user)(?=..)"
    "|(?<=..)(?:area|bar|box|container|links|list|nav|section|slot|wrap|wrapper)$"
)
# Headings of comment and related-link sections, in English, German, French and Spanish.
_BOILERPLATE_TITLE = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user |no )?comments?|\d (?:responses?|replies|reply)"
    r"|leave a (?:comment|reply)|(?:related|popular|recent|more) (?:articles|posts|stories)"
    r"|you m(?:ay|ight) also like|most read|(?:leser)?kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*",
    re.IGNORECASE,
)
_MAX_TITLE_LENGTH = 40
_NOTICE = re.compile(
    r"©|all rights reserved|\bcookies\b|\bnewsletter\b|\bsubscribe\b|^advertisement|^sponsored"
)
_MAX_NOTICE_LENGTH = 300
_PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "html", "p", "pre"}
_TABLE_HEAD_TAGS = frozenset("th thead tr".split())
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
_SENTENCE_ENDS = tuple('.!?…。"”')


def extract_node_features(nodes: list[Node]) -> np.ndarray:
    """Return one row of `FEATURES` per node. *Prose* is text outside links and boilerplate."""
    chars = subtree_sums(nodes, [len(node.text) for node in nodes])
    link_chars = subtree_sums(nodes, [node.linked_chars for node in nodes])
    non_link_chars = [total - links for total, links in zip(chars, link_chars)]
    names = [
        _tokenize_names(node.names) if node.names else frozenset() for node in nodes
    ]
    boilerplate = _flag_boilerplate(nodes, names, non_link_chars)
    prose_chars = subtree_sums(
        nodes,
        [
            0 if skip else len(n.text) - n.linked_chars
            for n, skip in zip(nodes, boilerplate)
        ],
    )
    headline_counts = _count_headlines(nodes, prose_chars, link_chars)
    is_article = _flag_article_nodes(nodes, prose_chars, headline_counts)
    in_article = propagate_to_descendants(nodes, is_article)
    article_counts = subtree_sums(nodes, is_article)
    is_story = (
        [True] * len(nodes)
        if article_counts[0]
        else _flag_story_nodes(nodes, prose_chars, headline_counts)
    )
    in_story = propagate_to_descendants(nodes, is_story)
    story_counts = subtree_sums(nodes, is_story)
    outside_article = [
        article_counts[0] > 0 and not inside and not count
        for inside, count in zip(in_article, article_counts)
    ]
    # Outside a marked-up article, an element's prose only counts if it contains a headline.
    prose_shares = np.where(
        np.array(outside_article) & (np.array(headline_counts) == 0), 0, prose_chars
    ) / max(prose_chars[0], 1)

    rows = [
        (
            *(
                _element_features(prose_shares[i])
                if node.tag
                else _block_features(node, nodes)
            ),
            link_chars[i] / max(chars[i], 1),
            boilerplate[i],
            in_article[i] and not boilerplate[i],
            outside_article[i],
            not in_story[i] and not story_counts[i],
            not boilerplate[i] and not names[i].isdisjoint(_CONTENT_NAMES),
        )
        for i, node in enumerate(nodes)
    ]
    return np.array(rows, np.float32)


def strip_semantic_hints(nodes: list[Node]) -> list[Node]:
    """Return a copy of the nodes with landmark tags replaced by div and names and roles cleared."""
    landmarks = _BOILERPLATE_TAGS | {"article", "form", "header", "main"}
    tags = ("div" if node.tag in landmarks else node.tag for node in nodes)
    return [replace(node, tag=tag, names="", role="") for node, tag in zip(nodes, tags)]


def subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    """Sum the values over each node's subtree, including the node itself."""
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    result = list(flags)
    for index in range(1, len(nodes)):
        result[index] = result[index] or result[nodes[index].parent]
    return result


def _element_features(prose_share: float) -> tuple:
    return prose_share, 0, 0, 0, 0, 0, 0, 0


def _block_features(node: Node, nodes: list[Node]) -> tuple:
    text, tag = node.text, nodes[node.parent].tag
    length = min(math.log1p(len(text) / 20) / 3, 1.5)
    is_notice = len(text) < _MAX_NOTICE_LENGTH and bool(_NOTICE.search(text.lower()))
    is_sentence = text.endswith(_SENTENCE_ENDS)
    return (
        0,
        1,
        length,
        is_sentence,
        tag in _PARAGRAPH_TAGS,
        tag in _ITEM_TAGS,
        tag == "h1",
        is_notice,
    )


def _tokenize_names(names: str) -> frozenset[str]:
    words = [word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub(" ", names))]
    return frozenset([*words, *(_NAME_AFFIX.sub("", word) for word in words)])


def _is_article(node: Node) -> bool:
    return node.tag == "article" or node.role in ("article", "articlebody")


def _is_main(node: Node) -> bool:
    return "main" in (node.tag, node.role)


def _flag_boilerplate(
    nodes: list[Node], names: list[frozenset[str]], non_link_chars: list[int]
) -> list[bool]:
    """Flag nodes within boilerplate elements such as menus, adverts and comments.

    Exempts headers containing an article's own heading, its table headers and sections named
    after their heading. Forms and elements with boilerplate names are also exempt if they wrap
    both the headline and most of the page.
    """
    headline_counts = subtree_sums(
        nodes, [node.tag == "h1" or _is_main(node) for node in nodes]
    )
    in_content = propagate_to_descendants(
        nodes, [_is_article(node) or _is_main(node) for node in nodes]
    )
    in_article = propagate_to_descendants(nodes, list(map(_is_article, nodes)))
    titles = {
        n.parent: n.text
        for n in nodes
        if n.text and nodes[n.parent].tag in HEADING_TAGS
    }
    first_titles = {
        nodes[index].parent: title for index, title in reversed(titles.items())
    }
    section_nodes = _find_boilerplate_sections(nodes, titles, in_article)

    def is_boilerplate(index: int, node: Node) -> bool:
        if (
            node.tag in _BOILERPLATE_TAGS
            or node.role in _BOILERPLATE_ROLES
            or index in section_nodes
        ):
            return True
        if in_content[index] and node.tag in _TABLE_HEAD_TAGS:
            return False
        if in_article[index] and index in first_titles:
            is_slug = len(names[index]) > 1 and names[index] == _tokenize_names(
                first_titles[index]
            )
            if node.tag == "header" or node.tag == "section" and is_slug:
                return False
        if node.tag == "header" or not names[index].isdisjoint(_HEADER_NAMES):
            is_content = in_content[index] or not names[index].isdisjoint(
                _CONTENT_NAMES
            )
            return not (
                headline_counts[index]
                and (is_content or 2 * non_link_chars[index] > non_link_chars[0])
            )
        if node.tag == "form" or not names[index].isdisjoint(_BOILERPLATE_NAMES):
            return not (
                headline_counts[index] and 2 * non_link_chars[index] > non_link_chars[0]
            )
        return False

    flags = [
        is_boilerplate(i, n) if n.tag else i in section_nodes
        for i, n in enumerate(nodes)
    ]
    return propagate_to_descendants(nodes, flags)


def _find_boilerplate_sections(
    nodes: list[Node], titles: dict[int, str], in_article: list[bool]
) -> set[int]:
    """Return the indices of nodes in sections with a boilerplate heading such as "3 comments".

    A section is the heading and its siblings up to the next heading of equal or higher rank.
    Within an article, a heading directly followed by a paragraph is treated as content.
    """
    candidates = {
        index
        for index, title in titles.items()
        if len(title) <= _MAX_TITLE_LENGTH and _BOILERPLATE_TITLE.fullmatch(title)
    }
    children_by_parent: dict[int, list[int]] = {
        nodes[index].parent: [] for index in candidates
    }
    for index, node in enumerate(nodes) if children_by_parent else ():
        if node.parent in children_by_parent:
            children_by_parent[node.parent].append(index)

    section_nodes = set()
    for children in children_by_parent.values():
        section_level = None
        for index, next_index in pairwise([*children, children[-1]]):
            tag = nodes[index].tag
            if tag in HEADING_TAGS and (section_level is None or tag <= section_level):
                is_content = (
                    tag == "h1" or in_article[index] and nodes[next_index].tag == "p"
                )
                section_level = tag if index in candidates and not is_content else None
            if section_level:
                section_nodes.add(index)
    return section_nodes


def _count_headlines(
    nodes: list[Node], prose_chars: list[int], link_chars: list[int]
) -> list[int]:
    """Count headlines per subtree: h1 elements with prose, falling back to h2 if there are none.

    Headings surrounded only by links are treated as site or menu titles and excluded.
    """

    def is_headline(index: int, parent: int) -> bool:
        return prose_chars[index] > 0 and (
            prose_chars[parent] > prose_chars[index]
            or link_chars[parent] < prose_chars[index]
        )

    for tag in ("h1", "h2"):
        flags = [
            node.tag == tag and is_headline(i, node.parent)
            for i, node in enumerate(nodes)
        ]
        if any(flags):
            break
    return subtree_sums(nodes, flags)


def _flag_story_nodes(
    nodes: list[Node], prose_chars: list[int], headline_counts: list[int]
) -> list[bool]:
    """Flag the lowest common ancestor of a headline and the longest group of sibling paragraphs.

    Falls back to the root. Siblings with the same tag and names are flagged as continuations,
    unless the element is an unnamed div or td.
    """
    paragraph_chars = [0] * len(nodes)
    for node, size in zip(nodes[1:], prose_chars[1:]):
        paragraph_chars[node.parent] += (
            size if node.text or node.tag in _PARAGRAPH_TAGS else 0
        )
    index = paragraph_chars.index(max(paragraph_chars))
    while index and not headline_counts[index]:
        index = nodes[index].parent
    container = nodes[index]
    is_distinctive = bool(container.names) or container.tag not in ("div", "td")
    return [node is container or is_distinctive and node == container for node in nodes]


def _flag_article_nodes(
    nodes: list[Node], prose_chars: list[int], headline_counts: list[int]
) -> list[bool]:
    """Flag large article elements, falling back to main, if they contain enough of the prose.

    An element containing all of the page's headlines and a paragraph qualifies at any length.
    """
    paragraph_counts = subtree_sums(nodes, [node.tag == "p" for node in nodes])
    complete = [
        0 < n_headlines == headline_counts[0] and n_paragraphs > 0
        for n_headlines, n_paragraphs in zip(headline_counts, paragraph_counts)
    ]
    for predicate in (_is_article, _is_main):
        sizes = [
            size if predicate(node) else 0 for node, size in zip(nodes, prose_chars)
        ]
        max_size = max(sizes)
        titled = [
            size > 0 and is_complete for size, is_complete in zip(sizes, complete)
        ]
        if 4 * sum(sizes) > prose_chars[0] or any(titled):
            return [
                3 * size >= max_size or is_titled
                for size, is_titled in zip(sizes, titled)
            ]
    return [False] * len(nodes)
