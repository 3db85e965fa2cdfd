"""Parse a web page into a sequence of leaf text blocks, with features derived from their ancestors and text."""

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

from newsloom.functions.text import shorten_entities

# Unclosed markup extends to the end of the page, as in a browser. No match fails late, so the scan takes linear time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Tags grouped by their role in text layout, following the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p", "pre", "dt", "caption", "figcaption"}
_LABELS = _HEADINGS | {"dt", "summary", "th", "td", "caption", "figcaption"}
# Maps each start tag to the open elements it implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Attributes whose values are treated as element names.
_NAME_ATTRIBUTES = frozenset(
    "class id role itemprop data-testid data-component data-role data-type".split()
)
# Keywords that sites commonly use to name page regions.
NAME_HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "frame": "header masthead banner topbar footer foot copyright contentinfo legal",
    "side": "sidebar side aside rail widget related recommended popular trending teaser complementary",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog newsletter subscribe signup login search",
    "advert": "ad ads adsby adv advert advertisement sponsor sponsored promo promotion share sharing social",
    "comment": "comment comments reply replies respond responses discussion feedback",
    "content": "article content main post entry story body text prose",
}
# Ambiguous keywords that could also be the topic of an article section.
TOPIC_WORDS = "discussion feedback responses related social legal search cookies consent promotion popular sharing"
# Prefixes and suffixes that make a name describe an element's state rather than its role: has-sidebar, ads-off.
LEADING_QUALIFIERS = "has with without no is show hide category cat tag topic theme"
TRAILING_QUALIFIERS = "open closed enabled disabled on off free"

_WORD_TO_HINT = {
    word: hint for hint, words in NAME_HINTS.items() for word in words.split()
}
# Long keywords also match as substrings, as in commentlist or advertising.
_STEM = re.compile(
    "advert|sponsor|adsby|comment(?!ary|ator)|sidebar|footer|header|navbar|breadcrumb|newsletter|dialog(?!ue)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LANDMARKS = frozenset(
    "article main nav header footer aside form dialog menu ul ol table blockquote figure".split()
)
_CONTAINERS = _LANDMARKS | {"section", "body", ""}
# Below this many non-link characters, a single notice or footer can make up most of a page's text.
_SHORT_PAGE_CHARS = 1200
_MIN_SENTENCE_LENGTH = 40
_BOX_TAGS = frozenset({"article", "div", "form", "li"})
_CONTENT_FEATURES = frozenset({"in:article", "in:main", "hint:content"})
_PROSE_FEATURES = _CONTENT_FEATURES | {
    "in:heading",
    "in:table",
    "in:blockquote",
    "in:ul",
    "in:ol",
    "in:figure",
}
_ADVERT_FEATURES = frozenset({"hint:advert"})
_CONTENT_ROOT_TAGS = ("article", "main")


@dataclass(eq=False, slots=True)
class _Element:
    """An open or closed DOM element. ``own`` holds its landmark and name features; ``marks`` adds inherited ones.

    A ``hint`` feature identifies the element's role, a ``mention`` only qualifies its name, a ``topic`` is ambiguous,
    and ``far`` denotes a wrapper around the article. ``doubted`` is the nearest element, itself or an ancestor, with
    a boilerplate feature.
    """

    tag: str
    parent: "_Element | None"
    own: frozenset[str]
    is_unseen: bool
    anchor: str = ""
    marks: frozenset[str] = frozenset()
    doubted: "_Element | None" = None
    prose: float = 0.0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    features: list[str]


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _name_features(name: str) -> set[str]:
    """Return the features of one name. Boilerplate keywords override content keywords, as in ``comment-body``."""
    words = _split_name(name)
    stems = [match[0] if (match := _STEM.search(word)) else word for word in words]
    hints = {word: _WORD_TO_HINT[word] for word in stems if word in _WORD_TO_HINT}
    boilerplate_hints = {
        word: hint for word, hint in hints.items() if hint != "content"
    }
    if not boilerplate_hints:
        return {"hint:content"} if hints else set()
    if (
        set(words[:-1]) & set(LEADING_QUALIFIERS.split())
        or words[-1] in TRAILING_QUALIFIERS.split()
    ):
        return {f"mention:{hint}" for hint in boilerplate_hints.values()}
    return {
        f"{'topic' if word in TOPIC_WORDS.split() else 'hint'}:{hint}"
        for word, hint in boilerplate_hints.items()
    }


@functools.lru_cache(maxsize=4096)
def _attribute_features(value: str) -> frozenset[str]:
    return frozenset().union(
        *map(_name_features, _ARTICLE_HEADER.sub("", value).split())
    )


def _parse_tag(tag: str, attributes: str) -> tuple[frozenset[str], str, bool]:
    """Return an element's name features, its id and whether it is hidden. A custom element's tag also counts as a name."""
    features = _attribute_features(tag if "-" in tag else "")
    element_id = ""
    is_hidden = False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        element_id = value if name == "id" else element_id
        # Skip heading ids and multi-word labels, which only repeat the text.
        if (
            name in _NAME_ATTRIBUTES
            and not (name == "id" and tag in _HEADINGS)
            or name == "aria-label"
            and " " not in value
        ):
            features |= _attribute_features(value)
        elif name.startswith("data-"):
            features |= _attribute_features(name) & _ADVERT_FEATURES
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return frozenset() if tag in ("html", "body") else features, element_id, is_hidden


@functools.lru_cache(maxsize=4096)
def _clutter(marks: frozenset[str]) -> frozenset[str]:
    """Return the features that indicate boilerplate, excluding ambiguous ``topic`` features."""
    return frozenset(
        feature
        for feature in marks - _PROSE_FEATURES
        if feature.startswith(("in:", "hint:"))
    )


@functools.lru_cache(maxsize=4096)
def _boilerplate_features(marks: frozenset[str]) -> frozenset[str]:
    """Return the features that may indicate boilerplate, including ambiguous ``topic`` features."""
    return _clutter(marks) | {
        feature for feature in marks if feature.startswith("topic:")
    }


class _BlockParser:
    """Parse HTML into (text, link density, enclosing block element) tuples, closing unclosed elements as browsers do."""

    def __init__(self):
        root = _Element("", None, frozenset(), False)
        self.elements = [root]
        self.open = [root]
        self.holders = [root]
        self.n_open = Counter()
        self.leaves: list[tuple[str, float, _Element]] = []
        self.parts: list[str] = []
        self.n_linked, self.has_text = 0, False

    def read(self, html: str) -> None:
        tokens = iter(_MARKUP.split(shorten_entities(html)))
        self.add_text(next(tokens))
        for _, slash, name, attributes, text in zip(*[tokens] * (_MARKUP.groups + 1)):
            if name and not slash:
                self.open_element(name.lower(), attributes)
            if name and (
                slash or attributes.endswith("/") and attributes[-2:-1] in " \"'"
            ):
                self.close_element(name.lower())
            if text:
                self.add_text(text)
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.leaves.append(
                (text, min(self.n_linked / len(text), 1), self.holders[-1])
            )
        self.parts, self.n_linked, self.has_text = [], 0, False

    def add_text(self, text: str) -> None:
        if not self.open[-1].is_unseen:
            self.parts.append(unescape(text))
            self.has_text |= not text.isspace()
            self.n_linked += len(self.parts[-1].strip()) if self.n_open["a"] else 0

    def open_element(self, tag: str, attributes: str) -> None:
        in_hidden_inline = self.open[-1].is_unseen and not self.holders[-1].is_unseen
        name_features, element_id, is_hidden = _parse_tag(tag, attributes)
        # As in a browser, treat unknown elements as inline when they appear in running text. The same applies to ads.
        in_text = self.has_text or self.holders[-1].tag in _PARAGRAPHS
        is_inline = (
            tag in _INLINE_TAGS
            and not name_features & _ADVERT_FEATURES
            or tag not in _BLOCK_TAGS
            and in_text
        )
        is_block = not (is_inline or tag in _INVISIBLE_TAGS or in_hidden_inline)
        if is_block:
            self.end_block()
            while (open_tag := self.holders[-1].tag) in (
                "p",
                "head",
            ) or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close_element(open_tag)
        if tag in _VOID_TAGS:
            return
        outer = self.open[-1]
        features = frozenset() if outer is self.holders[-1] else outer.own
        is_invisible = outer.is_unseen or tag in _INVISIBLE_TAGS
        if tag in _LANDMARKS:
            # Distinguish an article's header from the page header.
            features |= {
                (
                    "in:heading"
                    if tag == "header" and any(map(self.n_open.get, _CONTENT_ROOT_TAGS))
                    else f"in:{tag}"
                )
            }
        if not self.n_open["thead"]:
            features |= name_features
        element = _Element(
            tag, self.holders[-1], features, is_invisible or is_hidden, element_id
        )
        self.open.append(element)
        self.n_open[tag] += 1
        if is_block:
            self.holders.append(element)
            self.elements.append(element)

    def close_element(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_block()
        while self.n_open[tag]:
            element = self.open.pop()
            self.n_open[element.tag] -= 1
            if element is self.holders[-1]:
                self.end_block()
                self.holders.pop()
            if element.tag == tag:
                return


def _propagate_features(page: _BlockParser) -> None:
    for element in page.elements[1:]:
        element.marks = (
            element.parent.marks | element.own if element.own else element.parent.marks
        )
        element.doubted = (
            element if _boilerplate_features(element.own) else element.parent.doubted
        )


def _subtree_sums(
    page: _BlockParser, amounts: Iterable[tuple[_Element | None, float]]
) -> Counter:
    """Sum the amounts over each element's subtree. The page total is stored under the key None."""
    sums = Counter()
    for element, amount in amounts:
        sums[element] += amount
    for element in reversed(page.elements):
        sums[element.parent] += sums[element]
    return sums


def _resolve_heading_hints(page: _BlockParser) -> None:
    """Assign ``topic`` features where an id repeats its element's heading, or for a heading like 'Three comments'."""
    seen = set()
    for text, _, node in page.leaves:
        if node.tag in _HEADINGS and (container := node.parent) not in seen:
            words = _split_name(text)
            if (
                words == _split_name(container.anchor)
                and set(words) - _WORD_TO_HINT.keys()
            ):
                hints = _clutter(_attribute_features(container.anchor))
                container.own = container.own - hints | {
                    feature.replace("hint:", "topic:") for feature in hints
                }
            elif (
                len(words) < 4
                and "hint:comment" in _name_features(text) - container.own
            ):
                container.own |= {"topic:comment"}
        seen.update(
            list(
                takewhile(
                    lambda element: element not in seen, _iter_self_and_ancestors(node)
                )
            )
        )


def _find_context_ancestors(
    page: _BlockParser, total_chars: Counter
) -> dict[_Element, _Element]:
    """Map each element to its nearest ancestor that contains more text or is an ``article`` or ``main`` element."""
    root = page.elements[0]
    context_ancestors = {root: root}
    for element in page.elements[1:]:
        parent = element.parent
        is_wrapper = (
            total_chars[parent] == total_chars[element]
            and parent.tag not in _CONTENT_ROOT_TAGS
        )
        context_ancestors[element] = context_ancestors[parent] if is_wrapper else parent
    return context_ancestors


def _find_content_root(page: _BlockParser) -> tuple[_Element | None, set[_Element]]:
    """Return the ``article`` or ``main`` element enclosing the top heading, and the peripheral elements outside it.

    If there is no such element, return None and the elements preceding the ``h1``, if any. Ancestors are never peripheral.
    """
    headings = [node for _, _, node in page.leaves if node.tag in ("h1", "h2")]
    content_roots = {None: None}
    for element in page.elements:
        content_roots[element] = (
            element
            if element.tag in _CONTENT_ROOT_TAGS
            else content_roots[element.parent]
        )
    top_heading = min(
        headings,
        key=lambda heading: (heading.tag, content_roots[heading] is None),
        default=page.elements[0],
    )
    if content_root := content_roots[top_heading]:
        return content_root, set(page.elements).difference(
            _collect_subtrees(page, content_root),
            _iter_self_and_ancestors(content_root),
        )
    return None, (
        set(page.elements[: page.elements.index(top_heading)]).difference(
            _iter_self_and_ancestors(top_heading)
        )
        if top_heading.tag == "h1"
        else set()
    )


def _resolve_topic_hints(
    page: _BlockParser,
    total_chars: Counter,
    non_link_chars: Counter,
    peripheral: set[_Element],
) -> None:
    """Promote ``topic`` to ``hint`` on elements that are ``peripheral`` or mostly contain links or nested containers."""
    ambiguous = [
        element
        for element in page.elements
        if _boilerplate_features(element.own) - _clutter(element.own)
    ]
    if not ambiguous:
        return
    nested_chars = _subtree_sums(
        page,
        (
            (
                node if node.tag in ("div", "section") else node.parent.parent,
                len(text) * (1 - link_density),
            )
            for text, link_density, node in page.leaves
            if node.tag in ("div", "section")
            or node.parent
            and node.parent.tag in _BOX_TAGS
        ),
    )
    for element in ambiguous:
        if (
            element in peripheral
            or non_link_chars[element] - nested_chars[element]
            < total_chars[element] / 2
        ):
            element.own = frozenset(
                feature.replace("topic:", "hint:") for feature in element.own
            )


def _demote(element: _Element, reason: str) -> None:
    boilerplate = _boilerplate_features(element.own)
    element.own = element.own - boilerplate | {
        f"far:{feature if feature.startswith('in:') else reason}"
        for feature in boilerplate
    }


def _demote_dominant_elements(
    page: _BlockParser, non_link_chars: Counter, peripheral: set[_Element]
) -> None:
    """Treat elements with most of the page's text as wrappers regardless of name, unless ``peripheral`` or comments."""
    for element in set(page.elements) - peripheral:
        if (
            2 * non_link_chars[element] > max(non_link_chars[None], _SHORT_PAGE_CHARS)
            and "hint:comment" not in element.own
        ):
            _demote(element, "bulk")


def _demote_wrappers(densest: _Element, title: _Element) -> None:
    """Treat elements as wrappers if they contain the densest text together with its title or a content feature."""
    title_ancestors = (
        set(_iter_self_and_ancestors(title)) if title.tag in _HEADINGS else set()
    )
    is_wrapper = False
    if densest.tag == "form":
        title_ancestors.discard(densest)
    for element in _iter_self_and_ancestors(densest):
        is_wrapper |= (
            bool(element.own & _CONTENT_FEATURES) or element in title_ancestors
        )
        if is_wrapper:
            _demote(element, "wrapper")


def _demote_template_hints(
    page: _BlockParser, title: _Element, content_elements: set[_Element]
) -> None:
    """Drop boilerplate hints from the ``h1`` and its ancestors in the article, or article-wide if most text has them."""
    hints = {
        feature for feature in _clutter(title.marks) if feature.startswith("hint:")
    }
    if hints and title in content_elements and title.tag == "h1":
        sizes = [
            (len(text), node)
            for text, _, node in page.leaves
            if node in content_elements and node is not title
        ]
        is_common = 2 * sum(size for size, node in sizes if node.marks & hints) > sum(
            size for size, _ in sizes
        )
        for element in (
            content_elements
            if is_common
            else content_elements.intersection(_iter_self_and_ancestors(title))
        ):
            element.own -= hints
        _propagate_features(page)


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent


def _find_densest_element(
    page: _BlockParser, context_ancestors: dict[_Element, _Element]
) -> _Element:
    """Return the element whose children contain the most non-link text, down-weighting likely boilerplate."""
    for text, link_density, node in page.leaves:
        penalty_factor = (
            0.3
            if node.marks & _CONTENT_FEATURES and "hint:comment" not in node.marks
            else 0.05
        )
        weight = (
            len(text) * (1 - link_density) * penalty_factor ** len(_clutter(node.marks))
        )
        node.prose += weight * (
            1.2 if node.tag in _CONTAINERS or node.tag == "td" else 0.5
        )
        if node.parent:
            node.parent.prose += weight
            # Individually wrapped paragraphs add less to their common ancestor, so it needs several to score highest.
            context_ancestors[node].prose += (
                0.6 * weight * (context_ancestors[node] is not node.parent)
            )
    return max(page.elements, key=lambda element: element.prose)


def _collect_subtrees(page: _BlockParser, *roots: _Element | None) -> set[_Element]:
    members = set(roots)
    for element in page.elements[1:]:
        if element.parent in members:
            members.add(element)
    return members


def _find_headline(page: _BlockParser) -> int | None:
    """Return the block index of the likeliest article title: the ``h1`` or ``h2`` with the fewest boilerplate features."""
    headings = [
        (len(_clutter(node.marks)), node.tag, -len(text) * (node.tag == "h1"), index)
        for index, (text, _, node) in enumerate(page.leaves)
        if node.tag in ("h1", "h2")
    ]
    return min(headings)[-1] if headings else None


def _find_comment_threads(
    page: _BlockParser, total_chars: Counter, densest: _Element
) -> set[_Element]:
    """Return subtrees made up mostly of containers that start with an author name: a few words, not a label or sentence."""
    seen, with_author = set(), set()
    for text, _, node in page.leaves:
        container = (
            node
            if node.tag in _CONTAINERS or node.tag in ("div", "li")
            else node.parent
        )
        if (
            container not in seen
            and node.tag not in _LABELS
            and text.count(" ") < 3
            and text[-1] not in ".!?"
        ):
            with_author.add(container)
        seen |= {node, node.parent}
    comment_chars = Counter()
    for container in with_author & {node.parent for _, _, node in page.leaves}:
        comment_chars[container.parent] += total_chars[container]
    # A single such container holding the densest text is more likely an article with a byline.
    if densest in with_author and comment_chars[densest.parent] == total_chars[densest]:
        del comment_chars[densest.parent]
    return _collect_subtrees(
        page,
        *[
            root
            for root, size in comment_chars.items()
            if root and 3 * size > 2 * total_chars[root]
        ],
    )


def _normalize_tag(tag: str) -> str:
    return tag if tag in _BLOCK_TAGS else "div"


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks and their features, in document order."""
    page = _BlockParser()
    page.read(html)
    non_link_chars = _subtree_sums(
        page,
        (
            (node, len(text) * (1 - link_density))
            for text, link_density, node in page.leaves
        ),
    )
    total_chars = _subtree_sums(
        page, ((node, len(text)) for text, _, node in page.leaves)
    )
    context_ancestors, (content_root, peripheral) = _find_context_ancestors(
        page, total_chars
    ), _find_content_root(page)
    _resolve_heading_hints(page)
    _resolve_topic_hints(page, total_chars, non_link_chars, peripheral)
    _demote_dominant_elements(page, non_link_chars, peripheral)
    _propagate_features(page)
    title_index = _find_headline(page)
    content_elements = _collect_subtrees(page, content_root)
    title = page.elements[0] if title_index is None else page.leaves[title_index][2]
    _demote_template_hints(page, title, content_elements)
    densest, title_container = (
        _find_densest_element(page, context_ancestors),
        context_ancestors[title],
    )
    title_container = (
        title.parent if title_container.tag in ("body", "") else title_container
    )
    title_container = (
        context_ancestors[title_container]
        if title_container and title_container.tag == "header"
        else title_container
    )
    dense_region, near_dense_region, title_region = (
        _collect_subtrees(page, root)
        for root in (densest, densest.parent, title_container)
    )
    _demote_wrappers(densest, title)
    _propagate_features(page)
    page_content_features = _CONTENT_FEATURES & (densest.marks | title.marks)
    threads = _find_comment_threads(page, total_chars, densest)
    densest_ancestors = set(_iter_self_and_ancestors(densest))
    n_long_blocks = Counter(
        node.parent
        for text, link_density, node in page.leaves
        if len(text) * (1 - link_density) > _MIN_SENTENCE_LENGTH
    )
    blocks, previous, first_block_info = [], None, {}
    for index, (text, link_density, node) in enumerate(page.leaves):
        node_features, context = node.marks, (
            node if total_chars[node] > len(text) else node.parent
        )
        follows_boilerplate = (
            previous is not None
            and previous.doubted is not None
            and node.doubted is None
        )
        features = [
            *node_features,
            *[
                f"outside:{feature}"
                for feature in page_content_features - node_features
            ],
            f"thread:{node in threads}",
            f"paragraphs:{node.doubted is None and node in dense_region and min(n_long_blocks[node.parent], 3)}",
            f"resumes:{follows_boilerplate and (previous in dense_region and node in dense_region, {previous, node} <= content_elements)}",
            f"home:{node in content_elements and (content_root.tag, bool(_clutter(node_features)) or node in threads)}",
            f"apart:{node in peripheral and (content_root and content_root.tag, node in dense_region)}",
            f"cluttered:{bool(_clutter(node_features))}",
            f"title:{title.tag}:{title_index is not None and (index > title_index) - (index < title_index)}:{node in title_region}",
            f"region:{node in dense_region}:{node in near_dense_region}:{node in title_region}",
            f"tag:{'div' if node.tag in _CONTAINERS else _normalize_tag(node.tag)}",
            f"parent:{node.parent and node.parent.tag}",
            f"densest:{node in dense_region}:{bool(page_content_features)}",
            f"undoubted:{node.doubted is None and (node in dense_region, node in title_region, bool(node_features & _CONTENT_FEATURES))}",
            f"around:links:{round(4 * (1 - non_link_chars[context] / total_chars[context]))}",
            f"around:size:{min(total_chars[context].bit_length(), 11)}:{node in dense_region}",
            f"sibling:{previous is not None and previous.parent is node.parent}",
            f"words:{min(text.count(' ').bit_length(), 7)}",
            f"links:{round(4 * link_density)}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"place:{4 * index // len(page.leaves)}",
        ]
        if container := node.doubted:
            kind = "named" if _clutter(container.own) else "topical"
            text_fraction = non_link_chars[container] / (non_link_chars[None] or 1)
            kind = "comment" if "hint:comment" in container.own else kind
            if container not in first_block_info:
                first_block_info[container] = node.tag, bool(
                    container.anchor
                    or node.tag in _HEADINGS
                    and _name_features(text) & container.own
                )
            (first_tag, is_labeled), is_embedded = (
                first_block_info[container],
                container.parent in title_region or container.parent in dense_region,
            )
            features += [
                f"{kind}:share:{container in densest_ancestors and node not in peripheral and round(4 * text_fraction)}",
                f"{kind}:title:{node is title and (container.parent is densest, total_chars[container] == len(text))}",
                f"{kind}:announced:{kind == 'topical' and is_labeled and is_embedded}",
                f"{kind}:inset:{is_embedded}:{bool(container.parent.marks & _CONTENT_FEATURES)}:{bool(container.own & _CONTENT_FEATURES)}",
                f"{kind}:shape:{_normalize_tag(container.tag)}:{_normalize_tag(first_tag)}",
            ]
        blocks.append(Block(text, features))
        previous = node
    return blocks
