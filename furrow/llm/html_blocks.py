"""Split an HTML page into text blocks and extract DOM features for each block."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset html main section td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}
_IMPLIED_END_TAGS = {"p": _BLOCK_TAGS - {"br"}} | {
    tag: frozenset(closing_tags.split())
    for tag, closing_tags in _CLOSED_BY_TAGS.items()
}

# Keywords commonly found in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# DOM distances between blocks are capped at this many edges.
_MAX_TREE_DISTANCE = 8

_MIN_WEIGHT = 0.25

# Length thresholds in characters: the maximum for a label (such as a name or date) and the minimum for body text.
_LABEL_CHARS = 24
_SENTENCE_CHARS = 100

# Comments and teasers appear as repeated entries of a few blocks each. Their text is down-weighted.
_ENTRY_BLOCKS = 6
_ENTRY_WEIGHT = 0.2


class Block(NamedTuple):
    """The text between two block boundaries, with features derived from its markup."""

    text: str
    link_share: float
    is_heading: bool
    is_headline: bool
    in_furniture: bool
    in_article: bool
    in_content: bool
    in_densest: bool
    # DOM distance from the previous block, and index of the most recent block with the same tag and parent (or -1).
    steps: int
    sibling: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    names: str = ""
    is_unseen: bool = False
    is_link: bool = False
    in_furniture: bool = False
    in_article: bool = False
    in_content: bool = False
    in_densest: bool = False
    in_entry: bool = False
    with_headline: bool = False
    has_landmark: bool = False
    blocks: int = 0
    # Index range of the text blocks in this element's subtree.
    span: range = range(0)
    characters: float = 0


class _Segmenter(HTMLParser):
    """Parser that builds a minimal DOM, auto-closes tags and collects (text, link density, element) tuples."""

    def __init__(self):
        super().__init__()
        self.current = _Element("")
        self.current.block = self.current.container = self.current
        self.elements = [self.current]
        self.open_tags = Counter()
        self.texts: list[tuple[str, float, _Element]] = []
        self.title, self.pending, self.linked = "", [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLIED_END_TAGS.get(self.current.block.tag, ()):
                self.handle_endtag(self.current.block.tag)
        if tag in _VOID_TAGS:
            return
        parent = self.current
        element = _Element(tag, parent, parent.depth + 1, is_link=parent.is_link)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.is_unseen = parent.is_unseen or tag in _IGNORED_TAGS
        element.in_furniture = tag in _BOILERPLATE_TAGS
        element.in_content = tag in ("article", "main")
        element.has_landmark = tag in ("h1", "main")
        if attrs and tag not in ("html", "body"):
            _read_attributes(element, dict(attrs))
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.current
            if element.block is element:
                self.end_block()
            self.open_tags[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                break

    def handle_data(self, text: str) -> None:
        if not self.current.is_unseen:
            self.pending.append(text)
            self.linked += len(" ".join(text.split())) if self.current.is_link else 0
        elif self.current.tag == "title":
            self.title = self.title or " ".join(text.split())

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The standard library parser can raise on it."""
        return self.parse_bogus_comment(position, report)

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.texts.append(
                    (text, min(self.linked / len(text), 1.0), self.current.block)
                )
            self.pending, self.linked = [], 0


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    page = _Segmenter()
    # The suffix closes any comment or tag left open by a truncated page, which would otherwise be emitted as text.
    page.feed(f"{html}<!--'\"-->")
    page.close()
    page.end_block()
    headline = _find_headline(page)
    _propagate_region_flags(page, headline)
    headline = headline or _find_fallback_headline(page)

    blocks = []
    previous = page.elements[0]
    last_index_by_key = {}
    for index, (text, link_density, element) in enumerate(page.texts):
        sibling_key = (element.parent, element.tag)
        region_flags = (
            element.in_furniture,
            element.in_article,
            element.in_content,
            element.in_densest,
        )
        tree_features = (
            _tree_distance(previous, element),
            last_index_by_key.get(sibling_key, -1),
        )
        blocks.append(
            Block(
                text,
                link_density,
                element.tag in _HEADING_TAGS,
                element is headline,
                *region_flags,
                *tree_features,
            )
        )
        previous, last_index_by_key[sibling_key] = element, index
    return blocks


def _read_attributes(element: _Element, attrs: dict[str, str | None]) -> None:
    element.is_link |= element.tag == "a" and "href" in attrs
    element.is_unseen |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
    element.is_unseen |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    element.names = " ".join(
        filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
    )
    if element.names:
        tokens = set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", element.names)
                ),
            )
        )
        element.in_furniture |= element.tag != "main" and not tokens.isdisjoint(
            _BOILERPLATE_NAMES
        )
        element.in_content |= not tokens.isdisjoint(_CONTENT_NAMES)


def _find_headline(page: _Segmenter) -> _Element | None:
    """Return the top-scoring headline candidate if it is an `h1` or appears in the page title, otherwise None.

    Titles also contain the site name, which scores lower because it is short, often a link, and followed by a menu
    rather than body text.
    """

    def score_candidate(index: int) -> float:
        text, link_density, element = page.texts[index]
        length_score = min(len(text) / _LABEL_CHARS, 1)
        next_blocks = takewhile(
            lambda block: block[1] < 0.5, page.texts[index + 1 : index + 4]
        )
        body_score = min(
            sum(len(block[0]) for block in next_blocks) / _SENTENCE_CHARS, 1
        )
        tag_score = {"h1": 1.75, "h2": 0.5}.get(element.tag, 0)
        return (
            tag_score
            + length_score
            + 2 * (text in page.title) * length_score**2
            + body_score
            - link_density
        )

    candidates = [
        index
        for index, (text, link_density, element) in enumerate(page.texts)
        if element.tag in _HEADING_TAGS
        or (not link_density and 2 * len(text) > len(page.title) and text in page.title)
    ]
    if not candidates:
        return None
    text, _, element = page.texts[max(candidates, key=score_candidate)]
    return element if text in page.title or element.tag == "h1" else None


def _propagate_region_flags(page: _Segmenter, headline: _Element | None) -> None:
    """Compute each element's region flags and propagate them to its descendants."""
    root, *elements = page.elements
    for index, (text, link_density, element) in enumerate(page.texts):
        element.blocks += 1
        element.span = _merge_spans(element.span, range(index, index + 1))
        element.characters += len(text) * (1 - link_density)
    for element in reversed(elements):
        if element.span:
            element.parent.span = _merge_spans(element.parent.span, element.span)
            element.parent.characters += element.characters
        element.parent.has_landmark |= element.has_landmark or element is headline

    for element in elements:
        parent = element.parent
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        # In HTML, a nested <article> represents a comment on the outer article.
        is_marked_boilerplate = element.in_furniture or (
            element.tag == "article" and element.article is not element
        )
        # A layout wrapper around the whole article is not boilerplate, regardless of its name. Neither is its headline.
        wraps_article = (
            element.has_landmark
            and element.characters > root.characters / 2
            and element.tag != "header"
        )
        element.in_furniture = parent.in_furniture or (
            is_marked_boilerplate and not wraps_article
        )
        element.in_content = parent.in_content or (
            element.in_content and not element.in_furniture
        )
    if headline and headline.in_content:
        headline.in_furniture = False

    _mark_repeated_entries(page)
    densest = _find_densest_containers(page, headline)
    for container in densest:
        container.in_densest = True
    # Only the main article counts as content. Other articles on the page are treated as teasers.
    main_article = (
        headline.article if headline and not headline.in_furniture else None
    ) or densest[0].article
    for element in elements:
        element.in_densest |= element.parent.in_densest
        if main_article:
            element.in_article = element.in_content = element.article is main_article


def _merge_spans(span: range, other: range) -> range:
    return (
        range(min(span.start, other.start), max(span.stop, other.stop))
        if span
        else other
    )


def _mark_repeated_entries(page: _Segmenter) -> None:
    """Flag comments and teasers: short siblings with matching markup that each start with a label or link."""
    sibling_groups = defaultdict(list)
    for element in page.elements:
        if (
            1 < len(element.span) <= _ENTRY_BLOCKS
            and element.tag != "tr"
            and not element.has_landmark
        ):
            text, link_density, first = page.texts[element.span.start]
            is_label = link_density > 0.5 or (
                len(text) <= 2 * _LABEL_CHARS
                and first.tag not in _HEADING_TAGS
                and text[-1] != "."
            )
            if is_label and element.characters > len(text):
                sibling_groups[
                    element.parent, element.tag, element.names, first.tag
                ].append(element)
    for entries in sibling_groups.values():
        for entry in entries:
            entry.in_entry = len(entries) > 1
    for element in page.elements[1:]:
        element.in_entry |= element.parent.in_entry


def _mark_headline_section(page: _Segmenter, headline: _Element) -> float:
    """Flag the smallest subtree containing the headline and some body text, and return the body text length."""
    section = headline
    while section.parent and section.characters - headline.characters < _SENTENCE_CHARS:
        section = section.parent
    section.with_headline = True
    for element in page.elements[1:]:
        element.with_headline |= element.parent.with_headline
    return section.characters - headline.characters


def _find_densest_containers(
    page: _Segmenter, headline: _Element | None
) -> list[_Element]:
    """Return the most text-dense container, plus its matching siblings if it shares a parent with the headline.

    Text directly after the headline has full weight, and the weight decays at each container change. The longer
    the headline's section, the less likely it is just an introduction, so the more outside text is down-weighted.
    """
    density, text_containers = Counter(), set()
    has_content_headline = headline is not None and not headline.in_furniture
    outside_weight = (
        _SENTENCE_CHARS / (_SENTENCE_CHARS + _mark_headline_section(page, headline))
        if has_content_headline
        else 1.0
    )
    min_weight = _MIN_WEIGHT if has_content_headline else 1.0
    weight, current_container = min_weight, None
    for text, link_density, element in page.texts:
        if element is headline:
            weight, current_container = 1.0, None
        if element.in_furniture or element.tag in _HEADING_TAGS or link_density > 0.5:
            continue
        container = element.container
        if container is element and element.blocks == 1 and element.parent:
            container = element.parent.container
        if current_container not in (None, container):
            weight = max(weight / 2, min_weight)
        weighted_length = len(text) * (
            weight if element.with_headline else min(weight, outside_weight)
        )
        weighted_length *= _ENTRY_WEIGHT if element.in_entry else 1
        density[container] += weighted_length
        if container.parent:
            density[container.parent.container] += weighted_length / 2
        text_containers.add(current_container := container)

    densest = max(density, key=density.get, default=page.elements[0])
    if headline is None or headline.parent is not densest.parent:
        return [densest]
    sibling_key = (densest.parent, densest.tag, densest.names)
    return [
        densest,
        *[
            other
            for other in text_containers
            if (other.parent, other.tag, other.names) == sibling_key
        ],
    ]


def _find_fallback_headline(page: _Segmenter) -> _Element | None:
    """Return the heading directly before the densest text as a fallback headline, or None if none qualifies."""
    for (_, link_density, previous), (_, _, element) in pairwise(page.texts):
        if element.in_densest:
            is_heading = (
                previous.tag in _HEADING_TAGS
                and not link_density
                and not previous.in_furniture
            )
            return (
                previous
                if is_heading and previous.parent.span.stop > previous.span.stop
                else None
            )
    return None


def _tree_distance(first: _Element, second: _Element) -> int:
    distance = 0
    while first is not second and distance < _MAX_TREE_DISTANCE:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance
