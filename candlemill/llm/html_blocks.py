"""Parse HTML into a flat list of text blocks with word count, link density and layout features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_FIELDS = (
    "text: string, words: int, link_density: double, is_title: int, is_paragraph: int, "
    "furniture: int, zone: int"
)


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by their role in the document flow.
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "audio button canvas iframe noframes noscript object script select style svg template "
    "textarea title video"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set("blockquote dd dt figcaption li p pre")
_LIST_TAGS = _name_set("dl ol ul")
_CELL_TAGS = _name_set("td th")
_SIBLING_CLOSED_TAGS = _name_set("a dd dt li option td th tr")
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")

# Tokens in class names, ids and roles: strong boilerplate hints, weak hints that could also name a
# topic, hints that usually name a topic, and layout words that only give a box's position or type.
_ADVERT_HINTS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo"
)
_COMMENT_HINTS = _name_set("comment comments disqus replies respond")
_BOILERPLATE_HINTS = (_ADVERT_HINTS | _COMMENT_HINTS) | _name_set(
    "breadcrumb breadcrumbs byline contentinfo cookie footer login masthead nav navbar newsletter "
    "pager pagination popup sidebar signup subscribe toolbar topbar widget"
)
_WEAK_BOILERPLATE_HINTS = _name_set(
    "alert aside banner complementary consent cookies copyright dialog foot gdpr menu meta modal "
    "navigation notice recommended related reply search share sharing side social tags"
)
_TOPIC_HINTS = _name_set("discussion legal responses")
_WRAPPER_WORDS = _name_set("container layout wrap wrapper")
_LAYOUT_WORDS = _WRAPPER_WORDS | _name_set(
    "area article articles bar block bottom box buttons col column content entry form global icons "
    "inner item items js left link links list main page panel post posts primary right secondary "
    "section site slot stories story text this thread tools top"
)
_ARTICLE_HINTS = _name_set("article entry post story")
_CONTENT_HINTS = _name_set("content main")
# A class such as "has-sidebar" or "comments-open" describes the page, not the element.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:has|no|tag|category)[-_]|(?:.*[-_])?with[-_]|.*[-_](?:open|closed|enabled|disabled|free)$"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ )?(?:readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)"
    r"|\d+ (?:comment|reply|replies|responses?)|(?:leave|add|post) a (?:comment|reply))[ \d():]*",
    re.IGNORECASE,
)
# Scripts written without spaces, where a word is roughly two characters.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
_HINT_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Content levels: confidence that an element contains the main content.
_MAIN_PART, _STORY, _ARTICLE, _CORE = 1, 2, 3, 4
# Boilerplate scores: confidence that an element is boilerplate, based on its name.
_PERHAPS, _SURELY = 1, 2


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    hints: frozenset[str] = frozenset()
    suspicion: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    # The nearest block-level element, and the nearest one that is not a paragraph or list.
    holder: "_Element | None" = None
    container: "_Element | None" = None
    # Aggregated from descendants.
    words: float = 0.0
    has_title: bool = False
    has_main: bool = False
    has_story: bool = False
    last_block: int = -1
    # Propagated from ancestors.
    furniture: int = 0
    level: int = 0
    depth: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element
    furniture: int = 0

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def page_blocks(html: str) -> list[tuple]:
    """Return the visible text blocks in document order, as tuples matching ``BLOCK_FIELDS``.

    ``furniture`` is the boilerplate score: 2 inside a clearly marked menu, ad, form, comment, etc.
    It is 1 for ambiguous names such as "share-price", which must be classified by their text.
    ``zone`` is 1 inside the marked-up article or, as a fallback, inside the container with the
    most prose. It is -1 for possible article continuations outside that container, and -2
    elsewhere. It is 0 for all blocks if the page has neither. Table cells count as paragraphs.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    elements, blocks = parser.elements, parser.blocks
    _aggregate_bottom_up(elements, blocks)
    _propagate_top_down(elements)
    if wrapper := _find_misnamed_wrapper(elements, blocks):
        wrapper.suspicion = 0
        _propagate_top_down(elements)
    _mark_boilerplate_blocks(blocks)
    candidates = [block for block in blocks if block.furniture < _SURELY]
    prose = [
        block for block in candidates if block.element.level or not block.furniture
    ] or candidates
    level = _select_article_level(prose) or _mark_main_container(elements, prose)
    continuations = (
        _find_article_continuations(elements, prose) if level == _CORE else set()
    )

    def get_zone(element: _Element) -> int:
        if element.level >= level:
            return 1 if level else 0
        return -1 if element.container in continuations else -2

    return [
        (
            block.text,
            block.words,
            block.link_density,
            int(block.element.tag == "h1" and block.furniture < _SURELY),
            int(
                block.element.tag in _PARAGRAPH_TAGS or block.element.tag in _CELL_TAGS
            ),
            block.furniture,
            get_zone(block.element),
        )
        for block in blocks
    ]


class _BlockParser(HTMLParser):
    """HTML parser that splits text at block-level elements and tolerates missing end tags."""

    def __init__(self):
        super().__init__()
        root = _Element("")
        root.holder = root.container = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._texts, self._link_texts = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            self._end_block()
            if self._open[-1].holder.tag == "p":
                self.handle_endtag("p")
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].holder.tag,
        ):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS and self._open[-1].holder is self._open[-1]:
            return
        while self._open_tags[tag]:
            if self._open[-1].tag not in _INLINE_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append(data)
            if self._open[-1].in_link:
                self._link_texts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the remaining text, discarding any truncated tag or comment at the end of input."""
        self.feed(" ")
        while self._open[-1].unseen:
            self._open.pop()
        self._end_block()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _Element(
            tag, parent, unseen=parent.unseen or tag in _NON_CONTENT_TAGS
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_article = parent.in_article or tag == "article"
        element.holder = parent.holder if tag in _INLINE_TAGS else element
        inherits_container = (
            tag in _INLINE_TAGS or tag in _PARAGRAPH_TAGS or tag in _LIST_TAGS
        )
        element.container = parent.container if inherits_container else element
        if attributes and tag not in ("html", "body"):
            _extract_hints(element, attributes)
            element.unseen |= (
                "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
                or (tag in _INLINE_TAGS and bool(element.hints & _ADVERT_HINTS))
            )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if not self._texts or self._open[-1].unseen:
            return
        if words := "".join(self._texts).split():
            link_density = sum(map(len, "".join(self._link_texts).split())) / sum(
                map(len, words)
            )
            text = " ".join(words)
            word_count = len(words) + (
                0
                if text.isascii()
                else len(_UNSPACED_SCRIPT_PATTERN.findall(text)) // 2
            )
            self.blocks.append(
                _Block(text, word_count, link_density, self._open[-1].holder)
            )
        self._texts, self._link_texts = [], []


def _extract_hints(element: _Element, attributes: dict[str, str]) -> None:
    """Tokenize and score each name separately. Ids within text are anchors with arbitrary words."""
    is_anchor = (
        element.container is not element
        or element.tag == "section"
        or element.in_article
    )
    for key in ("class", "id", "role", "itemprop"):
        for name in attributes.get(key, "").split():
            tokens = frozenset(map(str.lower, _HINT_PATTERN.findall(name)))
            is_structural = (
                tokens <= _BOILERPLATE_HINTS | _WEAK_BOILERPLATE_HINTS | _LAYOUT_WORDS
            )
            is_boilerplate_container = (
                is_structural
                and element.container is element
                and tokens & _BOILERPLATE_HINTS
            )
            if _IGNORED_NAME_PATTERN.match(name) or (
                key == "id" and is_anchor and not is_boilerplate_container
            ):
                continue
            element.hints |= tokens
            if tokens & _BOILERPLATE_HINTS or (
                is_structural and tokens & _WEAK_BOILERPLATE_HINTS
            ):
                element.suspicion = _SURELY
            elif tokens & (_WEAK_BOILERPLATE_HINTS | _TOPIC_HINTS):
                element.suspicion = max(element.suspicion, _PERHAPS)


def _aggregate_bottom_up(elements: list[_Element], blocks: list[_Block]) -> None:
    for i, block in enumerate(blocks):
        block.element.words += block.plain_words
        block.element.last_block = i
    for element in reversed(elements[1:]):
        element.has_title |= element.tag == "h1"
        element.has_main |= element.tag == "main"
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
        element.parent.last_block = max(element.parent.last_block, element.last_block)
        if element.suspicion < _SURELY:
            element.parent.has_story |= (
                element.has_story or _own_content_level(element) > 0
            )


def _propagate_top_down(elements: list[_Element]) -> None:
    for element in elements[1:]:
        element.depth = element.parent.depth + 1
        element.level = max(element.parent.level, _own_content_level(element))
        element.furniture = max(
            element.parent.furniture, _boilerplate_score(element, elements[0].words)
        )
    # Select one main article; any others are teasers or comments.
    articles = (el for el in elements if el.tag == "article" and el.furniture < _SURELY)
    main_article = max(
        articles, key=lambda article: (article.has_title, article.words), default=None
    )
    for element in elements[1:]:
        if element is main_article or (
            element.parent.level == _ARTICLE and element.tag != "article"
        ):
            element.level = _ARTICLE


def _own_content_level(element: _Element) -> int:
    if element.container is not element or "title" in element.hints:
        return 0
    if element.tag == "article" or element.hints & _ARTICLE_HINTS:
        return _STORY
    return _MAIN_PART if element.tag == "main" or element.hints & _CONTENT_HINTS else 0


def _boilerplate_score(element: _Element, page_words: float) -> int:
    if element.tag in _BOILERPLATE_TAGS:
        return _SURELY
    if (
        element.tag == "header" or "header" in element.hints
    ) and element.level < _STORY:
        return _SURELY
    has_columns = {
        "content",
        "sidebar",
    } <= element.hints and element.hints & _WRAPPER_WORDS
    if (
        element.has_main
        or has_columns
        or (element.has_title and element.words > page_words / 2)
    ):
        return 0
    return _SURELY if element.tag == "form" else element.suspicion


def _find_misnamed_wrapper(
    elements: list[_Element], blocks: list[_Block]
) -> _Element | None:
    """Find an element named like boilerplate that wraps the only article and most of the prose."""
    content_blocks = [
        b
        for b in blocks
        if b.element.furniture < _SURELY and b.element.tag not in _HEADING_TAGS
    ]
    boilerplate_roots = (
        el for el in elements if el.suspicion == _SURELY > el.parent.furniture
    )
    wrappers = (
        el for el in boilerplate_roots if el.has_story and not el.hints & _COMMENT_HINTS
    )
    largest = max(wrappers, key=lambda wrapper: wrapper.words, default=None)
    if largest is None or any(
        block.element.level >= _STORY for block in content_blocks
    ):
        return None
    return (
        largest
        if largest.words > sum(block.plain_words for block in content_blocks)
        else None
    )


def _mark_boilerplate_blocks(blocks: list[_Block]) -> None:
    """Assign each block its element's boilerplate score, or the maximum under a comments heading.

    Such a heading counts as article content if it is between the article's paragraphs or is
    followed by more article headings of the same level.
    """
    in_article = [
        block.element.level >= _STORY and not block.element.furniture
        for block in blocks
    ]
    last_index_by_tag = {
        block.element.tag: i
        for i, block in enumerate(blocks)
        if in_article[i] and not _is_comments_heading(block)
    }
    is_prose = [
        block.element.tag == "p" and not block.element.furniture for block in blocks
    ]
    comments_end = -1
    first_paragraph = is_prose.index(True) if any(is_prose) else 0
    for i, block in enumerate(blocks):
        if i > max(comments_end, first_paragraph) and _is_comments_heading(block):
            shares_container = (
                len({b.element.container for b in blocks[i - 1 : i + 2]}) == 1
            )
            if not (
                in_article[i]
                and (
                    shares_container or i < last_index_by_tag.get(block.element.tag, 0)
                )
            ):
                section = block.element
                while (
                    section.parent and section.last_block == i and not section.furniture
                ):
                    section = section.parent
                comments_end = section.last_block
        block.furniture = _SURELY if i <= comments_end else block.element.furniture


def _is_comments_heading(block: _Block) -> bool:
    is_subheading = block.element.tag in _HEADING_TAGS and block.element.tag != "h1"
    is_unlinked_subheading = is_subheading and not block.link_density
    return is_unlinked_subheading and bool(
        _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    )


def _select_article_level(prose: list[_Block]) -> int:
    """Return the highest content level with over 25% of the prose, or a title plus other text."""
    total_words = sum(block.plain_words for block in prose)
    for level in (_ARTICLE, _STORY, _MAIN_PART):
        level_blocks = [block for block in prose if block.element.level >= level]
        has_title = len(level_blocks) > 1 and any(
            block.element.tag == "h1" for block in level_blocks
        )
        if (
            has_title
            or sum(block.plain_words for block in level_blocks) > total_words / 4
        ):
            return level
    return 0


def _mark_main_container(elements: list[_Element], prose: list[_Block]) -> int:
    """Mark the container with the most direct prose as ``_CORE``; return that level, or 0 if none.

    A container with a title has double weight and is preferred over its untitled child sections.
    """
    scores = Counter()
    title_containers = {
        block.element.container for block in prose if block.element.tag == "h1"
    }
    for block in prose:
        container = block.element.container
        scores[container] += block.plain_words * (
            2 if container in title_containers else 1
        )
    main_container = max(scores, key=scores.get, default=elements[0])
    if (
        main_container not in title_containers
        and main_container.parent in title_containers
    ):
        main_container = main_container.parent
    if main_container.tag in ("", "html", "body"):
        return 0
    for element in elements[1:]:
        if element is main_container or element.parent.level == _CORE:
            element.level = _CORE
    return _CORE


def _find_article_continuations(
    elements: list[_Element], prose: list[_Block]
) -> set[_Element]:
    """Find elements outside the main container that may contain more of the article.

    Starting at the title, collect prose containers that precede the main container or are nested no
    deeper than it, along with their descendants. This excludes comment threads, which are nested
    deeper. Other cells in the main container's table row are treated as sidebars.
    """
    main_container = next(element for element in elements if element.level == _CORE)
    main_indices = [i for i, block in enumerate(prose) if block.element.level == _CORE]
    title_indices = [
        i
        for i, block in enumerate(prose[: main_indices[-1] + 1])
        if block.element.tag == "h1"
    ]
    start = min(title_indices[-1], main_indices[0]) if title_indices else 0
    continuations = set()
    for i, block in enumerate(prose[start:], start):
        container = block.element.container
        is_sidebar = (
            container.tag in _CELL_TAGS and container.parent is main_container.parent
        )
        is_candidate = container.depth <= main_container.depth or (
            bool(title_indices) and i < main_indices[0]
        )
        if is_candidate and not is_sidebar and container.level != _CORE:
            continuations.add(container)
    ancestors, current = set(), main_container
    while current := current.parent:
        ancestors.add(current)
    for element in elements[1:]:
        if element.parent in continuations and element.parent not in ancestors:
            continuations.add(element)
    return continuations
