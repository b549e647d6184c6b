"""Extract plain text from an HTML page, one line per text block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset("audio canvas iframe object svg video".split())
_NON_TEXT_TAGS = _EMBEDDED_TAGS | frozenset(
    "button noscript script select style template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = frozenset(
    "address blockquote br caption details dl figcaption figure hr ol p pre summary table ul".split()
)
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _ITEM_TAGS
    | HEADING_TAGS
    | _FLOW_TAGS
    | {"body"}
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Names with these qualifiers describe the page or its topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# An apparent boilerplate element with an h1 and more characters than this may actually wrap the main content.
_MAX_MASTHEAD_LENGTH = 300


@dataclass(eq=False)
class Box:
    """A layout container spanning lines ``start`` to ``stop`` (exclusive). ``style`` is its class and id."""

    tag: str = ""
    style: str = ""
    parent: "Box | None" = None
    start: int = 0
    stop: int = 0


@dataclass
class Line:
    """A text block. ``weight`` is its length excluding links; ``article`` is the enclosing article or main element."""

    text: str
    weight: int
    tag: str
    box: Box
    article: Box | None


@dataclass(eq=False)
class _BoilerplateElement:
    """An element whose text is excluded, identified by its source position."""

    position: tuple[int, int]
    characters: int = 0
    has_title: bool = False


@dataclass
class _OpenElement:
    """An open element and the state its children inherit."""

    tag: str
    block: str
    box: Box
    article: Box | None = None
    furniture: _BoilerplateElement | None = None
    is_unseen: bool = False


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]) and not _BOILERPLATE_KEYWORDS.isdisjoint(
            words
        ):
            return True
    return False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _LineParser(HTMLParser):
    def __init__(self, spared: _BoilerplateElement | None = None):
        super().__init__()
        self.lines: list[Line] = []
        self.furniture: list[_BoilerplateElement] = []
        self._spared = spared and spared.position
        self._open = [_OpenElement("", "", Box())]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(block := self._open[-1].block, ()):
                self.handle_endtag(block)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._depths[tag] += 1

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        box, article = parent.box, parent.article
        if tag in _CONTAINER_TAGS:
            box = Box(
                tag,
                (attributes.get("class") or "") + (attributes.get("id") or ""),
                box,
                len(self.lines),
            )
        if tag == "main" or (tag == "article" and not self._depths["article"]):
            article = box
        boilerplate = parent.furniture
        if tag in ("html", "body", "main"):
            boilerplate = None
        elif tag in HEADING_TAGS:
            if parent.tag == "header" and self._depths["article"]:
                boilerplate = self._open[-2].furniture
        elif (
            tag in _BOILERPLATE_TAGS or _has_boilerplate_name(attributes)
        ) and self.getpos() != self._spared:
            self.furniture.append(boilerplate := _BoilerplateElement(self.getpos()))
        is_hidden = parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        return _OpenElement(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            box,
            article,
            boilerplate,
            is_hidden,
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._depths[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        if element.furniture:
            element.furniture.characters += (
                0 if self._depths["a"] else len(data.strip())
            )
            element.furniture.has_title |= element.block == "h1"
            return
        self._pieces.append(data)
        if self._depths["a"] and element.block != "h1":
            # Allow up to three characters for the separator between menu links, such as " | ".
            self._linked += len(data.strip()) + 3

    def strip(self, html: str) -> list[Line]:
        self.feed(
            _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace(
                "<![", "<! ["
            )
        )
        self.close()
        self._end_line()
        while self._open:
            self._pop()
        return self.lines

    def _pop(self) -> str:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        element.box.stop = len(self.lines)
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            weight = max(len(text) - self._linked, 0)
            self.lines.append(
                Line(text, weight, element.block, element.box, element.article)
            )
        self._pieces, self._linked = [], 0


def _unwrap_paragraph_containers(lines: list[Line]) -> None:
    """Treat single-line containers as paragraphs and reassign their lines to the nearest multi-line ancestor or root.

    This applies only where the wrapped lines have more total weight than the ancestor's direct lines.
    """
    containers = []
    direct_weights = Counter()
    wrapped_weights = Counter()
    for line in lines:
        container = line.box
        while container.parent and container.stop - container.start <= 1:
            container = container.parent
        containers.append(container)
        (direct_weights if container is line.box else wrapped_weights)[
            container
        ] += line.weight
    for line, container in zip(lines, containers, strict=True):
        if wrapped_weights[container] > direct_weights[container]:
            line.box = container


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, excluding those the markup identifies as boilerplate."""
    parser = _LineParser()
    lines = parser.strip(html)
    threshold = max(sum(line.weight for line in lines), _MAX_MASTHEAD_LENGTH)
    wrappers = [
        element
        for element in parser.furniture
        if element.has_title and element.characters > threshold
    ]
    if wrappers and all(line.tag != "h1" for line in lines):
        lines = _LineParser(spared=wrappers[0]).strip(html)
    _unwrap_paragraph_containers(lines)
    return lines
