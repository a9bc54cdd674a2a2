"""Parse HTML with a streaming parser into lines: text blocks with their tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEED_CHARS = 2**16

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dl dt fieldset figcaption figure hr html legend li "
    "ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# Maps a start tag to the open blocks it implicitly closes (their end tags are optional).
IMPLIED_END_TAGS = {
    **dict.fromkeys(["dd", "dt"], ("dd", "dt")),
    **dict.fromkeys(["td", "th"], ("td", "th")),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
}

# Keywords in a class, id or role that indicate boilerplate, followed by prefixes of labels that
# only describe the page (e.g. "has-sidebar") and are ignored.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Keywords that only describe the position or container of boilerplate.
LAYOUT_NAMES = frozenset(
    "area articles block bottom box container left links list main page panel posts reader right "
    "section site slot title top user wrap wrapper".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
# Boilerplate that may contain an h1, such as the site name, without containing the article.
BANNER_NAMES = frozenset(
    "aside banner dialog footer header masthead modal nav popup".split()
)

_ARTICLE_HEADER = frozenset({"article header"})
_COMMENT = frozenset({"comment"})
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False, slots=True)
class Region:
    """A container element spanning the lines from `first` up to, but excluding, `stop`."""

    kind: tuple[str, str]
    parent: "Region | None"
    first: int
    stop: int | None = None
    article: "Region | None" = None


@dataclass(slots=True)
class Line:
    """A block's text, the tag count since the previous block, and its location in the page.

    `furniture` holds the boilerplate keywords of each enclosing boilerplate element.
    """

    text: str
    link_chars: int
    tags: int
    block: str
    region: Region
    furniture: tuple[frozenset[str], ...]


@dataclass(slots=True)
class _Element:
    tag: str
    block: str
    region: Region
    unseen: bool = False
    link: bool = False
    furniture: tuple[frozenset[str], ...] = ()
    in_main: bool = False


def parse_page_lines(html: str) -> list[Line]:
    """Return a page's visible blocks in order. Builds no DOM and accepts any string as HTML."""
    parser = _LineParser()
    for start in range(0, len(html), FEED_CHARS):
        parser.feed(html[start : start + FEED_CHARS])
    parser.close()
    parser.end_line()
    _unmark_page_wrappers(parser.lines)
    _mark_nested_articles(parser.lines)
    _mark_boilerplate_headings(parser.lines)
    return parser.lines


def _unmark_page_wrappers(lines: list[Line]) -> None:
    """Remove boilerplate markers set by page wrappers, such as a form or class `menu-closed`.

    A wrapper contains an h1 and has more text of its own than the page has outside boilerplate.
    """
    h1_paths = [line.furniture for line in lines if line.block == "h1"]
    if () in h1_paths:
        return
    chars_by_path = Counter()
    for line in lines:
        chars_by_path[line.furniture] += len(line.text) - line.link_chars
    candidates = [
        path for path in h1_paths if not any(names & BANNER_NAMES for names in path)
    ]
    wrappers = max([(), *candidates], key=chars_by_path.__getitem__)
    for line in lines:
        if line.furniture[: len(wrappers)] == wrappers:
            line.furniture = line.furniture[len(wrappers) :]


def _mark_nested_articles(lines: list[Line]) -> None:
    """Mark a nested article as a comment if it has no h1 and its parent has its own paragraphs."""
    with_body = {
        line.region.article
        for line in lines
        if line.block == "p" and not line.furniture
    }
    with_h1 = {line.region.article for line in lines if line.block == "h1"}
    for line in lines:
        article = line.region.article
        parent_article = article and article.parent.article
        if parent_article and parent_article in with_body and article not in with_h1:
            line.furniture += (_COMMENT,)


def _mark_boilerplate_headings(lines: list[Line]) -> None:
    """Mark an h2-h6 as boilerplate if it starts a region that is otherwise all boilerplate."""
    next_content = len(lines)
    for index in reversed(range(len(lines))):
        line = lines[index]
        stop = line.region.stop or len(lines)
        starts_region = (
            line.block in HEADING_TAGS
            and line.block != "h1"
            and line.region.first == index
        )
        if starts_region and index + 1 < stop <= next_content:
            line.furniture = lines[index + 1].furniture
        if not line.furniture:
            next_content = index


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("", "", Region(("", ""), None, 0))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
            if tag != "br":
                self._end_element("p")
        if tag == "body":
            self._end_element("head")
        elif tag == "a":
            self._end_element("a")
        while self._open[-1].block in IMPLIED_END_TAGS.get(tag, ()):
            self._end_element(self._open[-1].block)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(
                self._new_element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
        self._end_element(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do; the base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            elem = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            is_title = elem.block in HEADING_TAGS and elem.furniture[-1:] == (
                _ARTICLE_HEADER,
            )
            boilerplate = elem.furniture[:-1] if is_title else elem.furniture
            self.lines.append(
                Line(text, link_chars, self._tags, elem.block, elem.region, boilerplate)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _new_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        names = _boilerplate_names(tag, attributes)
        hidden = (
            parent.unseen
            or tag in SKIPPED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        if tag not in BLOCK_TAGS:
            in_link = parent.link or (tag == "a" and "href" in attributes)
            hidden = hidden or (bool(names) and parent.block != "pre")
            return _Element(
                tag,
                parent.block,
                parent.region,
                hidden,
                in_link,
                parent.furniture,
                parent.in_main,
            )

        region = parent.region
        is_main = tag == "main" or attributes.get("role") == "main"
        classes = attributes.get("class", "")
        if names == {"header"}:
            if region.article or parent.in_main or ARTICLE_NAMES & _name_parts(classes):
                names = _ARTICLE_HEADER
        if tag in CONTAINER_TAGS:
            region = Region(
                (tag, "" if tag == "section" else classes), region, len(self.lines)
            )
            region.article = region if tag == "article" else parent.region.article
        boilerplate = (
            () if is_main else (*parent.furniture, names) if names else parent.furniture
        )
        return _Element(
            tag,
            tag,
            region,
            hidden,
            parent.link,
            boilerplate,
            is_main or parent.in_main,
        )

    def _end_element(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in CONTAINER_TAGS:
                element.region.stop = len(self.lines)
            if element.tag == tag:
                return


def _boilerplate_names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    names = BOILERPLATE_TAGS & {tag}
    if not attributes or tag in ("html", "body"):
        return names
    if attributes.get("aria-hidden") == "true":
        names |= {"decoration"}
    id_parts = _name_parts(attributes.get("id", ""))
    # Heading and section ids are often slugs of their titles, e.g. "related-work".
    if (
        tag in HEADING_TAGS or tag == "section"
    ) and id_parts - BOILERPLATE_NAMES - LAYOUT_NAMES:
        id_parts = set()
    class_parts = _name_parts(
        f"{attributes.get('class', '')} {attributes.get('role', '')}"
    )
    return names | BOILERPLATE_NAMES & (id_parts | class_parts)


def _name_parts(labels: str) -> set[str]:
    filtered = " ".join(
        label for label in labels.split() if not label.startswith(LAYOUT_PREFIXES)
    )
    return set(map(str.lower, _NAME_PARTS.findall(filtered)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
