"""Rating fields from a stored product page, with the standard library's HTML parser.

This is the per-row helper behind the page jobs; Spark runs it on Arrow
batches (see ``operators.pages``). The tree is built the lenient way browsers'
simplest builders do: void elements close themselves, an end tag closes the
most recent open element of that name and is ignored when none is open, and
unclosed elements stay open. Comments are dropped and the text of script and
style elements is never searched or returned.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
})
# Elements whose content is raw text, not markup.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})

MISSING_RATING = "N/A"
MISSING_VOTES = "0"
MISSING_NAME = "Unknown"


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def text(self) -> str:
        """All descendant text (script and style content excluded)."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def single_string(self) -> str | None:
        """The text of an element whose only child is text, or an element with that property."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, str):
                return child
            if child.tag in RAW_TEXT_ELEMENTS:
                return None
            node = child

    def iter(self):
        """Elements in document order (pre-order)."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]

    def _append_text(self, data: str) -> None:
        children = self.open[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self._append_text(data)

    def handle_comment(self, data):
        pass


def parse_html(html: str | None) -> Element:
    """Document tree of ``html``; a parser failure keeps what was built so far."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


def _find(root: Element, tag: str, attr: str | None = None, value: str | None = None) -> Element | None:
    for el in root.iter():
        if el.tag == tag and (attr is None or el.attrs.get(attr) == value):
            return el
    return None


def extract_fields(html: str | None) -> tuple[str, str, str, bool, bool]:
    """(name, current_rating, total_votes, has_rating, has_name) of one page.

    * rating: text of the first ``span itemprop="ratingValue"``, else 'N/A'
    * votes: text of the first ``span itemprop="ratingCount"``, else '0'
    * name: text of the first ``h1 itemprop="name"``, else of the first ``b``
      holding a single string, else 'Unknown'

    Text is every descendant string with entities decoded and outer white
    space removed; an empty element gives ''. ``has_rating`` is False when the
    rating span is absent or its text is empty; ``has_name`` is False when
    neither name element exists.
    """
    root = parse_html(html)
    rating_el = _find(root, "span", "itemprop", "ratingValue")
    votes_el = _find(root, "span", "itemprop", "ratingCount")
    name_el = _find(root, "h1", "itemprop", "name")
    if name_el is None:
        name_el = next((el for el in root.iter() if el.tag == "b" and el.single_string() is not None), None)
    name, rating, votes = clean_extracted_fields(
        *(el.text() if el is not None else None for el in (name_el, rating_el, votes_el)))
    return name, rating, votes, rating_el is not None and rating != "", name_el is not None


def clean_extracted_fields(name: str | None, rating: str | None, votes: str | None) -> tuple[str, str, str]:
    """Outer white space removed; a missing element takes its default ('Unknown', 'N/A', '0').

    An element that exists but holds no text gives '' rather than the default.
    """
    return (name.strip() if name is not None else MISSING_NAME,
            rating.strip() if rating is not None else MISSING_RATING,
            votes.strip() if votes is not None else MISSING_VOTES)
