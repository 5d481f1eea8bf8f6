"""Per-document helpers for XML and HTML, called inside Spark tasks.

Spark's XML functions fail the job on a single malformed document, ignore namespaces and mishandle mixed
content. Real-world HTML is also not valid XML.
"""

import html
import re
from collections.abc import Container, Iterator
from urllib.parse import urljoin
from xml.etree import ElementTree

_HTML_MARKUP = re.compile(
    r"""<(?:
        # An element that holds no other elements, with its content
        (?=[sStTnN]) (?i: (script|noscript|style|title|textarea) (?=[\s/>]) (?: [^<]++ | <(?!/\1[\s/>]) )*+ ) [^>]*+ >?
        # A start or end tag: the slash, the name and the attributes
      | (/?) ([a-zA-Z][^\s/>]*+) ([^>=]*+ (?: =\s*+ (?: "[^"]*+" | '[^']*+' | (?!["'])[^\s>]*+ ) [^>=]*+ )*+) >
        # A comment
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        # A doctype or the like, and a tag that was cut off
      | [!?/] [^>]*+ >? | [a-zA-Z] .*
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, '&copy=1' is part of a query string and not a copyright sign.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)", re.ASCII)

_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = frozenset(
    """address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
# The open elements that each start tag implicitly closes, and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    **{tag: {tag} for tag in ("a", "li", "tr", "option")},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}
_SCOPE_BOUNDARY_TAGS = {
    "li": ("ul", "ol", "menu", "table"),
    "dt": ("dl", "table"),
    "dd": ("dl", "table"),
}
# The end tag of a non-block element, such as a span, is ignored while one of these is open inside it.
_BLOCK_TAGS = _PARAGRAPH_CLOSING_TAGS | frozenset(
    "button caption tbody td tfoot th thead tr".split()
)
_LINE_BREAK = "\0"


def parse_xml(text: str) -> ElementTree.Element:
    """Parse an XML document and return its root. Raises ``ElementTree.ParseError`` if it is malformed."""
    if "\0" in text:
        # NUL characters would make the parser detect the encoding as UTF-16.
        raise ElementTree.ParseError("the text holds NUL characters")
    return ElementTree.fromstring(text)


def resolve_link(page_url: str, href: str) -> str:
    """Resolve a link to an absolute URL, or return it unchanged if it cannot be resolved."""
    try:
        return urljoin(page_url, href.strip(" \t\n\r\f"))
    except ValueError:
        return href


class HtmlElement:
    """An HTML element whose attributes and text are decoded lazily."""

    __slots__ = ("tag", "parent", "_markup", "_texts", "_start", "_end")

    def __init__(
        self, tag: str, markup: str, parent: "HtmlElement | None", texts: list[str]
    ) -> None:
        self.tag = tag
        self.parent = parent
        self._markup = markup
        self._texts = texts
        self._start = len(texts)
        self._end = None

    def attributes(self) -> dict[str, str]:
        """Return attribute values keyed by lowercase name, keeping the first of any duplicates."""
        attrs = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self._markup
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ATTRIBUTE_ENTITY.sub(
                    lambda entity: html.unescape(entity[0]), value
                )
            attrs.setdefault(name.lower(), value)
        return attrs

    def css_class(self) -> str:
        return self.attributes().get("class", "")

    def ancestors(self, tag: str) -> Iterator["HtmlElement"]:
        element = self.parent
        while element is not None:
            if element.tag == tag:
                yield element
            element = element.parent

    def visible_text(self) -> str:
        """Return the visible text with whitespace collapsed, ``<br>`` converted to a newline and lines stripped."""
        text = "".join(map(html.unescape, self._texts[self._start : self._end]))
        return "\n".join(
            [" ".join(line.split()) for line in text.split(_LINE_BREAK)]
        ).strip()


def html_elements(page_html: str) -> list[HtmlElement]:
    """Parse a page into elements in document order, inferring optional end tags as a browser would."""
    parts = _HTML_MARKUP.split(page_html.replace(_LINE_BREAK, ""))
    texts = []
    elements = []
    open_elements = [None]
    open_tags = []
    template_depth = 0

    def close_in_scope(tags: set[str], boundary_tags: Container[str]) -> None:
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth] in tags:
                for element in open_elements[depth + 1 :]:
                    element._end = len(texts)
                del open_tags[depth:], open_elements[depth + 1 :]
                return
            if open_tags[depth] in boundary_tags:
                return

    for is_end_tag, name, markup, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = name and name.lower()
        if tag == "template":
            template_depth = max(template_depth + (-1 if is_end_tag else 1), 0)
        elif template_depth:
            continue
        elif tag == "br":
            texts.append(_LINE_BREAK)
        elif is_end_tag:
            if open_tags and open_tags[-1] == tag:
                open_tags.pop()
                open_elements.pop()._end = len(texts)
            else:
                close_in_scope(
                    {tag},
                    (
                        _SCOPE_BOUNDARY_TAGS.get(tag, ("table",))
                        if tag in _BLOCK_TAGS or tag == "a"
                        else _BLOCK_TAGS
                    ),
                )
        elif tag:
            if tag in _IMPLIED_END_TAGS and not _IMPLIED_END_TAGS[tag].isdisjoint(
                open_tags
            ):
                close_in_scope(
                    _IMPLIED_END_TAGS[tag], _SCOPE_BOUNDARY_TAGS.get(tag, ("table",))
                )
            if tag in _PARAGRAPH_CLOSING_TAGS and "p" in open_tags:
                close_in_scope({"p"}, ("table", "button"))
            if tag not in _VOID_TAGS:
                element = HtmlElement(tag, markup, open_elements[-1], texts)
                elements.append(element)
                open_elements.append(element)
                open_tags.append(tag)
        if text and not template_depth:
            texts.append(text)
    return elements
