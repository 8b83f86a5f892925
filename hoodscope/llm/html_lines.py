"""Extract lines of text from an HTML page and classify each by its enclosing markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Line roles inferred from markup. FURNITURE is boilerplate; INSET is inside the article but outside any prose element.
UNDECLARED, FURNITURE, INSET, PROSE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\b[^>]*>?|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Keywords in a class, id or role that indicate boilerplate, excluding layout modifiers such as "has-sidebar".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)
    (?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|masthead|menu
      |nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor(?:ed)?|subscribe)
    (?![a-z])""",
    re.VERBOSE,
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre caption figcaption td th".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "button select svg canvas object audio video".split()
)
_CONTAINER_TAGS = "html body main article section header div ul ol dl table tr figure address details summary fieldset"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | frozenset(_CONTAINER_TAGS.split())
    | {"center", "br", "hr"}
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th".split())


class Line(NamedTuple):
    text: str
    role: int


def extract_page_lines(page: str) -> list[Line]:
    """Return one line per block, in page order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser, offset = _HtmlLineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > offset:
            parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        if markup["closes"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"].lower())
    parser.add_text(page[offset:])
    parser.end_line()
    return parser.lines


class _HtmlLineParser:
    """Tracks open elements and collects their text into lines, tolerating malformed HTML as a browser does."""

    def __init__(self):
        self.lines: list[Line] = []
        self._elements: list[tuple[str, int]] = [("", UNDECLARED)]
        self._open: Counter[str] = Counter()
        self._fragments: list[tuple[str, int, bool]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._pop("p")
            if (
                tag in _SIBLING_CLOSED_TAGS
                and self._elements[-1][0] in _SIBLING_CLOSED_TAGS
            ):
                self._pop(self._elements[-1][0])
        if tag not in _VOID_TAGS and not (
            tag in _BOILERPLATE_TAGS and attributes.endswith("/")
        ):
            self._elements.append(
                (tag, _classify_element(tag, attributes, self._elements[-1][1]))
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._pop(tag)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        self._fragments.append((text, self._elements[-1][1], self._open["a"] > 0))

    def end_line(self) -> None:
        """Flush the line, dropping boilerplate mixed with content. A link-only line outside prose is boilerplate."""
        if not self._fragments:
            return
        fragments, self._fragments = self._fragments, []
        content = [
            (role, is_link)
            for text, role, is_link in fragments
            if role != FURNITURE and text.strip()
        ]
        is_content = any(role == PROSE or not is_link for role, is_link in content)
        text = " ".join(
            "".join(
                text
                for text, role, _ in fragments
                if role != FURNITURE or not is_content
            ).split()
        )
        if text:
            self.lines.append(Line(text, max(content)[0] if is_content else FURNITURE))

    def _pop(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None if self._open.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._elements.pop()[0]
            self._open[closed_tag] -= 1


def _classify_element(tag: str, attributes: str, parent_role: int) -> int:
    if tag == "main":
        return INSET
    if parent_role == FURNITURE or tag in ("html", "body"):
        return parent_role
    values = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    names = (
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
        if values
        else ""
    )
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
    ):
        return FURNITURE
    if (
        tag == "article"
        or values.get("role") == "main"
        or values.get("itemprop") == "articlebody"
    ):
        return FURNITURE if "comment" in names.split() else INSET
    if (
        _BOILERPLATE_NAME_PATTERN.search(names)
        or parent_role == UNDECLARED
        and (tag == "header" or "header" in names)
    ):
        return FURNITURE
    return PROSE if parent_role == INSET and tag in _PROSE_TAGS else parent_role
