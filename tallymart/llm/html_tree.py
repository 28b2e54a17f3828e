"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main nav p pre search section summary table xmp".split()
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = _RAW_TEXT_TAGS - {"textarea", "xmp"} | set(
    "audio canvas datalist defs desc rp template video".split()
)
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}

# Each start tag maps to (tags to close, scope boundaries). It implicitly closes the outermost open match in scope.
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"},
        (_TABLE_PART_TAGS, {"table", "template"}),
    ),
}

# As in browsers, an element nested deeper than this becomes a sibling of its parent. Its text is preserved.
_MAX_DEPTH = 128

# Matches a comment, tag or declaration. Unterminated markup extends to the end of input, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*+")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    # As in CSS, ``display: none`` hides the whole subtree, while a child can override ``visibility: hidden``.
    displayed: bool = True
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list)

    def shows(self, child_tag: str | None) -> bool:
        collapsed = (
            self.tag == "details"
            and "open" not in self.attributes
            and child_tag != "summary"
        )
        return self.displayed and not collapsed


def build_tree(html: str) -> Element:
    """Return the page body, keeping only what a browser without style sheets would display. Accepts any string."""
    stack = [Element("body", {})]
    for kind, value, attributes in _tokens(
        html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if kind == "text":
            if stack[-1].shows(None) and stack[-1].visible:
                stack[-1].children.append(value)
        elif value in ("html", "head", "body"):
            continue
        elif kind == "start" or value == "br":
            _handle_start_tag(stack, value, attributes)
        else:
            _handle_end_tag(stack, value)
    return stack[0]


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield "text", _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag:
            yield "end" if match["end"] else "start", tag, match["attributes"]
        if tag in _RAW_TEXT_TAGS and not match["end"]:
            content = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            pos += len(content)
            yield "text", (
                _decode_entities(content) if tag == "textarea" else content
            ), ""
    yield "text", _decode_entities(html[pos:]), ""


def _decode_entities(text: str) -> str:
    # Truncate numeric entities to eight digits (already outside Unicode): ``int`` rejects thousands of digits.
    return unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _handle_start_tag(stack: list[Element], tag: str, attribute_text: str) -> None:
    if tag in _TABLE_PART_TAGS and not any(element.tag == "table" for element in stack):
        tag = "div"
    if tag in _IMPLIED_END_TAGS:
        while _close_element(stack, *_IMPLIED_END_TAGS[tag]):
            pass
    if tag in BLOCK_TAGS:
        _close_element(stack, {"p"}, _SCOPE_TAGS)
    if tag in HEADING_TAGS and stack[-1].tag in HEADING_TAGS:
        stack.pop()
    if tag in CELL_TAGS and not _find_open_element(stack, {"tr"}, {"table"}):
        _handle_start_tag(stack, "tr", "")

    element = _create_element(tag, attribute_text, parent=stack[-1])
    is_self_closing = (
        tag in _VOID_TAGS
        or attribute_text.endswith("/")
        and (tag == "svg" or _find_open_element(stack, {"svg", "math"}, ()))
    )
    if len(stack) >= _MAX_DEPTH and not is_self_closing:
        stack.pop()
    if element.displayed:
        stack[-1].children.append(element)
    if not is_self_closing:
        stack.append(element)


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if tag in _TABLE_PART_TAGS or tag == "table":
        _close_element(stack, {tag}, {"table", "template"})
    elif tag == "template":
        _close_element(stack, {tag}, ())
    elif tag in BLOCK_TAGS:
        if (
            not _close_element(
                stack, HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
            )
            and tag == "p"
        ):
            stack[-1].children.append(Element("p", {}))
    elif depth := _find_open_element(stack, {tag}, _SCOPE_TAGS):
        # Closing an inline element leaves its unclosed blocks open, unless the inline element is not displayed.
        stack[depth:] = [
            element
            for element in stack[depth + 1 :]
            if element.tag in BLOCK_TAGS and stack[depth].displayed
        ]


def _find_open_element(stack: list[Element], tags, scope_tags) -> int:
    """Return the depth of the innermost open element in ``tags``, or 0 if none. The search stops at ``scope_tags``."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            return depth
        if stack[depth].tag in scope_tags:
            break
    return 0


def _close_element(stack: list[Element], tags, scope_tags) -> bool:
    if depth := _find_open_element(stack, tags, scope_tags):
        del stack[depth:]
    return depth > 0


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
    }
    style = {}
    if "style" in attributes:
        declarations = (
            declaration.partition(":")
            for declaration in attributes["style"].lower().split(";")
        )
        style = {
            name.strip(): value.partition("!")[0].strip()
            for name, _, value in declarations
        }
    hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    displayed = (
        tag not in _HIDDEN_TAGS
        and style.get("display", "none" if hidden else "") != "none"
    )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    return Element(tag, attributes, displayed and parent.shows(tag), visible)
