"""Parse HTML into a tree of visible elements, inferring omitted tags as a browser would."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tags("h1 h2 h3 h4 h5 h6")
LISTS = _tags("ul ol menu dir")
CELLS = _tags("td th")
BLOCKS = HEADINGS | LISTS | _tags("""
    address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li main nav p pre search section summary table xmp
""")
_VOID = _tags("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tags("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED = _RAW_TEXT - _tags("textarea xmp") | _tags(
    "audio canvas datalist defs desc metadata rp template video"
)
_TABLE_SECTIONS = _tags("caption colgroup tbody tfoot thead")
_TABLE_PARTS = _TABLE_SECTIONS | CELLS | {"tr"}
_SCOPE = CELLS | _tags("button caption object table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, _SCOPE | {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
}

_MARKUP = re.compile(
    r"""<(?:(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?|[^>=]++)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_DECLARATION = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([^\s;!]*+)")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_MAX_DEPTH = 128


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True
    children: list[Element | str] = field(default_factory=list)


def parse(page: str) -> tuple[Element, str | None]:
    """Return the root of the visible tree and the first title. Runs in linear time, even on malformed HTML."""
    builder, title, position = _TreeBuilder(), None, 0
    while markup := _MARKUP.search(page, position):
        builder.text(_unescape(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.end(tag)
        elif tag and builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT:
            content = page[
                position : (
                    position := _RAW_TEXT_ENDS[tag].search(page, position).start()
                )
            ]
            builder.text(_unescape(content) if tag == "textarea" else content)
            if tag == "title" and title is None:
                title = " ".join(_unescape(content).split())
    builder.text(_unescape(page[position:]))
    return builder.open[0], title


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if text and parent.shows_text and not _is_collapsed(parent):
            parent.children.append(text)

    def start(self, tag: str, raw_attrs: str = "") -> bool:
        """Handle a start tag and return whether it leaves an element open."""
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and "table" not in self._depths
        ):
            return False
        self._imply_tags(tag)
        element = self._attach(tag, raw_attrs)
        in_xml = (
            "svg" in self._depths or "math" in self._depths or tag in ("svg", "math")
        )
        if tag in _VOID or in_xml and raw_attrs.endswith("/"):
            return False
        self._depths[tag].append(len(self.open))
        self.open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self._close_from(len(self.open) - 1)
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close({tag}, ("table", "template") if tag in _TABLE_PARTS else ())
        elif not self._close(
            {tag}, _SCOPE if tag in BLOCKS or tag in _NON_RENDERED else _SCOPE | BLOCKS
        ):
            if tag in ("p", "br"):
                self._attach(tag, "")

    def _imply_tags(self, tag: str) -> None:
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.end(self.open[-1].tag)
        if tag in _TABLE_PARTS:
            parents = (
                {"table"}
                if tag in _TABLE_SECTIONS
                else {"table", "tbody", "tfoot", "thead"}
            )
            self._close_from(
                self._innermost(parents | {"tr"} if tag in CELLS else parents) + 1
            )
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")

    def _attach(self, tag: str, raw_attrs: str) -> Element:
        """Create an element and attach it unless hidden. Beyond the depth limit, merge its text into the parent."""
        parent = self.open[-1]
        element = Element(tag, shows_text=parent.shows_text)
        if raw_attrs:
            element.attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)[::-1]
            }
            element.style = dict(
                _DECLARATION.findall(element.attributes.get("style", "").lower())
            )
            if element.style.get("visibility") in ("visible", "hidden", "collapse"):
                element.shows_text = element.style["visibility"] == "visible"
        if _is_hidden(element) or _is_collapsed(parent) and tag != "summary":
            return element
        if len(self.open) <= _MAX_DEPTH:
            parent.children.append(element)
        else:
            element.children = parent.children
            element.children.append(
                " " if tag in BLOCKS or tag in CELLS or tag == "br" else ""
            )
        return element

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        depth = self._innermost(tags)
        if in_scope := depth > 0 and depth >= self._innermost(boundary_tags):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]


def _is_hidden(element: Element) -> bool:
    if element.tag in _NON_RENDERED or element.style.get("opacity") == "0":
        return True
    hidden_by_default = (
        "hidden" in element.attributes
        or element.tag == "dialog"
        and "open" not in element.attributes
    )
    return element.style.get("display", "none" if hidden_by_default else "") == "none"


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
