"""An element tree built with the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
HIDDEN_TAGS = {"script", "style"}


@dataclass(eq=False)
class Element:
    tag: str | None
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def inside(self, tags: str = "") -> list["Element"]:
        """Return descendants in document order, optionally filtered by space-separated tag names."""
        descendants = [
            element
            for child in self.children
            if isinstance(child, Element)
            for element in (child, *child.inside())
        ]
        return [
            element
            for element in descendants
            if not tags or element.tag in tags.split()
        ]

    def nodes(self) -> list[tuple[str, "Element"]]:
        """Return the non-empty trimmed text nodes as (text, parent) pairs."""
        text_nodes = []
        for child in [] if self.tag in HIDDEN_TAGS else self.children:
            text_nodes += (
                child.nodes() if isinstance(child, Element) else [(child.strip(), self)]
            )
        return [(text, parent) for text, parent in text_nodes if text]

    def text(self, separator: str = "") -> str:
        return separator.join(text for text, _ in self.nodes())

    def texts(self, tags: str, separator: str = "") -> list[str]:
        return [element.text(separator) for element in self.inside(tags)]

    def having(self, attribute: str, value: str, tags: str = "") -> list["Element"]:
        return [
            element
            for element in self.inside(tags)
            if element.attributes.get(attribute) == value
        ]

    def later_siblings(self) -> list["Element"]:
        siblings = self.parent.children if self.parent else [self]
        return [
            sibling
            for sibling in siblings[siblings.index(self) + 1 :]
            if isinstance(sibling, Element)
        ]

    def and_ancestors(self) -> list["Element"]:
        return [self, *self.parent.and_ancestors()] if self.tag else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element(None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(element)
        self.current, self.in_text = (
            self.current if tag in VOID_TAGS else element
        ), False

    def handle_endtag(self, tag):
        matches = [
            element for element in self.current.and_ancestors() if element.tag == tag
        ]
        self.current, self.in_text = (
            matches[0].parent if matches else self.current
        ), False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        children = self.current.children
        children.append(children.pop() + data if self.in_text else data)
        self.in_text = True


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    # Close an unterminated script or comment at the end of the input, as a browser does.
    if builder.current.tag in HIDDEN_TAGS:
        builder.feed(f"</{builder.current.tag}>")
    elif builder.rawdata.startswith("<!--"):
        builder.feed("-->")
    builder.close()
    return builder.root
