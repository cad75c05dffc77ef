"""A minimal DOM tree built with the standard library's HTMLParser and a stack of open elements."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

TABLE_TAG_LEVELS = {"thead": 1, "tbody": 1, "tfoot": 1, "tr": 2, "td": 3, "th": 3}
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict = field(default_factory=dict)
    nodes: list = field(default_factory=list)

    def walk(self):
        for node in self.nodes:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def all(self, *names):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.name in names
        ]

    def first(self, *path):
        """Follow a tag path via the first matching descendant at each step, or return None."""
        match = next(iter(self.all(path[0])), None)
        return match.first(*path[1:]) if match and path[1:] else match

    def children(self, name):
        return [
            node
            for node in self.nodes
            if isinstance(node, Element) and node.name == name
        ]

    def pieces(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def has(self, name, value):
        actual = self.attributes.get(name)
        return value in (actual or "").split() if name == "class" else actual == value


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("")
        self.stack = [self.root]
        self.tags = []
        self.feed(html or "")
        has_truncated_tag = self.rawdata.startswith("<") and self.rawdata != "<"
        if not has_truncated_tag:
            self.close()

    def open_in_table(self):
        """Return the stack indices from the innermost open table (or the root) onwards."""
        table_indices = [
            i for i, element in enumerate(self.stack) if element.name == "table"
        ]
        return range(max(table_indices, default=0), len(self.stack))

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)
        for i in self.open_in_table() if tag in TABLE_TAG_LEVELS else ():
            if TABLE_TAG_LEVELS.get(self.stack[i].name, 0) >= TABLE_TAG_LEVELS[tag]:
                del self.stack[i:]
                break
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.stack[-1].nodes.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_endtag(self, tag):
        self.tags.append(f"/{tag}")
        for i in reversed(self.open_in_table()):
            if self.stack[i].name == tag:
                del self.stack[i:]
                break
        self.handle_comment("")

    def handle_comment(self, data):
        self.stack[-1].nodes.append(Element("!"))

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.name in ("script", "style"):
            return
        if parent.nodes and isinstance(parent.nodes[-1], str):
            data = parent.nodes.pop() + data
        parent.nodes.append(data)
