"""A small template language for chat formats, compiled to Python closures.

A template holds text, ``{{ value }}`` and the tags ``{% for x in y %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% endif %}``, ``{% endfor %}`` and
``{% generation %} ... {% endgeneration %}``, which marks the text a model is trained
to write.  Values are names, fields (``turn.role``), quoted strings, whole numbers,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and filters (``| escape``).

Templates cannot reach anything else: a field is a dictionary key, never an
attribute, nothing can be called but the filters given, and only ``for`` repeats.
The template is parsed into a syntax tree, constants are folded, and each node
becomes a closure, so that rendering does no parsing and no name lookup by kind.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
WORD = re.compile(r"""\s*(?:(\d+)|'([^']*)'|"([^"]*)"|([A-Za-z_]\w*)|(==|!=|[.+|()]))""")
KEYWORDS = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template does not follow the language, or asks for a value that is not there."""


class Node(NamedTuple):
    """A node of the syntax tree; the meaning of ``parts`` depends on ``kind``."""

    kind: str
    parts: tuple


class Rendered(NamedTuple):
    text: str
    generated: list[tuple[int, int]]  # begin and end of each marked part, in characters


def _constant(value) -> Node:
    return Node("constant", (value,))


class _Expression:
    """Reads one expression, loosest binding first: or, and, not, comparison, +, filters and fields."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            match = WORD.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            number, single, double, name, sign = match.groups()
            if number is not None:
                self.words.append(("value", int(number)))
            elif name is None and sign is None:
                self.words.append(("value", single if single is not None else double))
            else:
                self.words.append(("sign" if sign or name in KEYWORDS else "name", sign or name))
            at = match.end()

    def take(self, *signs: str) -> str | None:
        if self.words and self.words[0][0] == "sign" and self.words[0][1] in signs:
            return self.words.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.words or self.words[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.words.pop(0)[1]

    def whole(self) -> Node:
        node = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Node(sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a ) is missing")
        elif self.words and self.words[0][0] == "value":
            node = _constant(self.words.pop(0)[1])
        else:
            node = Node("name", (self.name(),))
        while sign := self.take(".", "|"):
            node = Node("field" if sign == "." else "filter", (node, self.name()))
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    blocks: list[tuple[str, tuple, list[Node]]] = [("template", (), [])]

    def close(*kinds: str) -> tuple[str, tuple, list[Node]]:
        if blocks[-1][0] not in kinds:
            raise TemplateError(f"end of {' or '.join(kinds)} inside {blocks[-1][0]}")
        return blocks.pop()

    at = 0
    for match in TAG.finditer(template):
        if match.start() > at:
            blocks[-1][2].append(_constant(template[at:match.start()]))
        at = match.end()
        if match[1] is not None:
            blocks[-1][2].append(_Expression(match[1]).whole())
            continue
        tag, _, rest = match[2].strip().partition(" ")
        if tag == "for":
            expression = _Expression(rest)
            name = expression.name()
            if not expression.take("in"):
                raise TemplateError("for needs in")
            blocks.append(("for", (name, expression.whole()), []))
        elif tag in ("if", "generation"):
            blocks.append((tag, (_Expression(rest).whole(),) if tag == "if" else (), []))
        elif tag in ("elif", "else"):
            _, (*done, test), body = close("if")
            test_next = _Expression(rest).whole() if tag == "elif" else _constant(True)
            blocks.append(("if", (*done, (test, Node("all", tuple(body))), test_next), []))
        elif tag == "endif":
            _, (*done, test), body = close("if")
            blocks[-1][2].append(Node("if", (*done, (test, Node("all", tuple(body))))))
        elif tag in ("endfor", "endgeneration"):
            kind, parts, body = close(tag[3:])
            blocks[-1][2].append(Node(kind, (*parts, Node("all", tuple(body)))))
        else:
            raise TemplateError(f"unknown tag {tag!r}")
    blocks[-1][2].append(_constant(template[at:]))
    return Node("all", tuple(close("template")[2]))


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """The tree with everything computed that no input can change."""
    if node.kind in OPERATIONS or node.kind == "filter":
        inner = [fold(p, filters) if isinstance(p, Node) else p for p in node.parts]
        if all(not isinstance(p, Node) or p.kind == "constant" for p in inner):
            if node.kind == "filter":
                return _constant(_filter(filters, inner[1])(inner[0].parts[0]))
            return _constant(OPERATIONS[node.kind](*(p.parts[0] for p in inner)))
        return Node(node.kind, tuple(inner))
    if node.kind == "if":
        branches = []
        for test, body in node.parts:
            test = fold(test, filters)
            if test.kind == "constant" and not test.parts[0]:
                continue
            branches.append((test, fold(body, filters)))
            if test.kind == "constant":
                break
        if branches and branches[0][0].kind == "constant":
            return branches[0][1]
        return Node("if", tuple(branches)) if branches else Node("all", ())
    if node.kind == "all":
        parts: list[Node] = []
        for part in (fold(p, filters) for p in node.parts):
            for piece in part.parts if part.kind == "all" else (part,):
                if piece.kind == "constant" and parts and parts[-1].kind == "constant":
                    parts[-1] = _constant(_text(parts[-1].parts[0]) + _text(piece.parts[0]))
                else:
                    parts.append(piece)
        return Node("all", tuple(parts))
    return Node(node.kind, tuple(fold(p, filters) if isinstance(p, Node) else p for p in node.parts))


def _text(value) -> str:
    return "" if value is None else str(value)


def _filter(filters: Mapping[str, Callable], name: str) -> Callable:
    if name not in filters:
        raise TemplateError(f"unknown filter {name!r}")
    return filters[name]


class _Output:
    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind, parts = node
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        def named(scope):
            if parts[0] not in scope:
                raise TemplateError(f"no value {parts[0]!r}")
            return scope[parts[0]]
        return named
    inner = [_value(p, filters) for p in parts if isinstance(p, Node)]
    if kind == "field":
        def field(scope):
            holder = inner[0](scope)
            if not isinstance(holder, Mapping) or parts[1] not in holder:
                raise TemplateError(f"no field {parts[1]!r}")
            return holder[parts[1]]
        return field
    if kind == "filter":
        change = _filter(filters, parts[1])
        return lambda scope: change(inner[0](scope))
    if kind == "and":
        return lambda scope: inner[0](scope) and inner[1](scope)
    if kind == "or":
        return lambda scope: inner[0](scope) or inner[1](scope)
    operation = OPERATIONS[kind]
    return lambda scope: operation(*(f(scope) for f in inner))


def _writer(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, _Output], None]:
    """A closure that writes what a node renders to."""
    kind, parts = node
    if kind == "all":
        writers = [_writer(p, filters) for p in parts]

        def write_all(scope, out):
            for write in writers:
                write(scope, out)
        return write_all
    if kind == "for":
        name, items, body = parts[0], _value(parts[1], filters), _writer(parts[2], filters)

        def write_each(scope, out):
            for item in items(scope):
                body({**scope, name: item}, out)
        return write_each
    if kind == "if":
        branches = [(_value(test, filters), _writer(body, filters)) for test, body in parts]

        def write_first(scope, out):
            for test, body in branches:
                if test(scope):
                    return body(scope, out)
        return write_first
    if kind == "generation":
        marked = _writer(parts[0], filters)

        def write_marked(scope, out):
            begin = out.length
            marked(scope, out)
            out.generated.append((begin, out.length))
        return write_marked
    value = _value(node, filters)
    return lambda scope, out: out.write(_text(value(scope)))


def compile_template(template: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., Rendered]:
    """A function that renders the template from the names it is given."""
    filters = filters or {}
    write = _writer(fold(parse(template), filters), filters)

    def render(**names) -> Rendered:
        out = _Output()
        write(names, out)
        return Rendered("".join(out.parts), out.generated)

    return render
