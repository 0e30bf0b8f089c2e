"""Chat templates: a small template language compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks
``{% for name in expression %}``, ``{% if expression %}`` with ``elif`` and
``else``, and ``{% generation %}``, whose output is marked as what a model
learns to write; each ends with ``{% endfor %}`` and so on.  Expressions have
strings, whole numbers, ``true``, ``false``, ``none``, variables, ``a.b`` and
``a['b']``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and
the filters given to the compiler.  They read only the given values: names
after a dot are keys of mappings, never attributes, and nothing can be called.

The text is parsed to a syntax tree, constant parts are computed once, and
the tree becomes nested closures that append to a list.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """The template's text is wrong."""


@dataclass(frozen=True)
class Node:
    """``kind`` with its operands: nodes, names or constants."""

    kind: str
    parts: tuple = ()


_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+.|()\[\]]))")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, text: str):
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            match = _TOKEN.match(text, at)
            if not match:
                raise TemplateError(f"unexpected {text[at:].strip()[:20]!r}")
            kind = match.lastindex
            self.tokens.append((("", "string", "number", "name", "sign")[kind], match[kind]))
            at = match.end()
        self.tokens.append(("end", ""))
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[self.at]
        if kind in ("sign", "name") and text in wanted:
            self.at += 1
            return text
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing before {self.tokens[self.at][1]!r}")

    def name(self) -> str:
        kind, text = self.tokens[self.at]
        if kind != "name":
            raise TemplateError(f"a name is missing before {text!r}")
        self.at += 1
        return text

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def _chain(self, signs: tuple[str, ...], below: Callable[[], Node]) -> Node:
        node = below()
        while sign := self.take(*signs):
            node = Node(sign, (node, below()))
        return node

    def either(self) -> Node:
        return self._chain(("or",), lambda: self._chain(("and",), self.negated))

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self._chain(("==", "!="), self.sum)

    def sum(self) -> Node:
        return self._chain(("+",), self.filtered)

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            node = Node("filter", (self.name(), node))
        return node

    def value(self) -> Node:
        kind, text = self.tokens[self.at]
        if self.take("("):
            node = self.either()
            self.need(")")
        elif kind == "string":
            self.at += 1
            node = Node("constant", (re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S),))
        elif kind == "number":
            self.at += 1
            node = Node("constant", (int(text),))
        else:
            name = self.name()
            node = Node("constant", (_CONSTANTS[name],)) if name in _CONSTANTS else Node("variable", (name,))
        while sign := self.take(".", "["):
            key = Node("constant", (self.name(),)) if sign == "." else self.either()
            node = Node("item", (node, key))
            if sign == "[":
                self.need("]")
        return node


def parse(text: str) -> Node:
    """The syntax tree of a template."""
    open_blocks: list[tuple[str, Any, list]] = [("template", None, [])]
    at = 0
    for match in _PARTS.finditer(text):
        body = open_blocks[-1][2]
        if match.start() > at:
            body.append(Node("constant", (text[at : match.start()],)))
        at = match.end()
        if match[1] is not None:
            body.append(_Expression(match[1]).whole())
            continue
        word, _, rest = match[2].strip().partition(" ")
        if word == "for":
            name, sep, values = rest.partition(" in ")
            if not sep or not name.strip().isidentifier():
                raise TemplateError(f"unclear loop: {rest!r}")
            open_blocks.append(("for", (name.strip(), _Expression(values).whole()), []))
        elif word == "if":
            open_blocks.append(("if", [], []))
            open_blocks.append(("branch", _Expression(rest).whole(), []))
        elif word in ("elif", "else") and open_blocks[-1][0] == "branch":
            _, test, own = open_blocks.pop()
            open_blocks[-1][1].append((test, Node("all", tuple(own))))
            open_blocks.append(("branch", _Expression(rest).whole() if word == "elif" else Node("constant", (True,)), []))
        elif word == "generation":
            open_blocks.append(("generation", None, []))
        elif word == "endif" and open_blocks[-1][0] == "branch":
            _, test, own = open_blocks.pop()
            _, branches, _ = open_blocks.pop()
            open_blocks[-1][2].append(Node("if", (*branches, (test, Node("all", tuple(own))))))
        elif word in ("endfor", "endgeneration") and open_blocks[-1][0] == word[3:]:
            kind, head, own = open_blocks.pop()
            open_blocks[-1][2].append(Node(kind, (*(head or ()), Node("all", tuple(own)))))
        else:
            raise TemplateError(f"unexpected block {match[2].strip()!r}")
    if len(open_blocks) > 1:
        raise TemplateError(f"the last {open_blocks[-1][0]!r} isn't closed")
    if at < len(text):
        open_blocks[0][2].append(Node("constant", (text[at:],)))
    return Node("all", tuple(open_blocks[0][2]))


def fold(node: Any, filters: Mapping[str, Callable[[str], str]]) -> Any:
    """The tree with constant expressions computed, neighbouring texts joined and dead branches gone."""
    if isinstance(node, tuple):
        return tuple(fold(part, filters) for part in node)
    if not isinstance(node, Node) or node.kind in ("constant", "variable"):
        return node
    node = Node(node.kind, fold(node.parts, filters))
    if node.kind == "all":
        parts: list[Node] = []
        for part in node.parts:
            inner = part.parts if part.kind == "all" else (part,)
            for p in inner:
                if p.kind == "constant" and parts and parts[-1].kind == "constant":
                    parts[-1] = Node("constant", (_text(parts[-1].parts[0]) + _text(p.parts[0]),))
                else:
                    parts.append(p)
        return Node("all", tuple(parts))
    if node.kind == "if":
        live = []
        for test, body in node.parts:
            if test.kind != "constant" or test.parts[0]:
                live.append((test, body))
            if test.kind == "constant" and test.parts[0]:
                break
        if not live:
            return Node("all")
        return live[0][1] if live[0][0].kind == "constant" else Node("if", tuple(live))
    operands = [p for p in node.parts if isinstance(p, Node)]
    if node.kind not in ("for", "generation", "item") and all(p.kind == "constant" for p in operands):
        return Node("constant", (_value(node, filters)({}),))
    return node


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """A closure that computes an expression from the variables."""
    kind, parts = node.kind, node.parts
    if kind == "constant":
        return lambda names, value=parts[0]: value
    if kind == "variable":
        return lambda names, name=parts[0]: names.get(name)
    if kind == "filter":
        if parts[0] not in filters:
            raise TemplateError(f"no filter {parts[0]!r}")
        return lambda names, f=filters[parts[0]], v=_value(parts[1], filters): f(_text(v(names)))
    first, *rest = (_value(part, filters) for part in parts)
    if kind == "not":
        return lambda names: not first(names)
    second = rest[0]
    if kind == "item":

        def item(names: dict) -> Any:
            whole, key = first(names), second(names)
            if isinstance(whole, Mapping):
                return whole.get(key)
            if isinstance(whole, Sequence) and isinstance(key, int) and key < len(whole):
                return whole[key]
            return None

        return item
    if kind == "+":

        def add(names: dict) -> Any:
            a, b = first(names), second(names)
            return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)

        return add
    return {
        "and": lambda names: first(names) and second(names),
        "or": lambda names: first(names) or second(names),
        "==": lambda names: first(names) == second(names),
        "!=": lambda names: first(names) != second(names),
    }[kind]


class _Output:
    """Rendered pieces, their length so far, and the marked spans."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict, _Output], None]:
    """A closure that writes a part of the template."""
    if node.kind == "all":
        writers = [_writer(part, filters) for part in node.parts]

        def every(names: dict, out: _Output) -> None:
            for write in writers:
                write(names, out)

        return every
    if node.kind == "for":
        name, values, body = node.parts[0], _value(node.parts[1], filters), _writer(node.parts[2], filters)

        def loop(names: dict, out: _Output) -> None:
            for value in values(names) or ():
                body({**names, name: value}, out)

        return loop
    if node.kind == "if":
        branches = [(_value(test, filters), _writer(body, filters)) for test, body in node.parts]

        def choose(names: dict, out: _Output) -> None:
            for test, write in branches:
                if test(names):
                    return write(names, out)

        return choose
    if node.kind == "generation":
        body = _writer(node.parts[0], filters)

        def mark(names: dict, out: _Output) -> None:
            start = out.length
            body(names, out)
            out.marked.append((start, out.length))

        return mark
    value = _value(node, filters)
    return lambda names, out: out.add(_text(value(names)))


def compile_template(
    text: str, filters: Mapping[str, Callable[[str], str]]
) -> Callable[[Mapping[str, Any]], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its marked spans, in code points."""
    write = _writer(fold(parse(text), filters), filters)

    def render(names: Mapping[str, Any]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(dict(names), out)
        return "".join(out.pieces), out.marked

    return render
