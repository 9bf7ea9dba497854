"""A small template language for chat formats, compiled to Python closures.

    {% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>
    {% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
    {% else %}{{ m.text | escape }}{% endif %}<|im_end|>{% endfor %}

A template is parsed into a syntax tree, its constant parts are folded, and each
node becomes a closure. Templates see only the values passed to them: names,
keys of mappings (``m.role`` or ``m['role']``), literals, ``== != and or not +`` and
the filters below. ``{% set x = ... %}`` names a value until its loop's turn ends, and
``loop`` tells where a loop is. A ``-`` inside a tag's brackets removes the white space
next to it, and ``{# ... #}`` is left out. Anything else is refused with a ValueError.
Rendering yields pieces of text, each marked as generated by the model or not,
and reads ``messages`` once, so a conversation need not fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_INSIDE = rf"""(?:{_QUOTED}|[^'"])*?"""
_TAG = re.compile(rf"\{{%-?\s*(?P<statement>{_INSIDE})\s*-?%\}}|\{{\{{-?\s*(?P<output>{_INSIDE})\s*-?\}}\}}|\{{#(?P<comment>.*?)#\}}", re.DOTALL)
_TOKEN = re.compile(rf"\s*(?:(?P<text>{_QUOTED})|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[|.+()\[\]]))", re.DOTALL)
_BACKSLASHED = {"n": "\n", "t": "\t", "r": "\r", "\\": "\\", "'": "'", '"': '"'}
_LOOP_KEYS = ("index", "index0", "first", "last")
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without ``<|``, which begins every control string: a backslash
    goes between the two characters, one more than stood there."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Key(NamedTuple):
    of: Any
    name: str


class Apply(NamedTuple):
    """An operator or filter applied to arguments."""

    name: str
    args: tuple


class Output(NamedTuple):
    value: Any


class If(NamedTuple):
    test: Any
    then: tuple
    other: tuple


class For(NamedTuple):
    name: str
    over: Any
    body: tuple


class Set(NamedTuple):
    name: str
    value: Any


class Generation(NamedTuple):
    body: tuple


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
_FUNCTIONS = _OPERATORS | FILTERS
_Segments = Iterator[tuple[str, bool]]
_END = object()


def _literal(quoted: str) -> str:
    """The text that a literal stands for."""
    def character(m: re.Match) -> str:
        if m[1] not in _BACKSLASHED:
            raise ValueError(f"unknown escape {m[0]!r} in {quoted!r}")
        return _BACKSLASHED[m[1]]

    return re.sub(r"\\(.)", character, quoted[1:-1], flags=re.DOTALL)


class _Expression:
    """Recursive descent over one expression; weaker operators call stronger ones."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            if not (m := _TOKEN.match(source, at)):
                raise ValueError(f"cannot read {source[at:]!r} in {source!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.source = source

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self):
        value = self.binary(("or",), ("and",), ("==", "!="), ("+",))
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return value

    def binary(self, *levels: tuple[str, ...]):
        if not levels:
            return self.filtered()
        if levels[0] == ("==", "!=") and self.take("not"):
            return Apply("not", (self.binary(*levels),))
        value = self.binary(*levels[1:])
        while sign := self.take(*levels[0]):
            value = Apply(sign, (value, self.binary(*levels[1:])))
        return value

    def filtered(self):
        value = self.value()
        while sign := self.take("|", ".", "["):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if sign == "[":
                if kind != "text" or not self.take("]"):
                    raise ValueError(f"a key in brackets must be a text in {self.source!r}")
                kind, name = "name", _literal(name)
            if value == Name("loop") and name not in _LOOP_KEYS:
                raise ValueError(f"loop has no {name!r} in {self.source!r}")
            if kind != "name" or sign == "|" and name not in FILTERS:
                raise ValueError(f"no such filter or key: {name!r} in {self.source!r}")
            value = Apply(name, (value,)) if sign == "|" else Key(value, name)
        return value

    def value(self):
        if self.take("("):
            value = self.binary(("or",), ("and",), ("==", "!="), ("+",))
            if not self.take(")"):
                raise ValueError(f"missing ) in {self.source!r}")
            return value
        kind, token = self.tokens.pop(0) if self.tokens else ("", "")
        if kind in ("text", "number"):
            return Const(_literal(token) if kind == "text" else int(token))
        if kind != "name":
            raise ValueError(f"a value is missing in {self.source!r}")
        return Const(token == "true") if token in ("true", "false") else Name(token)


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    pieces, at, trimmed = [], 0, False

    def text(end: int, trim: bool) -> tuple[str, str]:
        between = source[at:end].lstrip() if trimmed else source[at:end]
        if tag := re.search(r"\{[%{#]", between):
            raise ValueError(f"{between[tag.start():][:40]!r} is not closed")
        return "text", between.rstrip() if trim else between

    for m in _TAG.finditer(source):
        pieces += [text(m.start(), m[0][2] == "-"), (m.lastgroup, m[m.lastgroup])]
        at, trimmed = m.end(), m[0][-3] == "-"
    pieces.append(text(len(source), False))
    body, end = _block(iter(pieces))
    if end:
        raise ValueError(f"{end} closes nothing")
    return body


def _block(pieces: Iterator[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to the statement that ends or divides the block, and that statement."""
    nodes: list = []
    for kind, content in pieces:
        word, rest = [*content.split(None, 1), "", ""][:2] if kind == "statement" else ("", "")
        if kind == "text":
            nodes.append(Output(Const(content)))
        elif kind == "comment":
            continue
        elif kind == "output":
            nodes.append(Output(_Expression(content).whole()))
        elif word in ("else", "elif") or word.startswith("end"):
            return tuple(nodes), content
        elif word == "generation":
            nodes.append(Generation(_closed(pieces, "endgeneration")))
        elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
            nodes.append(For(m[1], _Expression(m[2]).whole(), _closed(pieces, "endfor")))
        elif word == "set" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s*=(?!=)\s*(.+)", rest, re.DOTALL)):
            nodes.append(Set(m[1], _Expression(m[2]).whole()))
        elif word == "if" and rest:
            nodes.append(_branches(pieces, rest))
        else:
            raise ValueError(f"unknown statement {content!r}")
    return tuple(nodes), ""


def _closed(pieces: Iterator[tuple[str, str]], wanted: str) -> tuple:
    body, end = _block(pieces)
    if end != wanted:
        raise ValueError(f"{wanted} is missing")
    return body


def _branches(pieces: Iterator[tuple[str, str]], test: str) -> If:
    then, end = _block(pieces)
    if end.split(None, 1)[:1] == ["elif"]:
        return If(_Expression(test).whole(), then, (_branches(pieces, end[4:]),))
    if end == "else":
        return If(_Expression(test).whole(), then, _closed(pieces, "endif"))
    if end != "endif":
        raise ValueError("endif is missing")
    return If(_Expression(test).whole(), then, ())


def fold(node):
    """``node`` with constant expressions worked out, branches that cannot be
    taken removed, and neighbouring constant texts joined."""
    if isinstance(node, Apply):
        args = tuple(map(fold, node.args))
        constant = all(isinstance(a, Const) for a in args)
        return Const(_FUNCTIONS[node.name](*[a.value for a in args])) if constant else Apply(node.name, args)
    if isinstance(node, Output):
        return Output(fold(node.value))
    if isinstance(node, Key):
        return Key(fold(node.of), node.name)
    if isinstance(node, If):
        return If(fold(node.test), fold_all(node.then), fold_all(node.other))
    if isinstance(node, Set):
        return Set(node.name, fold(node.value))
    if isinstance(node, For):
        return For(node.name, fold(node.over), fold_all(node.body))
    return Generation(fold_all(node.body)) if isinstance(node, Generation) else node


def fold_all(nodes: tuple) -> tuple:
    out: list = []
    for node in map(fold, nodes):
        parts = (node,)
        if isinstance(node, If) and isinstance(node.test, Const):
            parts = node.then if node.test.value else node.other
        for part in parts:
            if isinstance(part, Output) and isinstance(part.value, Const):
                text = str(part.value.value)
                if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                    out[-1] = Output(Const(out[-1].value.value + text))
                elif text:
                    out.append(Output(Const(text)))
            else:
                out.append(part)
    return tuple(out)


def _value(node) -> Callable[[Mapping], Any]:
    """A closure that works out an expression from the names in scope."""
    if isinstance(node, Const):
        constant = node.value
        return lambda scope: constant
    if isinstance(node, Name):
        name = node.name
        return lambda scope: scope.get(name, "")
    if isinstance(node, Key):
        of, key = _value(node.of), node.name
        return lambda scope: found.get(key, "") if isinstance(found := of(scope), Mapping) else ""
    args = [_value(a) for a in node.args]
    if node.name == "and":
        return lambda scope: args[0](scope) and args[1](scope)
    if node.name == "or":
        return lambda scope: args[0](scope) or args[1](scope)
    function = _FUNCTIONS[node.name]
    return lambda scope: function(*[a(scope) for a in args])


def _renderer(nodes: tuple) -> Callable[[Mapping], _Segments]:
    """A closure that renders ``nodes``, one closure per node behind it."""
    steps = [_step(node) for node in nodes]

    def render(scope: Mapping) -> _Segments:
        for step in steps:
            yield from step(scope)

    return render


def _step(node) -> Callable[[Mapping], _Segments]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: iter(((str(value(scope)), False),))
    if isinstance(node, Generation):
        inner = _renderer(node.body)
        return lambda scope: ((text, True) for text, _ in inner(scope))
    if isinstance(node, If):
        test, then, other = _value(node.test), _renderer(node.then), _renderer(node.other)
        return lambda scope: then(scope) if test(scope) else other(scope)
    if isinstance(node, Set):
        named, name = _value(node.value), node.name

        def remember(scope: dict) -> _Segments:
            scope[name] = named(scope)
            return iter(())

        return remember
    over, body, name = _value(node.over), _renderer(node.body), node.name

    def loop(scope: dict) -> _Segments:
        # One item is read ahead, to know the last one.
        items = iter(over(scope))
        ahead, k = next(items, _END), 0
        while ahead is not _END:
            item, ahead = ahead, next(items, _END)
            place = {"index": k + 1, "index0": k, "first": k == 0, "last": ahead is _END}
            yield from body({**scope, name: item, "loop": place})
            k += 1

    return loop


def compile_template(source: str) -> Callable[[Mapping], _Segments]:
    """A function from the names in scope to marked pieces of text."""
    render = _renderer(fold_all(parse(source)))
    return lambda scope: render(dict(scope))
