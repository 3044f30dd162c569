"""A compiler for chat templates written in a sandboxed subset of Jinja.

    {{ value }}   {# comment #}   {% set name = value %}   {% for name in list %} {% endfor %}
    {% if test %} {% elif test %} {% else %} {% endif %}   {% generation %} {% endgeneration %}

A `-` just inside a tag delimiter strips adjacent whitespace. A generation block marks the text that
a model is trained to produce. A loop sets `loop.index`, `index0`, `length`, `first` and `last`.

The source is parsed into an AST, constants are folded, and each remaining node is compiled to
a closure. The language itself enforces the sandbox: `a.b` is only a key lookup, and only
`_OPERATIONS` can be called, so templates can't access arbitrary Python objects.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or rejects its input."""


class Node(NamedTuple):
    """An AST node. `value` is a constant, a variable name or an operation name."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderedOutput:
    """Rendered text and the code point ranges of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class ListSlice(list):
    """A slice of a longer list. Loop variables are computed relative to the full list."""

    def __init__(self, items: list, first: int, total: int):
        super().__init__(items)
        self.first, self.total = first, total


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


def _raise_template_error(message: Any) -> None:
    raise TemplateError(message)


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, modulus: int(number) % modulus,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "[": _get_item,
    "list": lambda *items: list(items),
    "length": len,
    "trim": lambda value: _to_text(value).strip(),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "raise_exception": _raise_template_error,
}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)
_KEYWORDS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"""(?:\s*\{{([{{%])-|\{{([{{%]))((?:{_STRING_PATTERN}|[^'"])*?)(?:-[%}}]\}}\s*|[%}}]\}})"""
    r"|\{#.*?#\}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)


def _tokenize(source: str) -> Iterator[str | Node]:
    """Yield plain text as emit nodes, and each tag as `{` or `%`, its tokens, and `}`."""
    position = 0
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        plain_text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", plain_text):
            raise TemplateError("A tag is not closed")
        yield Node("emit", None, (Node("constant", plain_text),))
        if tag and tag[3] is not None:
            yield from (tag[1] or tag[2], *_TOKEN_PATTERN.findall(tag[3]), "}")
        position = tag.end() if tag else position


class _Parser:
    def __init__(self, source: str, operations: Mapping[str, Callable]):
        self._rest = ["", "", *reversed(list(_tokenize(source)))]
        self._operations = operations

    def _take(self, *options: str) -> str | None:
        return self._rest.pop() if self._rest[-1] in options else None

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if self._take(token) is None:
                raise TemplateError(f"Expected {token!r} but found {self._rest[-1]!r}")

    def _name(self) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name := self._rest.pop()):
            raise TemplateError(f"{name!r} is not an allowed name")
        return name

    def _call(self, name: str, *arguments: Node) -> Node:
        if name not in self._operations:
            raise TemplateError(f"There is no function or filter {name!r}")
        return Node("call", name, arguments)

    def block(self, *end_tags: str) -> Node:
        """Parse statements up to the end of the source or one of `end_tags`."""
        body = []
        while self._rest[-1] != "" and not (
            self._rest[-1] == "%" and self._rest[-2] in end_tags
        ):
            token = self._rest.pop()
            if token == "{":
                token = Node("emit", None, (self._closed("}"),))
            body.append(self._statement(self._name()) if token == "%" else token)
        return Node("block", None, tuple(body))

    def _statement(self, keyword: str) -> Node:
        if keyword == "set":
            name = self._name()
            self._expect("=")
            return Node("set", name, (self._closed("}"),))
        if keyword == "for":
            name = self._name()
            self._expect("in")
            node = Node("for", name, (self._closed("}"), self.block("endfor")))
        elif keyword == "generation":
            self._expect("}")
            node = Node("generation", None, (self.block("endgeneration"),))
        elif keyword == "if":
            node = self._branches()
        else:
            raise TemplateError(f"Unexpected tag {keyword!r}")
        self._expect("%", f"end{keyword}", "}")
        return node

    def _branches(self) -> Node:
        test = self._closed("}")
        body = self.block("elif", "else", "endif")
        otherwise = Node("block")
        if self._rest[-2] == "elif":
            self._expect("%", "elif")
            otherwise = self._branches()
        elif self._rest[-2] == "else":
            self._expect("%", "else", "}")
            otherwise = self.block("endif")
        return Node("if", None, (test, body, otherwise))

    def _closed(self, closing_token: str) -> Node:
        node = self._expression()
        self._expect(closing_token)
        return node

    def _expression(self) -> Node:
        node = self._binary(0)
        if self._take("if"):
            return Node("if", None, (self._closed("else"), node, self._expression()))
        return node

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if "==" in _PRECEDENCE_LEVELS[level] and self._take("not"):
            return self._call("not", self._binary(level))
        node = self._binary(level + 1)
        while symbol := self._take(*_PRECEDENCE_LEVELS[level]):
            right = self._binary(level + 1)
            if branches := {"and": (right, node), "or": (node, right)}.get(symbol):
                node = Node("if", None, (node, *branches))
            else:
                node = self._call(symbol, node, right)
        return node

    def _suffixed(self, node: Node) -> Node:
        while symbol := self._take(".", "[", "|"):
            if symbol == "|":
                node = self._call(self._name(), node)
            else:
                key = (
                    Node("constant", self._name())
                    if symbol == "."
                    else self._closed("]")
                )
                node = self._call("[", node, key)
        return node

    def _atom(self) -> Node:
        if self._take("("):
            return self._closed(")")
        if self._take("-"):
            return self._call("-", Node("constant", 0), self._atom())
        if self._take("["):
            items = [self._expression()]
            while self._take(","):
                items.append(self._expression())
            self._expect("]")
            return self._call("list", *items)
        if self._rest[-1].isdecimal():
            return Node("constant", int(self._rest.pop()))
        if re.fullmatch(_STRING_PATTERN, self._rest[-1], re.DOTALL):
            literal = self._rest.pop()[1:-1]
            return Node(
                "constant",
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), literal),
            )
        name = self._name()
        if self._take("("):
            return self._call(name, self._closed(")"))
        return (
            Node("constant", _KEYWORDS[name])
            if name in _KEYWORDS
            else Node("name", name)
        )


def walk(node: Node) -> Iterator[Node]:
    """Yield the node and all its descendants in pre-order."""
    yield node
    for child in node.children:
        yield from walk(child)


class Compiler:
    """Compiles templates with the given compile-time constants and custom filters."""

    def __init__(self, constants: Mapping[str, Any], filters: Mapping[str, Callable]):
        self._constants = constants
        self._operations = {**_OPERATIONS, **filters}

    def parse(self, source: str) -> Node:
        """Parse a template into an AST rooted at a block node."""
        tree = _Parser(source, self._operations).block()
        for node in walk(tree):
            if node.kind in ("set", "for") and node.value in self._constants:
                raise TemplateError(f"The constant {node.value!r} can't be assigned")
        return tree

    def fold(self, node: Node) -> Node:
        """Fold constant expressions, eliminate dead branches, and merge adjacent static text."""
        children = tuple(map(self.fold, node.children))
        constant_args = [child.value for child in children if child.kind == "constant"]
        if node.kind == "name" and node.value in self._constants:
            return Node("constant", self._constants[node.value])
        if node.kind == "call" and len(constant_args) == len(children):
            try:
                return Node("constant", self._operations[node.value](*constant_args))
            except (ValueError, TypeError, ArithmeticError):
                # Defer the error to render time, since this node may never be evaluated.
                return node._replace(children=children)
        if node.kind == "if" and children[0].kind == "constant":
            return children[1 if children[0].value else 2]
        return node._replace(
            children=_flatten_statements(children) if node.kind == "block" else children
        )

    def generate(self, node: Node) -> Callable[[dict, RenderedOutput], Any]:
        """Compile a node to a closure that evaluates it in a scope and writes to an output."""
        child_fns = [self.generate(child) for child in node.children]
        value = node.value
        match node.kind, child_fns:
            case "constant", _:
                return lambda scope, out: value
            case "name", _:
                return lambda scope, out: scope.get(value)
            case "if", (test, then, otherwise):
                return lambda scope, out: (then if test(scope, out) else otherwise)(
                    scope, out
                )
            case "call", _:
                operation = self._operations[value]
                return lambda scope, out: operation(
                    *[fn(scope, out) for fn in child_fns]
                )
            case "block", _:
                return lambda scope, out: [fn(scope, out) for fn in child_fns]
            case "set", (expression,):
                return lambda scope, out: scope.update({value: expression(scope, out)})
            case "for", _:
                return _compile_loop(value, *child_fns)
        return {"emit": _compile_emit, "generation": _compile_generation}[node.kind](
            *child_fns
        )


def _flatten_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    """Inline nested blocks and merge adjacent static text into a single emit node."""
    merged, static_text = [], ""
    nested = (node.children if node.kind == "block" else [node] for node in statements)
    for node in chain(*nested, [None]):
        if node and node.kind == "emit" and node.children[0].kind == "constant":
            static_text += _to_text(node.children[0].value)
            continue
        if static_text:
            merged.append(Node("emit", None, (Node("constant", static_text),)))
        merged.append(node)
        static_text = ""
    return tuple(merged[:-1])


def _compile_emit(value: Callable) -> Callable:
    def render(scope: dict, out: RenderedOutput) -> None:
        text = _to_text(value(scope, out))
        out.pieces.append(text)
        out.length += len(text)

    return render


def _compile_generation(body: Callable) -> Callable:
    def render(scope: dict, out: RenderedOutput) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        body(scope, out)
        out.spans[n_prior_spans:] = [(start, out.length)]

    return render


def _compile_loop(name: str, get_items: Callable, body: Callable) -> Callable:
    def render(scope: dict, out: RenderedOutput) -> None:
        items = get_items(scope, out) or []
        offset, total = (
            (items.first, items.total)
            if isinstance(items, ListSlice)
            else (0, len(items))
        )
        for index, item in enumerate(items, offset):
            counters = {"index0": index, "index": index + 1, "length": total}
            loop = counters | {"first": index == 0, "last": index == total - 1}
            body(scope | {name: item, "loop": loop}, out)

    return render
