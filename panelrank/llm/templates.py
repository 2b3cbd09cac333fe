"""A chat template compiler: parses source into a syntax tree, folds constants and compiles it to closures.

The language is a small subset of Jinja::

    {{ expression }}   {# comment #}   {%- trims whitespace before, and after -%}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}     exactly once, outside any other block
    {% generation %} ... {% endgeneration %}           marks text for the loss mask

Expressions support strings, integers, ``true`` and ``false``, the caller's constants, the operators and
filters below, ``not``, ``and``, ``or`` and ``a if test else b``. Inside the loop they can also use
``message.role``, ``message.content`` and ``loop.index``, ``index0``, ``first``, ``last`` and ``length``.
The sandbox allows nothing else: there are no calls, attributes, subscripts or additional loops, so a
template cannot access Python objects and renders in time linear in the conversation length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Turn(NamedTuple):
    """One message, with its 0-based ``position`` and the ``length`` of its conversation."""

    role: str
    content: str
    position: int
    length: int


@dataclass(frozen=True)
class Constant:
    value: str | int | bool


@dataclass(frozen=True)
class Field:
    read: Callable[[Turn], object]


@dataclass(frozen=True)
class FunctionCall:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class BoolOp:
    """A short-circuiting ``or`` if ``settled_by`` is true, else ``and``. ``second`` is evaluated only if needed."""

    settled_by: bool
    first: "Node"
    second: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order, included in the loss mask if ``generated`` is true."""

    parts: tuple
    generated: bool = False


Node = Constant | Field | FunctionCall | Conditional | BoolOp | Block
Renderer = Callable[[Turn | None, Callable[[str, bool], None]], None]

_STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_RE = re.compile(
    rf"""(\{{[{{%](?:{_STRING_PATTERN}|[^'"])*?[}}%]\}}|\{{#.*?#\}})""", re.DOTALL
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|[\w.]+|[=!<>]=|\S", re.DOTALL)
_LOOP_FIELDS = {
    "loop.index": lambda turn: turn.position + 1,
    "loop.index0": lambda turn: turn.position,
    "loop.first": lambda turn: turn.position == 0,
    "loop.last": lambda turn: turn.position == turn.length - 1,
    "loop.length": lambda turn: turn.length,
}
_FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}
# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, container: item in container,
    },
    {"+": operator.add, "-": operator.sub, "~": lambda left, right: f"{left}{right}"},
    {"%": lambda left, right: operator.index(left) % right},
)


class Escaper:
    """Reversibly escapes control strings by adding a backslash after their first character and doubling backslashes."""

    def __init__(self, controls: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "a control string needs two characters or more, and no backslash"
            )
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._unsafe = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: match[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Template:
    """A compiled template, with renderers for the header, the per-turn loop body and the footer.

    Each renderer takes a turn and a callback, which it calls with every text fragment and a flag for
    whether the fragment is in the loss mask. The ``escape`` filter escapes the strings in ``controls``.
    """

    def __init__(
        self, source: str, controls: Sequence[str] = (), **constants: str | int | bool
    ):
        if not all(isinstance(value, str | int) for value in constants.values()):
            raise TemplateError("constants must be strings, integers or booleans")
        parser = _Parser(
            source, constants, _FILTERS | {"escape": Escaper(controls).escape}
        )
        try:
            self.trees = tuple(map(fold, parser.template()))
            self.header, self.turn, self.footer = map(_compile_renderer, self.trees)
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    match node:
        case FunctionCall(function, arguments):
            folded = FunctionCall(function, tuple(map(fold, arguments)))
            is_constant = all(
                isinstance(argument, Constant) for argument in folded.arguments
            )
            return Constant(_compile_evaluator(folded)(None)) if is_constant else folded
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case BoolOp(short_circuit_value, left, right):
            if isinstance(left := fold(left), Constant):
                return left if bool(left.value) == short_circuit_value else fold(right)
            return BoolOp(short_circuit_value, left, fold(right))
        case Block(parts, generated):
            merged = []
            for part in map(fold, parts):
                for child in (
                    part.parts
                    if isinstance(part, Block) and not part.generated
                    else [part]
                ):
                    if (
                        isinstance(child, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        child = Constant(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return Block(
                tuple(child for child in merged if child != Constant("")), generated
            )
    return node


def _compile_evaluator(node: Node) -> Callable[[Turn | None], object]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(getter):
            return getter
        case Conditional():
            test, then, otherwise = map(
                _compile_evaluator, (node.test, node.then, node.otherwise)
            )
            return lambda turn: then(turn) if test(turn) else otherwise(turn)
        case BoolOp(short_circuit_value):
            left = _compile_evaluator(node.first)
            right = _compile_evaluator(node.second)
            return lambda turn: (
                value
                if bool(value := left(turn)) == short_circuit_value
                else right(turn)
            )
    function = node.function
    arguments = list(map(_compile_evaluator, node.arguments))

    def evaluate_call(turn: Turn | None) -> object:
        try:
            return function(*[argument(turn) for argument in arguments])
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"an expression cannot be computed: {error}") from None

    return evaluate_call


def _compile_renderer(node: Node, masked: bool = False) -> Renderer:
    match node:
        case Conditional():
            test = _compile_evaluator(node.test)
            then = _compile_renderer(node.then, masked)
            otherwise = _compile_renderer(node.otherwise, masked)
            return lambda turn, write: (then if test(turn) else otherwise)(turn, write)
        case Block(parts, generated):
            renderers = [_compile_renderer(part, masked or generated) for part in parts]

            def render_block(
                turn: Turn | None, write: Callable[[str, bool], None]
            ) -> None:
                for renderer in renderers:
                    renderer(turn, write)

            return render_block
    evaluate = _compile_evaluator(node)
    return lambda turn, write: write(str(evaluate(turn)), masked)


def _lex(source: str) -> Iterator[tuple[str, list[str]]]:
    """Yield ``("text", [text])``, ``("output", tokens)`` or a statement's keyword tag with its remaining tokens."""
    segments = ["", *_TAG_RE.split(source), ""]
    for previous_tag, text, tag in zip(
        segments[::2], segments[1::2], segments[2::2], strict=False
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError("a tag is not closed")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "text", [text.rstrip() if tag[2:3] == "-" else text]
        tokens = _TOKEN_RE.findall(tag[2:-2].strip("-")) or [""]
        if tag.startswith("{{"):
            yield "output", tokens
        elif tag.startswith("{%"):
            yield f"{{% {tokens[0]} %}}", tokens[1:]
    yield "the end", []


class _Parser:
    """A recursive descent parser over a template's tags and the tokens of the current tag."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object],
        filters: Mapping[str, Callable],
    ):
        self._tags = _lex(source)
        self._filters = filters
        self._tag = ""
        self._tokens = []
        self._names = {
            name: Constant(value)
            for name, value in {**constants, "true": True, "false": False}.items()
        }

    def template(self) -> tuple[Block, Block, Block]:
        header = self._block("{% for %}")
        outer_scope = self._names
        if self._tokens[1:] != ["in", "messages"]:
            raise TemplateError("the loop must read: for NAME in messages")
        fields = {
            f"{self._tokens[0]}.{name}": operator.attrgetter(name)
            for name in ("role", "content")
        }
        self._names, self._tokens = (
            outer_scope
            | {name: Field(getter) for name, getter in (fields | _LOOP_FIELDS).items()},
            [],
        )
        body = self._block("{% endfor %}")
        self._names = outer_scope
        return header, body, self._block("the end")

    def _block(self, *end_tags: str) -> Block:
        parts = []
        while True:
            if self._tokens:
                raise TemplateError(f"unexpected {self._tokens[0]!r} in {self._tag}")
            self._tag, self._tokens = next(self._tags)
            if self._tag in end_tags:
                return Block(tuple(parts))
            match self._tag:
                case "text":
                    parts.append(Constant(self._tokens.pop()))
                case "output":
                    parts.append(self._expression())
                case "{% if %}":
                    parts.append(self._branches())
                case "{% generation %}":
                    parts.append(
                        Block(self._block("{% endgeneration %}").parts, generated=True)
                    )
                case _:
                    raise TemplateError(
                        f"found {self._tag} while looking for {end_tags[-1]}"
                    )

    def _branches(self) -> Conditional:
        test = self._expression()
        then = self._block("{% elif %}", "{% else %}", "{% endif %}")
        if self._tag == "{% elif %}":
            return Conditional(test, then, self._branches())
        return Conditional(
            test,
            then,
            self._block("{% endif %}") if self._tag == "{% else %}" else Block(()),
        )

    def _expression(self) -> Node:
        value = self._either()
        if not self._take("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self._take("else") else Constant("")
        )

    def _either(self) -> Node:
        node = self._both()
        return BoolOp(True, node, self._either()) if self._take("or") else node

    def _both(self) -> Node:
        node = self._negation()
        return BoolOp(False, node, self._both()) if self._take("and") else node

    def _negation(self) -> Node:
        return (
            FunctionCall(operator.not_, (self._negation(),))
            if self._take("not")
            else self._operation(0)
        )

    def _operation(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self._filtered()
        node = self._operation(precedence + 1)
        while symbol := self._take(*_OPERATORS[precedence]):
            node = FunctionCall(
                _OPERATORS[precedence][symbol], (node, self._operation(precedence + 1))
            )
        return node

    def _filtered(self) -> Node:
        node = self._atom()
        while self._take("|"):
            node = FunctionCall(
                self._filters[self._expect("a filter", *self._filters)], (node,)
            )
        return node

    def _atom(self) -> Node:
        if self._take("("):
            node = self._expression()
            self._expect("')'", ")")
            return node
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.pop(0)))
        if self._tokens and self._tokens[0].startswith(("'", '"')):
            try:
                return Constant(
                    ast.literal_eval(self._tokens.pop(0).replace("\n", "\\n"))
                )
            except (SyntaxError, ValueError) as error:
                raise TemplateError(f"a string is malformed: {error}") from None
        return self._names[self._expect("a known name or a value", *self._names)]

    def _take(self, *expected: str) -> str | None:
        return (
            self._tokens.pop(0)
            if self._tokens and self._tokens[0] in expected
            else None
        )

    def _expect(self, description: str, *expected: str) -> str:
        if token := self._take(*expected):
            return token
        raise TemplateError(
            f"expected {description}, found {' '.join(self._tokens) or 'nothing'}"
        )
