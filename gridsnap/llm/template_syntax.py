"""Parser and abstract syntax tree (AST) for a small, Jinja-like chat template language.

    {{ expression }}      {# comment #}      a `-` inside any delimiter strips adjacent whitespace
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% set name = expression %}              binds the name for the rest of its block
    {% generation %} {% endgeneration %}     marks the text a model is trained to generate

Expressions support strings, integers, lists, `true`, `false`, `none`, names, `a.field`, `a[key]`,
`a | filter(arguments)`, `%`, `+`, `-`, `~`, comparisons, `in`, `not`, `and`, `or` and
`a if condition else b`. Function calls, imports and macros are not supported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands. Filter names are prefixed with `|`."""

    operation: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    condition: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class If:
    condition: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: Block


@dataclass(frozen=True)
class Set:
    name: str
    value: Expression


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional
Statement = Output | If | MessageLoop | Set | Generation
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN = re.compile(rf"\s*(-?[%}}]\}}|{_STRING}|\w+|[=!<>]=|\S)", re.DOTALL)
_TAG_START = re.compile(r"\{[{%#]-?")
_COMMENT_END = re.compile(r"-?#\}")
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators from lowest to highest precedence; `not` binds between `and` and the comparisons.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("%",),
)
_COMPARISON_LEVEL = 2


def parse_template(source: str) -> Block:
    """Parse template source into an AST."""
    return _parse_block(_split_tags(source))[0]


class _Tag:
    """A recursive-descent parser over the tokens of a single tag."""

    def __init__(self, keyword: str, tokens: list[str]) -> None:
        self.keyword = keyword
        self._tokens = deque(tokens)

    def take(self, *expected: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in expected
            else None
        )

    def expect(self, *sequence: str) -> None:
        for expected in sequence:
            if not self.take(expected):
                raise self._unexpected(repr(expected))

    def name(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise self._unexpected("a name")
        return self._tokens.popleft()

    def close(self) -> None:
        if self._tokens:
            raise self._unexpected("the end of the tag")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.close()
        return value

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.take("if"):
            return value
        condition = self._binary(0)
        return Conditional(
            condition, value, self._expression() if self.take("else") else Constant("")
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        if level == _COMPARISON_LEVEL and self.take("not"):
            return Apply("not", (self._binary(level),))
        left = self._binary(level + 1)
        if level == _COMPARISON_LEVEL and self.take("not"):
            self.expect("in")
            return Apply("not", (Apply("in", (left, self._binary(level + 1))),))
        while operator := self.take(*_PRECEDENCE_LEVELS[level]):
            right = self._binary(level + 1)
            short_circuit = {
                "or": Conditional(left, left, right),
                "and": Conditional(left, right, left),
            }
            left = short_circuit.get(operator) or Apply(operator, (left, right))
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while operator := self.take(".", "[", "|"):
            if operator == ".":
                value = Apply("[]", (value, Constant(self.name())))
            elif operator == "[":
                value = Apply("[]", (value, *self._items("]")))
            else:
                name = self.name()
                value = Apply(
                    f"|{name}", (value, *(self._items(")") if self.take("(") else ()))
                )
        return value

    def _atom(self) -> Expression:
        if self.take("["):
            return Apply("list", self._items("]"))
        if self.take("("):
            value = self._expression()
            self.expect(")")
            return value
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._tokens and re.fullmatch(_STRING, self._tokens[0], re.DOTALL):
            body = self._tokens.popleft()[1:-1]
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), body))
        name = self.name()
        return (
            Constant(_KEYWORD_LITERALS[name])
            if name in _KEYWORD_LITERALS
            else Name(name)
        )

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.take(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _unexpected(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected} but found {' '.join(self._tokens) or 'nothing'}"
        )


def _split_tags(source: str) -> Iterator[str | _Tag]:
    """Yield a template's literal text and tags in source order."""
    position, strip_next = 0, False
    while True:
        start_match = _TAG_START.search(source, position)
        text = source[position : start_match.start() if start_match else None]
        text = text.lstrip() if strip_next else text
        yield text.rstrip() if start_match and start_match[0].endswith("-") else text
        if not start_match:
            return
        tag_type = start_match[0][1]
        if tag_type == "#":
            end_match = _COMMENT_END.search(source, start_match.end())
        else:
            tokens, end_match = _read_tokens(
                source, start_match.end(), "}}" if tag_type == "{" else "%}"
            )
        if not end_match:
            raise TemplateError(
                f"the tag at character {start_match.start()} is never closed"
            )
        if tag_type != "#":
            yield (
                _Tag("{{", tokens)
                if tag_type == "{"
                else _Tag("".join(tokens[:1]), tokens[1:])
            )
        position = end_match.end()
        strip_next = "-" in end_match[0]


def _read_tokens(
    source: str, position: int, end_token: str
) -> tuple[list[str], re.Match | None]:
    tokens = []
    while (token := _TOKEN.match(source, position)) and token[1].lstrip(
        "-"
    ) != end_token:
        tokens.append(token[1])
        position = token.end()
    return tokens, token


def _parse_block(
    parts: Iterator[str | _Tag], *end_keywords: str
) -> tuple[Block, _Tag | None]:
    """Parse statements up to a tag in `end_keywords`, and return the block and that closing tag."""
    block = []
    for part in parts:
        if isinstance(part, str):
            block.append(Output(Constant(part)))
        elif part.keyword in end_keywords:
            if part.keyword != "elif":
                part.close()
            return tuple(block), part
        else:
            block.append(_parse_statement(part, parts))
    if end_keywords:
        raise TemplateError(f"the template ends before {end_keywords[-1]}")
    return tuple(block), None


def _parse_statement(tag: _Tag, parts: Iterator[str | _Tag]) -> Statement:
    match tag.keyword:
        case "{{":
            return Output(tag.last_expression())
        case "if":
            return _parse_if(tag, parts)
        case "for":
            name = tag.name()
            tag.expect("in", "messages")
            tag.close()
            return MessageLoop(name, _parse_block(parts, "endfor")[0])
        case "set":
            name = tag.name()
            tag.expect("=")
            return Set(name, tag.last_expression())
        case "generation":
            tag.close()
            return Generation(_parse_block(parts, "endgeneration")[0])
    raise TemplateError(f"unexpected tag {tag.keyword!r}")


def _parse_if(tag: _Tag, parts: Iterator[str | _Tag]) -> If:
    condition = tag.last_expression()
    then, end_tag = _parse_block(parts, "elif", "else", "endif")
    if end_tag.keyword == "elif":
        return If(condition, then, (_parse_if(end_tag, parts),))
    return If(
        condition,
        then,
        _parse_block(parts, "endif")[0] if end_tag.keyword == "else" else (),
    )
