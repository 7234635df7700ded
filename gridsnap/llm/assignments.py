"""Parses assignments and their literal values from source code and configuration.

A single lenient lexer handles the syntax shared by common languages, so it needs no file type and
also works on snippets embedded in prose:

    password = "..."        const apiKey: string = '...'     "secret": "..."     token: ...
    export DB_PASS=...      config["key"] => "..."           #define PWD "..."   --password ...
    <secret>...</secret>    scheme://user:...@host           key: |  (and indented lines)

A value is a sequence of literals and previously assigned names, combined by concatenation or
interpolation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*"
_ASSIGNMENT_HINT = re.compile(r"[=:]|#define|--|</")
_TARGET = re.compile(
    rf"""
      ://[^\s:/@]*:(?P<in_url>[^\s/@]+)(?=@)
    | <(?P<element>{_NAME})>[ \t]*(?P<content>[^<>\s]+)(?=[ \t]*</)
    | \#define[ \t]+(?P<macro>{_NAME})[ \t]+
    | (?<![\w.-])-{{0,2}}(?P<name>{_NAME})["']?\]?(?:[ \t]*:[ \t]+[&\w.]+(?=[ \t]+=))?
      [ \t]*(?P<operator>:=|=>|\+=|=(?!=)|:(?!:|//))[ \t]*(?:\(\s*(?=["']))?
    | (?<![\w.-])--(?P<option>{_NAME})[ \t]+(?!-)
    """,
    re.VERBOSE,
)
_QUOTED = re.compile(
    r"""[bfruBFRU@]{0,2}(?:
        \"\"\"((?s:.*?))\"\"\" | '''((?s:.*?))''' | `([^`]*)`
      | "([^"\\\n]*(?:\\.[^"\\\n]*)*)" | '([^'\\\n]*(?:\\.[^'\\\n]*)*)' )""",
    re.VERBOSE,
)
_BLOCK = re.compile(r"[|>][+-]?[ \t]*\r?\n([ \t]+)(\S.*(?:\n\1.*)*)")
_BARE = re.compile(r"""(?:[^\s"'`,;&<>(){}\[\]]+|(?<=\$)\{[\w.]+\})+""")
_REFERENCE = re.compile(r"\$?([A-Za-z_]\w*(?:\.\w+)*)(?=[\s+,;)\]}]|\Z)")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:(?:\+|\|\||(?<=[ \t])\.\.?)[\s\\]*|(?<=["'] )(?=["']))"""
)
_MAX_LENGTH = 1 << 62


@dataclass(frozen=True)
class Literal:
    """The span of a literal's content in the text, and whether it has explicit delimiters."""

    start: int
    end: int
    delimited: bool = True


@dataclass(eq=False)
class Assignment:
    """An assigned name, the literals in its value, and the earlier assignments it references."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list, repr=False)
    length: int = 0

    def add_literal(self, literal: Literal) -> None:
        """Append a literal to the value."""
        self.literals.append(literal)
        self.length += literal.end - literal.start

    def add_source(self, source: Assignment) -> None:
        """Append a constant by reference, avoiding exponential growth from self-concatenation."""
        self.sources.append(source)
        self.length = min(self.length + source.length, _MAX_LENGTH)


@dataclass
class _ScanState:
    """Parser state for one range: the `constants` seen so far and the end offset of the last call.

    An unquoted value that turns out to be a call is rescanned from each operator inside it. All
    those values end at the same bracket, so caching its offset keeps the scan linear.
    """

    constants: dict[str, Assignment]
    call_end: int = 0


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield each assignment, followed by any nested in its literals, as in connection strings."""
    constants = {}
    for assignment in _parse_range(text, 0, len(text), constants):
        yield assignment
        for literal in assignment.literals:
            yield from _parse_range(text, literal.start, literal.end, constants)


def _parse_range(
    text: str, position: int, end: int, constants: dict[str, Assignment]
) -> Iterator[Assignment]:
    state = _ScanState(constants)
    # A target is on the same line as its operator, so lines without one can be skipped cheaply.
    while hint := _ASSIGNMENT_HINT.search(text, position, end):
        position = max(position, text.rfind("\n", position, hint.start()))
        line_end = text.find("\n", hint.start(), end) + 1 or end
        while target := _TARGET.search(text, position, line_end):
            # Match again without the line limit so a parenthesized value can start on the next line.
            assignment, position = _parse_value(
                _TARGET.match(text, target.start(), end), state
            )
            constants[assignment.name] = assignment
            yield assignment
        position = max(position, line_end)


def _parse_value(target: re.Match, state: _ScanState) -> tuple[Assignment, int]:
    """Parse the assignment starting at `target` and return it with its end offset."""
    assignment = Assignment(
        target["name"]
        or target["macro"]
        or target["option"]
        or target["element"]
        or "password"
    )
    if target.lastgroup in ("in_url", "content"):
        assignment.add_literal(Literal(*target.span(target.lastgroup)))
        return assignment, target.end()
    if target["operator"] == "+=" and assignment.name in state.constants:
        assignment.add_source(state.constants[assignment.name])

    text, end = target.string, target.endpos
    position = value_end = target.end()
    while operand := _parse_operand(text, position, end, assignment, state):
        value_end = operand.end()
        if not (concat_operator := _CONCAT_OPERATOR.match(text, value_end, end)):
            break
        position = concat_operator.end()
    for literal in assignment.literals:
        for reference in _INTERPOLATION.finditer(text, literal.start, literal.end):
            if source := state.constants.get(reference[reference.lastindex]):
                assignment.add_source(source)
    return assignment, value_end


def _parse_operand(
    text: str, position: int, end: int, assignment: Assignment, state: _ScanState
) -> re.Match | None:
    """Append the operand at `position` to the value. Reject calls and subscripts as non-constant."""
    if match := _QUOTED.match(text, position, end) or _BLOCK.match(text, position, end):
        assignment.add_literal(Literal(*match.span(match.lastindex)))
    elif (match := _REFERENCE.match(text, position, end)) and match[
        1
    ] in state.constants:
        assignment.add_source(state.constants[match[1]])
    elif position < state.call_end:
        return None
    elif match := _BARE.match(text, position, end):
        if text.startswith(("(", "["), match.end()):
            state.call_end = match.end()
            return None
        assignment.add_literal(Literal(*match.span(), delimited=False))
    return match
