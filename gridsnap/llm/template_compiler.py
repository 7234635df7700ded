"""Chat template compiler: folds constants, then generates closures that render turns.

Constant folding defines the trust boundary. Anything that folds to a constant is template text and
is emitted verbatim; any other value comes from a conversation and is escaped. No Python code is
generated from the source or evaluated, and templates can access only the allowlisted fields and
operations defined here.
"""

from __future__ import annotations

import inspect
import operator
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from gridsnap.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Output,
    Set,
    Statement,
    TemplateError,
    parse_template,
)


class Turn(NamedTuple):
    """A message with its zero-based `position` and its conversation's `total` number of turns."""

    role: str
    text: str
    position: int
    total: int


# Prevent a short template from exhausting memory. These limit the size of a variable or constant,
# and a value's expansion factor relative to the message length. Both are checked at compile time.
_MAX_SIZE = 1 << 20
_MAX_FACTOR = 1 << 12

_FIELDS: dict[str, Callable[[Turn], object]] = {
    "message.role": lambda turn: turn.role,
    "message.text": lambda turn: turn.text,
    "message.content": lambda turn: turn.text,
    "loop.index0": lambda turn: turn.position,
    "loop.index": lambda turn: turn.position + 1,
    "loop.length": lambda turn: turn.total,
    "loop.first": lambda turn: turn.position == 0,
    "loop.last": lambda turn: turn.position + 1 == turn.total,
}
_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: f"{left}{right}",
    "in": lambda item, items: item in items,
    "not": operator.not_,
    "[]": operator.getitem,
    "list": lambda *items: items,
    "|trim": lambda text: str(text).strip(),
    "|lower": lambda text: str(text).lower(),
    "|upper": lambda text: str(text).upper(),
    "|capitalize": lambda text: str(text).capitalize(),
    "|replace": lambda text, old, new: str(text).replace(str(old), str(new)),
    "|length": len,
}
_BOOLEAN_CONTEXT_OPS = {"==", "!=", "<", "<=", ">", ">=", "in", "not", "|length"}
_TEXT_FIELDS = {"message.role", "message.text", "message.content"}


class Escaper:
    """Puts a backslash inside each control string that a value has a part in, and doubles others.

    That is after its first character if a value holds all of it, and otherwise at the value's edge.
    """

    def __init__(self, controls: Sequence[str]) -> None:
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "a control string needs two characters or more, and no backslash"
            )
        start_pattern = "".join(f"|(?={re.escape(control)})." for control in controls)
        self._pattern = (
            re.compile(rf"\\{start_pattern}", re.DOTALL) if controls else None
        )
        splits = [
            (control[:i], control[i:])
            for control in controls
            for i in range(1, len(control))
        ]
        split_patterns = [
            f"(?<={re.escape(prefix)})(?={re.escape(suffix)})"
            for prefix, suffix in splits
        ]
        self._inside = re.compile("|".join(split_patterns) or "(?!)")
        self._tails = {suffix for _, suffix in splits}
        self.controls = tuple(controls)

    def escape(self, text: str) -> str:
        """A text that holds no control string, and from which `unescape` restores this one."""
        return self._pattern.sub(r"\g<0>\\", text) if self._pattern else text

    def breaks(
        self, text: str, boundaries: Iterable[int], is_continuation: bool
    ) -> list[int]:
        """Those edges of values that lie inside a control string, in order.

        A `continued` text follows one that is not known here. Its start is among them if it could
        go on with a control string.
        """
        offsets = {offset for offset in boundaries if self._inside.match(text, offset)}
        if (
            is_continuation
            and text
            and any(suffix.startswith(text[: len(suffix)]) for suffix in self._tails)
        ):
            offsets.add(0)
        return sorted(offsets)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text) if self._pattern else text


@dataclass
class RenderBuffer:
    """Accumulates rendered text, generation `spans` and value boundaries (`edges`)."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    edges: list[int] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def write_value(self, text: str) -> None:
        self.edges += (self.length, self.length + len(text))
        self.write(text)


RenderStep = Callable[[Turn, RenderBuffer], None]


class ChatTemplate:
    """A compiled chat template. `tree` holds the constant-folded AST for a single turn.

    The source must have exactly one loop over `messages`. The only other inputs are `constants`, so
    everything outside the loop is constant and is emitted with the first and last turns. Any
    contiguous slice of a conversation can therefore be rendered independently.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str] = (),
        constants: Mapping[str, str | int | bool | None] | None = None,
    ) -> None:
        scope = {name: Constant(value) for name, value in (constants or {}).items()}
        self.escaper = Escaper(controls)
        self.tree = _to_per_turn_block(_fold_block(parse_template(source), scope))
        self._step = _compile_block(self.tree, self.escaper)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive turns and return the text and the span of each generation block."""
        buffer, is_continuation = RenderBuffer(), True
        for turn in turns:
            is_continuation &= turn.position > 0
            self._step(turn, buffer)
        text = "".join(buffer.pieces)
        escape_offsets = self.escaper.breaks(text, buffer.edges, is_continuation)
        spans = [
            tuple(pos + bisect_left(escape_offsets, pos) for pos in span)
            for span in buffer.spans
        ]
        return (
            "\\".join(
                text[a:b] for a, b in zip([0, *escape_offsets], [*escape_offsets, None])
            ),
            spans,
        )


def _to_per_turn_block(block: Block) -> Block:
    loop_indices = [
        i for i, statement in enumerate(block) if isinstance(statement, MessageLoop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, at its top level"
        )
    before = block[: loop_indices[0]]
    loop = block[loop_indices[0]]
    after = block[loop_indices[0] + 1 :]
    return (
        If(Name("loop.first"), before, ()),
        *loop.body,
        If(Name("loop.last"), after, ()),
    )


def _fold_block(block: Block, scope: dict[str, Expression]) -> Block:
    """Inline variables, eliminate dead branches and merge adjacent constants.

    Assignments update `scope` in place. Only loops and generation blocks introduce a new scope.
    """
    folded = []
    for statement in block:
        for result in _fold_statement(statement, scope):
            match folded[-1:], result:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous))], Output(Constant(text)):
                    folded[-1] = Output(Constant(previous + text))
                case _:
                    folded.append(result)
    return tuple(folded)


def _fold_statement(
    statement: Statement, scope: dict[str, Expression]
) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield from _split_output(_fold_expression(value, scope))
        case Set(name, value):
            _bind(scope, name, _fold_expression(value, scope))
        case Generation(body):
            yield Generation(_fold_block(body, dict(scope)))
        case MessageLoop(name, body):
            loop_scope = {**scope, name: Name("message"), "loop": Name("loop")}
            yield MessageLoop(name, _fold_block(body, loop_scope))
        case If(condition, then, otherwise):
            condition = _fold_expression(condition, scope)
            if isinstance(condition, Constant):
                yield from _fold_block(then if condition.value else otherwise, scope)
            else:
                then_scope, else_scope = dict(scope), dict(scope)
                yield If(
                    condition,
                    _fold_block(then, then_scope),
                    _fold_block(otherwise, else_scope),
                )
                # A variable defined in only one branch stays undefined, so using it is an error.
                for name in then_scope.keys() & else_scope.keys():
                    if then_scope[name] is not else_scope[name]:
                        _bind(
                            scope,
                            name,
                            Conditional(condition, then_scope[name], else_scope[name]),
                        )


def _bind(scope: dict[str, Expression], name: str, value: Expression) -> None:
    if len(repr(value)) > _MAX_SIZE:
        raise TemplateError(f"the value of {name!r} is too large")
    scope[name] = value


def _split_output(value: Expression) -> Block:
    """Split an expression into separate outputs so that its constant parts are not escaped."""
    match value:
        case Constant(constant):
            return (Output(Constant(str(constant))),)
        case Conditional(condition, then, otherwise):
            return (If(condition, _split_output(then), _split_output(otherwise)),)
        case Apply("~" | "+", (left, right)) if _is_text(value):
            return _split_output(left) + _split_output(right)
    return (Output(value),)


def _is_text(value: Expression) -> bool:
    match value:
        case Constant(str()) | Apply("~"):
            return True
        case Name(name):
            return name in _TEXT_FIELDS
        case Apply("+", operands):
            return any(map(_is_text, operands))
        case Conditional(_, then, otherwise):
            return _is_text(then) and _is_text(otherwise)
    return False


def _fold_expression(value: Expression, scope: Mapping[str, Expression]) -> Expression:
    match value:
        case Name(name):
            if name not in scope:
                raise TemplateError(f"unknown name {name!r}")
            return scope[name]
        case Conditional(condition, then, otherwise):
            condition = _fold_expression(condition, scope)
            if isinstance(condition, Constant):
                return _fold_expression(then if condition.value else otherwise, scope)
            return Conditional(
                condition,
                _fold_expression(then, scope),
                _fold_expression(otherwise, scope),
            )
        case Apply(operation, operands):
            return _fold_operation(
                operation,
                tuple(_fold_expression(operand, scope) for operand in operands),
            )
    return value


def _fold_operation(operation: str, operands: tuple[Expression, ...]) -> Expression:
    match operation, operands:
        case "[]", (Name("message" | "loop" as namespace), Constant(key)):
            return Name(f"{namespace}.{key}")
    if operation not in _OPERATIONS:
        raise TemplateError(f"unknown filter {operation[1:]!r}")
    try:
        inspect.signature(_OPERATIONS[operation]).bind(*operands)
        size, factor = _estimate_length_bound(Apply(operation, operands))
        if size > _MAX_SIZE or factor > _MAX_FACTOR:
            raise TemplateError("a value can grow too long")
        if all(isinstance(operand, Constant) for operand in operands):
            return Constant(
                _OPERATIONS[operation](*(operand.value for operand in operands))
            )
    except (TypeError, LookupError, ArithmeticError) as error:
        raise TemplateError(f"cannot apply {operation!r}: {error}") from error
    if operation == "[]" and not isinstance(operands[0], Constant):
        raise TemplateError("only a message, the loop and constant lists have items")
    return Apply(operation, operands)


def _estimate_length_bound(value: Expression) -> tuple[float, float]:
    """Return `(size, factor)`, estimating the maximum length as `size + factor * message_length`."""
    match value:
        case Constant(constant):
            return len(str(constant)), 0
        case Name():
            return 0, 1
        case Apply("|replace", (text, old, Constant(new))):
            min_match_len = len(str(old.value)) if isinstance(old, Constant) else 0
            expansion = (
                max(len(str(new)) / min_match_len, 1)
                if min_match_len
                else 2 * len(str(new)) + 1
            )
            return tuple(expansion * bound for bound in _estimate_length_bound(text))
        case Apply("|replace"):
            raise TemplateError("what a replacement puts in must be constant")
    bounds = [
        _estimate_length_bound(operand) for operand in _get_output_operands(value)
    ]
    return sum(size for size, _ in bounds), sum(factor for _, factor in bounds)


def _get_output_operands(value: Expression) -> Sequence[Expression]:
    """Return the operands whose text can appear in the expression's result."""
    match value:
        case Conditional(_, then, otherwise):
            return then, otherwise
        case Apply("|replace", (text, _, new)):
            return text, new
        case Apply("[]", (items, _)):
            return (items,)
        case Apply(operation, operands) if operation not in _BOOLEAN_CONTEXT_OPS:
            return operands
    return ()


def _contains_control_string(value: Expression, controls: Sequence[str]) -> bool:
    if isinstance(value, Constant):
        return any(control in str(value.value) for control in controls)
    return any(
        _contains_control_string(operand, controls)
        for operand in _get_output_operands(value)
    )


def _compile_block(block: Block, escaper: Escaper, marking: bool = False) -> RenderStep:
    steps = [_compile_statement(statement, escaper, marking) for statement in block]

    def render_block(turn: Turn, out: RenderBuffer) -> None:
        for step in steps:
            step(turn, out)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(
    statement: Statement, escaper: Escaper, marking: bool
) -> RenderStep:
    match statement:
        case Output(Constant(text)):
            return lambda turn, out: out.write(text)
        case Output(value):
            if _contains_control_string(value, escaper.controls):
                raise TemplateError(
                    "a control string here would be escaped; write it on its own"
                )
            evaluate = _compile_expression(value)
            return lambda turn, out: out.write_value(
                escaper.escape(str(evaluate(turn)))
            )
        case If(condition, then, otherwise):
            predicate = _compile_expression(condition)
            then_step, else_step = (
                _compile_block(branch, escaper, marking) for branch in (then, otherwise)
            )
            return lambda turn, out: (then_step if predicate(turn) else else_step)(
                turn, out
            )
        case Generation(body) if not marking:
            render_body = _compile_block(body, escaper, marking=True)

            def render_generation(turn: Turn, out: RenderBuffer) -> None:
                start = out.length
                render_body(turn, out)
                out.spans.append((start, out.length))

            return render_generation
    raise TemplateError(
        "loops and generation blocks cannot be nested in their own kind"
    )


def _compile_expression(value: Expression) -> Callable[[Turn], object]:
    match value:
        case Constant(constant):
            return lambda turn: constant
        case Conditional(condition, then, otherwise):
            predicate, eval_then, eval_else = map(
                _compile_expression, (condition, then, otherwise)
            )
            return lambda turn: eval_then(turn) if predicate(turn) else eval_else(turn)
        case Apply(operation, operands):
            function = _OPERATIONS[operation]
            arguments = [_compile_expression(operand) for operand in operands]
            return lambda turn: function(*[argument(turn) for argument in arguments])
    if value.name not in _FIELDS:
        raise TemplateError(f"unknown field {value.name!r}")
    return _FIELDS[value.name]
