"""Compile chat templates into Python closures that render text and record generation spans.

A template consists of a prefix, one loop over `messages` and a suffix. The loop body sees only the
current turn and its position, so a long conversation can be rendered in chunks by separate tasks.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from operator import itemgetter
from typing import Any, NamedTuple

from depotkit.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Generation,
    Name,
    Node,
    Output,
    ShortCircuit,
    TemplateError,
    TurnLoop,
    checked_call,
    fold_constants,
    parse,
)

LOOP_NAMES = ("loop.index", "loop.index0", "loop.first", "loop.last")


class RenderContext(dict):
    """The variables in scope, plus the text and generation spans rendered so far."""

    def __init__(self, turn_count: int) -> None:
        super().__init__(turn_count=turn_count)
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []


Closure = Callable[[RenderContext], Any]


class CompiledTemplate(NamedTuple):
    """The closures that render a template's prefix, loop body and suffix."""

    opening: Closure
    turn: Closure
    closing: Closure
    turn_names: tuple[str, ...]

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start_index: int = 0,
        turn_count: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) turns and return the text and its generation spans in code points.

        `turns` begins at `start_index` in a conversation of `turn_count` turns. By default it is
        the entire conversation.
        """
        turn_count = len(turns) if turn_count is None else turn_count
        context = RenderContext(turn_count)
        if start_index == 0:
            self.opening(context)
        for index, turn in enumerate(turns, start_index):
            loop_values = (index + 1, index, index == 0, index + 1 == turn_count)
            context.update(zip(self.turn_names, (*turn, *loop_values)))
            self.turn(context)
        if start_index + len(turns) == turn_count:
            self.closing(context)
        return "".join(context.pieces), context.generated


def compile_template(
    source: str, constants: Mapping[str, str | int] | None = None
) -> CompiledTemplate:
    """Parse, constant-fold and compile a template, raising on syntax errors and unknown names.

    Besides the constants, a template may use `true`, `false` and `turn_count`. Inside the loop it
    may also use the turn's `role` and `content`, and `LOOP_NAMES`.
    """
    statements = fold_constants(
        parse(source), {"true": True, "false": False, **(constants or {})}
    ).statements
    loop_indices = [
        index for index, node in enumerate(statements) if isinstance(node, TurnLoop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, outside other blocks"
        )
    loop = statements[loop_indices[0]]
    turn_names = (f"{loop.variable}.role", f"{loop.variable}.content", *LOOP_NAMES)
    return CompiledTemplate(
        _compile_node(Block(statements[: loop_indices[0]]), ["turn_count"]),
        _compile_node(loop.body, ["turn_count", *turn_names]),
        _compile_node(Block(statements[loop_indices[0] + 1 :]), ["turn_count"]),
        turn_names,
    )


def _compile_node(node: Node, scope: Collection[str]) -> Closure:
    match node:
        case Constant(value):
            return lambda context: value
        case Name(name) if name in scope:
            return itemgetter(name)
        case Name(name):
            raise TemplateError(f"unknown name: {name}")
        case Apply(function, operands):
            args = [_compile_node(operand, scope) for operand in operands]
            return lambda context: checked_call(
                function, [arg(context) for arg in args]
            )
        case Conditional(test, then, otherwise):
            test, then, otherwise = (
                _compile_node(child, scope) for child in (test, then, otherwise)
            )
            return lambda context: (
                then(context) if test(context) else otherwise(context)
            )
        case ShortCircuit(first, is_or, rest):
            first = _compile_node(first, scope)
            rest = _compile_node(rest, scope)
            return lambda context: (
                left if bool(left := first(context)) == is_or else rest(context)
            )
        case Output(value):
            return _compile_output(_compile_node(value, scope))
        case Generation(body):
            return _compile_generation(_compile_node(body, scope))
        case Block(statements):
            return _compile_block(
                [_compile_node(statement, scope) for statement in statements]
            )
    raise TemplateError("the loop over messages cannot stand inside another block")


def _compile_output(expression: Closure) -> Closure:
    def render_output(context: RenderContext) -> None:
        text = str(expression(context))
        context.pieces.append(text)
        context.length += len(text)

    return render_output


def _compile_generation(body: Closure) -> Closure:
    def render_generation(context: RenderContext) -> None:
        start = context.length
        prior_span_count = len(context.generated)
        body(context)
        context.generated[prior_span_count:] = [(start, context.length)]

    return render_generation


def _compile_block(statements: list[Closure]) -> Closure:
    def render_block(context: RenderContext) -> None:
        for statement in statements:
            statement(context)

    return statements[0] if len(statements) == 1 else render_block
