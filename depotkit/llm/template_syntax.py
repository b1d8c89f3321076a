"""AST, parser and constant folding for the chat template language.

A template is text with `{{ expression }}`, `{# comment #}` and these blocks:

    {% for message in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}        text the model is trained to generate

A `-` just inside a delimiter strips the whitespace on that side. Expressions allow literals, names,
`+`, `-`, `%`, comparisons, `in`, `not`, `and`, `or`, `a if test else b` and calls to `FUNCTIONS`.
This allowlist sandboxes templates: a dotted name is a plain variable lookup, not attribute access,
so templates cannot access Python objects.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template has invalid syntax, an unsupported construct or an invalid operand."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable[..., Any]
    operands: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional whose branches are either both expressions or both blocks."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class ShortCircuit:
    """A short-circuiting `or`/`and`: `first` if its truthiness equals `decisive`, else `rest`."""

    first: "Node"
    decisive: bool
    rest: "Node"


@dataclass(frozen=True)
class Output:
    value: "Node"


@dataclass(frozen=True)
class Block:
    statements: tuple["Node", ...] = ()


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass(frozen=True)
class TurnLoop:
    variable: str
    body: Block


Node = (
    Constant
    | Name
    | Apply
    | Conditional
    | ShortCircuit
    | Output
    | Block
    | Generation
    | TurnLoop
)

FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "upper": str.upper,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Require an integer: on a string, Python's % would allow formatting to an arbitrary width.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}

_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG = re.compile(
    rf"\{{\{{(?:{_QUOTED}|[^'\"])*?\}}\}}|\{{%(?:{_QUOTED}|[^'\"])*?%\}}|\{{#.*?#\}}",
    re.DOTALL,
)


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    return _parse_block(_tokenize(source))[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ("", text), ("{{", expression) and (keyword, argument) tokens in source order."""
    tags = _TAG.findall(source)
    for prev_tag, text, next_tag in zip(["", *tags], _TAG.split(source), [*tags, ""]):
        if unclosed_tag := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"tag is not closed: {unclosed_tag[0]}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if next_tag[2:3] == "-" else text
        content = next_tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if next_tag.startswith("{{"):
            yield "{{", content
        elif next_tag.startswith("{%"):
            keyword, argument = re.fullmatch(
                r"(\w*)\s*(.*)", content, re.DOTALL
            ).groups()
            yield keyword or next_tag, argument


def _parse_block(
    tokens: Iterator[tuple[str, str]], *end_tags: str
) -> tuple[Block, str, str]:
    """Parse up to one of `end_tags` and return the block, the matched tag and its argument."""
    statements = []
    for kind, content in tokens:
        if kind in end_tags:
            return Block(tuple(statements)), kind, content
        statements.append(_parse_statement(kind, content, tokens))
    if end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return Block(tuple(statements)), "", ""


def _parse_statement(
    kind: str, content: str, tokens: Iterator[tuple[str, str]]
) -> Node:
    match kind, content.split():
        case "", _:
            return Output(Constant(content))
        case "{{", _:
            return Output(_parse_expression(content))
        case "generation", []:
            return Generation(_parse_block(tokens, "endgeneration")[0])
        case "for", [variable, "in", "messages"]:
            return TurnLoop(variable, _parse_block(tokens, "endfor")[0])
        case "if", _:
            then, end_tag, test = _parse_block(tokens, "elif", "else", "endif")
            if end_tag == "elif":
                otherwise = Block((_parse_statement("if", test, tokens),))
            else:
                otherwise = (
                    _parse_block(tokens, "endif")[0] if end_tag == "else" else Block()
                )
            return Conditional(_parse_expression(content), then, otherwise)
    raise TemplateError(f"unexpected tag: {kind} {content}")


def _parse_expression(source: str) -> Node:
    try:
        return _convert_expression(ast.parse(source, mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _convert_expression(node: ast.expr) -> Node:
    """Convert the allowed subset of Python expressions to template nodes without evaluating it."""
    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name):
            return Name(name)
        case ast.Attribute(ast.Name(name), field):
            return Name(f"{name}.{field}")
        case ast.List(items) | ast.Tuple(items):
            return Apply(lambda *values: values, tuple(map(_convert_expression, items)))
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return Apply(FUNCTIONS[name], (_convert_expression(argument),))
        case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
            return Apply(OPERATORS[type(op)], (_convert_expression(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in OPERATORS
        ):
            return Apply(
                OPERATORS[type(op)],
                (_convert_expression(left), _convert_expression(right)),
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _convert_expression(test),
                _convert_expression(then),
                _convert_expression(otherwise),
            )
        case ast.BoolOp(op, [first, *others]):
            rest = _convert_expression(
                ast.BoolOp(op, others) if others[1:] else others[0]
            )
            return ShortCircuit(
                _convert_expression(first), isinstance(op, ast.Or), rest
            )
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Substitute constants, evaluate constant expressions and merge adjacent text nodes."""
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, operands):
            operands = tuple(fold_constants(operand, constants) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    checked_call(function, [operand.value for operand in operands])
                )
            return Apply(function, operands)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold_constants(test, constants), Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return Conditional(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case ShortCircuit(first, is_or, rest):
            if isinstance(first := fold_constants(first, constants), Constant):
                return (
                    first
                    if bool(first.value) == is_or
                    else fold_constants(rest, constants)
                )
            return ShortCircuit(first, is_or, fold_constants(rest, constants))
        case Output(value):
            return Output(fold_constants(value, constants))
        case Generation(body):
            return Generation(fold_constants(body, constants))
        case TurnLoop(variable, body):
            return TurnLoop(variable, fold_constants(body, constants))
        case Block(statements):
            return _merge_adjacent_text(
                fold_constants(statement, constants) for statement in statements
            )
    return node


def _merge_adjacent_text(statements: Iterator[Node]) -> Block:
    merged = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else [node]:
            match merged[-1:], statement:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    merged[-1] = Output(Constant(f"{previous}{current}"))
                case _:
                    merged.append(statement)
    return Block(tuple(merged))


def checked_call(function: Callable[..., Any], args: list[Any]) -> Any:
    """Call an operator or function, raising `TemplateError` if its arguments are invalid."""
    try:
        return function(*args)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(str(error)) from error
