"""Conversations as training text: a small template language compiled to Python closures.

A template mixes text with ``{{ expression }}``, ``{% for x in xs %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, each closed
by ``{% end… %}``. Text inside ``generation`` is what a model learns to write.
Expressions know names, fields, strings, numbers, comparisons, ``and``, ``or``,
``not``, ``+`` and filters after ``|``; nothing else can be reached from a
template. Parts without names are computed once, at compile time.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One turn: a marker with the role, the text, an end marker.
TEMPLATE = (
    "{% for message in messages %}<|{{ message.role | mark }}|>\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)

Scope = dict[str, object]
Piece = tuple[str, bool]
Render = Callable[[Scope, bool], Iterator[Piece]]


class TemplateError(ValueError):
    """The template is malformed or asks for something the language does not have."""


def escape(text: str) -> str:
    """Make sure that no marker begins inside a text: ``<|`` gets a backslash, and so does each escaped form."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def mark(role: str) -> str:
    """A role as it stands in a marker, which holds neither bars nor line feeds."""
    return role.replace("\\", "\\\\").replace("|", "\\p").replace("\n", "\\n")


def unmark(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"p": "|", "n": "\n"}.get(m[1], m[1]), role)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "mark": mark, "trim": str.strip}
_OPERATORS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b}


def _expression(node: ast.expr) -> tuple[Callable[[Scope], object], bool]:
    """A closure for a syntax tree, and whether it is constant; constant parts are folded."""

    def folded(make: Callable[..., object], *parts: ast.expr) -> tuple[Callable[[Scope], object], bool]:
        inner = [_expression(part) for part in parts]
        if all(constant for _, constant in inner):
            value = make(*(f({}) for f, _ in inner))
            return (lambda scope: value), True
        return (lambda scope: make(*(f(scope) for f, _ in inner))), False

    match node:
        case ast.Constant(value=str() | int() as value):
            return (lambda scope: value), True
        case ast.Name(id=name):
            return (lambda scope: scope[name]), False
        case ast.Attribute(value=owner, attr=name):
            inner, _ = _expression(owner)
            return (lambda scope: inner(scope)[name]), False
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return folded(FILTERS[name], left)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return folded(operator.add, left, right)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return folded(operator.not_, operand)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _OPERATORS:
            return folded(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op=op, values=values):
            parts = [_expression(value)[0] for value in values]
            combine = all if isinstance(op, ast.And) else any
            return (lambda scope: combine(part(scope) for part in parts)), False
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _parse(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _sequence(parts: list[Render]) -> Render:
    def render(scope: Scope, learnt: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope, learnt)

    return parts[0] if len(parts) == 1 else render


def _text(value: str) -> Render:
    return lambda scope, learnt: iter([(value, learnt)])


def _block(tokens: list[str], ends: tuple[str, ...]) -> tuple[Render, str]:
    """Compile tokens up to one of the closing tags, which is returned too."""
    parts: list[Render] = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            value, constant = _expression(_parse(token[2:-2]))
            parts.append(_text(str(value({}))) if constant else (lambda scope, learnt, value=value: iter([(str(value(scope)), learnt)])))
        elif token.startswith("{%"):
            tag, _, rest = token[2:-2].strip().partition(" ")
            if tag in ends:
                return _sequence(parts), f"{tag} {rest}".strip()
            parts.append(_tag(tag, rest, tokens))
        elif token:
            parts.append(_text(token))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return _sequence(parts), ""


def _tag(tag: str, rest: str, tokens: list[str]) -> Render:
    if tag == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest)):
        items, _ = _expression(_parse(m[2]))
        body, _ = _block(tokens, ("endfor",))
        return lambda scope, learnt: (piece for item in items(scope) for piece in body(scope | {m[1]: item}, learnt))
    if tag == "generation":
        body, _ = _block(tokens, ("endgeneration",))
        return lambda scope, learnt: body(scope, True)
    if tag == "if":
        return _condition(rest, tokens)
    raise TemplateError(f"unknown tag: {tag}")


def _condition(rest: str, tokens: list[str]) -> Render:
    test, constant = _expression(_parse(rest))
    body, end = _block(tokens, ("elif", "else", "endif"))
    other = _text("")
    if end.startswith("elif"):
        other = _condition(end[5:], tokens)
    elif end == "else":
        other, _ = _block(tokens, ("endif",))
    if constant:
        return body if test({}) else other
    return lambda scope, learnt: (body if test(scope) else other)(scope, learnt)


def compile_template(source: str) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and its learnt spans (start, end), in code points."""
    render, _ = _block(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S), ())

    def run(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        texts, spans, at = [], [], 0
        for text, learnt in render(scope, False):
            texts.append(text)
            if learnt:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(texts), spans

    return run


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, text, learnt) per conversation from rows of (conv_id, turn, role, text).

    ``learnt`` holds the spans of the generation blocks. Turns go by number,
    NULL first, equal numbers by role and text; repeated rows are turns of their
    own. A NULL role or text reads as empty. One conversation is held in memory
    at a time.
    """
    compile_template(template)  # a bad template fails here, not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out: list[tuple] = []
        chars = 0

        def batch() -> pa.RecordBatch:
            ids, texts, spans = zip(*out, strict=True)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, pa.list_(span))], ["conv_id", "text", "learnt"])

        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            text, spans = run({"messages": [{"role": role, "text": said} for _, role, said in own]})
            out.append((conv_id, text, [{"start": a, "end": b} for a, b in spans]))
            chars += len(text)
            if chars > 1 << 22:
                yield batch()
                out, chars = [], 0
        if out:
            yield batch()

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, "conv_id long, text string, learnt array<struct<start: long, end: long>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a text that the standard template made."""
    return [(unmark(role), unescape(said)) for role, said in re.findall(r"<\|([^|\n]*)\|>\n(.*?)<\|end\|>\n", text, re.S)]
