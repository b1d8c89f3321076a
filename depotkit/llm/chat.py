"""Chat formatting: render conversations with a compiled template and compute a loss mask.

Turns are rows of (conv_id, turn, role, text); other columns are ignored. They are ordered by `turn`
with nulls last, then by role and text. Duplicate rows are kept as separate turns. A null role or
text is treated as an empty string, and rows with a null `conv_id` form one conversation.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby, product
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from depotkit.llm.template_compiler import compile_template
from depotkit.llm.texts import to_valid_utf8
from depotkit.plans.ordered import running_sum, with_running_aggregates
from depotkit.plans.staging import stage, stage_counted

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>")
CHATML = """\
{% for message in messages -%}
    {{ turn_start }}{{ message.role }}{{ '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% if train_on_turn_end %}{{ turn_end }}{% endif -%}
        {% endgeneration %}{% if not train_on_turn_end %}{{ turn_end }}{% endif %}
    {%- else -%}
        {{ message.content }}{{ turn_end }}
    {%- endif %}{{ '\\n' }}
{%- endfor -%}
{% if add_generation_prompt %}{{ turn_start + 'assistant\\n' }}{% endif %}"""
CHATML_CONSTANTS = {
    "turn_start": TURN_START,
    "turn_end": TURN_END,
    "train_on_turn_end": False,
    "add_generation_prompt": False,
}

PART_BYTES = 1 << 20
# Estimated overhead per turn, so that empty turns also count towards the part size.
TURN_BYTES = 64

AUDIT_COLUMNS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


class ControlStringEscaper:
    """Reversibly escapes control strings, leaving all other text unchanged.

    A backslash is inserted after the first character of each control string, including any that
    already has backslashes there. Matching is case-insensitive because a template may change case.
    """

    def __init__(self, control_strings: Sequence[str]) -> None:
        for token, other in product(map(str.lower, control_strings), repeat=2):
            suffixes = [token[start:] for start in range(1, len(token))]
            if not suffixes or "\\" in token:
                raise ValueError(
                    f"the control string {token!r} is too short or holds a backslash"
                )
            if any(
                suffix.startswith(other) or other.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the control strings {token!r} and {other!r} can overlap"
                )
        patterns = [
            rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})"
            for text in control_strings
        ]
        self._plain = re.compile("|".join(patterns) or "(?!)", re.IGNORECASE)
        self._escaped = re.compile(rf"({self._plain.pattern})\\", re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Escape every control string in the text."""
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._escaped.sub(r"\1", text)

    def escape_role(self, role: str) -> str:
        """Apply `escape` and percent-encode newlines, which end the role in most templates."""
        return self.escape(role).replace("%", "%25").replace("\n", "%0A")

    def unescape_role(self, role: str) -> str:
        """Reverse `escape_role` and return the original role."""
        return self.unescape(unquote(role))


def format_conversations(
    turns: DataFrame,
    template: str = CHATML,
    constants: Mapping[str, str | int] | None = None,
    control_strings: Sequence[str] = CONTROL_STRINGS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation and return (conv_id, first_turn, text, loss_spans, is_long).

    `loss_spans` holds the (start, end) code point offsets in `text` marked by `{% generation %}`.
    A conversation of up to `part_bytes` produces one row. Larger ones are flagged `is_long` and
    split at turn boundaries into rows whose texts concatenate in `first_turn` order. `constants`
    are merged over those of the default template.
    """
    compiled = compile_template(template, {**CHATML_CONSTANTS, **(constants or {})})
    escaper = ControlStringEscaper(control_strings)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def escape_turns(part: pa.ListScalar) -> list[tuple[str, str]]:
        roles, texts = (
            part.values.field(name).to_pylist() for name in ("role", "text")
        )
        return list(zip(map(escaper.escape_role, roles), map(escaper.escape, texts)))

    @arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    def render(
        parts: pa.Array, first_turns: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        positions = zip(first_turns.to_pylist(), turn_counts.to_pylist())
        rendered = [
            compiled.render(escape_turns(part), *pos)
            for part, pos in zip(parts, positions)
        ]
        return pa.array(
            rendered, pa.struct([("text", pa.string()), ("loss_spans", spans_type)])
        )

    return (
        _split_conversations(turns, part_bytes)
        .withColumn("rendered", render("turns", "first_turn", "turn_count"))
        .select("conversation.conv_id", "first_turn", "rendered.*", "is_long")
    )


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Group turns into parts of (conversation, turns, first_turn, turn_count, is_long).

    Only conversations larger than `part_bytes` go through a row-level sort and are split.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *[to_valid_utf8(name).alias(name) for name in ("role", "text")],
    )
    turn_size = octet_length("text").cast("long") + octet_length("role") + TURN_BYTES
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    turn_count = count("*").alias("turn_count")

    def aggregate_unsplit(short_turns: DataFrame) -> DataFrame:
        grouped = short_turns.groupBy("conversation").agg(sorted_turns, turn_count)
        return grouped.withColumns(
            {"first_turn": lit(0).cast("long"), "is_long": lit(False)}
        )

    sizes = normalized.groupBy("conversation").agg(
        turn_count, F.sum(turn_size).alias("size")
    )
    long_convs, long_count = stage_counted(
        sizes.where(col("size") > part_bytes).drop("size")
    )
    if not long_count:
        return aggregate_unsplit(normalized)
    # Duplicate turns can be in any order; a unique tiebreaker lets long runs of them be split.
    long_turns = normalized.join(long_convs, "conversation")
    numbered = with_running_aggregates(
        stage(long_turns.withColumn("row_id", monotonically_increasing_id())),
        ["conversation"],
        [*sort_cols, "row_id"],
        index=running_sum(lit(1)),
        before=running_sum(turn_size),
    )
    long_parts = (
        numbered.withColumn("part", floor(col("before") / part_bytes))
        .groupBy("conversation", "turn_count", "part")
        .agg(sorted_turns, F.min("index").alias("first_turn"))
        .withColumn("is_long", lit(True))
        .drop("part")
    )
    return aggregate_unsplit(
        normalized.join(long_convs, "conversation", "left_anti")
    ).unionByName(long_parts)


def parse_turns(text: str, escaper: ControlStringEscaper) -> list[tuple[str, str]]:
    """Parse text rendered by the default template back into (role, text) turns."""
    turns = []
    for rendered_turn in text.split(f"{TURN_END}\n")[:-1]:
        role, _, content = rendered_turn.removeprefix(TURN_START).partition("\n")
        turns.append((escaper.unescape_role(role), escaper.unescape(content)))
    return turns


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the default template's output to audit it for lost, injected or unmasked content.

    Returns per conversation: `n_turns`, `turns_sha256` over "role\\ntext\\n" of each turn,
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans, and `formatted_chars`.
    Digests must be computed sequentially, so one task streams all parts of a conversation.
    """
    escaper = ControlStringEscaper(CONTROL_STRINGS)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            {"conv_id": conv_id, **_audit_conversation(conv_parts, escaper)}
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(audits, 10_000):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = formatted.select(
        "conv_id",
        *[
            lit(None).cast(data_type).alias(name)
            for name, data_type in AUDIT_COLUMNS.items()
        ],
    ).schema
    arrow_schema = to_arrow_schema(schema)
    # Single-row conversations are audited in their current partition to avoid another shuffle.
    short_convs = formatted.where(~col("is_long"))
    long_parts = formatted.where("is_long")
    sorted_parts = long_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return short_convs.mapInArrow(audit_partition, schema).union(
        sorted_parts.mapInArrow(audit_partition, schema)
    )


def _audit_conversation(parts: Iterable[dict], escaper: ControlStringEscaper) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"], escaper):
            turn_count += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    turn_stats = (turn_count, turns_digest.hexdigest())
    loss_stats = (loss_chars, loss_digest.hexdigest())
    return dict(zip(AUDIT_COLUMNS, (*turn_stats, *loss_stats, formatted_chars)))
