"""Render conversations into training text and loss masks using a compiled chat template.

A template (see `templates`) is compiled once on the driver and receives a conversation's
`messages`, each with a `role` and `content`. Turns are grouped in a single shuffle. Long
conversations are numbered in slices and rendered in parts, so no task holds one in full.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weekledger.llm.batches import values
from weekledger.llm.staging import stage
from weekledger.llm.templates import (
    Compiler,
    ListSlice,
    Node,
    RenderedOutput,
    TemplateError,
    walk,
)
from weekledger.llm.texts import sanitize_text
from weekledger.operators import ordered
from weekledger.operators.salting import lookup_join

# Special tokens that delimit sequences and turns in ChatML and other common chat formats.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TEMPLATE_VARIABLES = {
    "bos_token": "<s>",
    "eos_token": "</s>",
    "add_generation_prompt": False,
}

CHATML_TEMPLATE = r"""
{{- bos_token }}
{%- for message in messages %}
    {{- '<|im_start|>' ~ message.role | escape ~ '<|im_sep|>' }}
    {%- if message.role == 'assistant' %}
        {%- generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else %}
        {{- message.content | escape }}
    {%- endif %}
    {{- '<|im_end|>\n' }}
{%- endfor %}
{{- '<|im_start|>assistant<|im_sep|>' if add_generation_prompt else eos_token -}}
"""

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL
)
_ENTITY_PATTERN = re.compile(r"&#([0-9]+);")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def unescape(text: str) -> str:
    """Decode the numeric entities produced by a template's `escape` filter."""
    return _ENTITY_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_chatml_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by `CHATML_TEMPLATE` into one (role, content) pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN_PATTERN.findall(text)
    ]


class ChatTemplate:
    """A compiled chat template.

    The `escape` filter encodes the first character of each control string as a numeric entity
    such as `&#60;`. It also encodes any `&` that could be mistaken for the start of an entity.
    """

    def __init__(
        self,
        source: str = CHATML_TEMPLATE,
        constants: Mapping[str, Any] | None = None,
        control_strings: Sequence[str] = CONTROL_STRINGS,
    ):
        patterns = [
            re.escape(text[0]) + f"(?={re.escape(text[1:])})"
            for text in control_strings
        ]
        escape_pattern = re.compile("|".join(["&(?=#)", *patterns]))

        def escape(text: str) -> str:
            return escape_pattern.sub(lambda match: f"&#{ord(match[0])};", text)

        compiler = Compiler(
            TEMPLATE_VARIABLES | dict(constants or {}), {"escape": escape}
        )
        self.tree = compiler.fold(compiler.parse(source))
        statements = self.tree.children
        loop_index = _find_sole_message_loop(self.tree)
        self.renders_in_parts = loop_index is not None
        start, end = (
            (0, len(statements)) if loop_index is None else (loop_index, loop_index + 1)
        )
        sections = (statements[:start], statements[start:end], statements[end:])
        self._head, self._body, self._tail = (
            compiler.generate(Node("block", None, section)) for section in sections
        )

    def render(
        self, messages: list[dict], offset: int = 0, total: int | None = None
    ) -> RenderedOutput:
        """Render a conversation of `total` turns, or the slice of it that starts at `offset`."""
        total = len(messages) if total is None else total
        scope = {"messages": ListSlice(messages, offset, total)}
        output = RenderedOutput()
        self._head(scope, output if offset == 0 else RenderedOutput())
        self._body(scope, output)
        if offset + len(messages) == total:
            self._tail(scope, output)
        return output


def _find_sole_message_loop(tree: Node) -> int | None:
    """Return the index of the top-level `messages` loop if it is the only reference, else None."""
    messages_node = Node("name", "messages")
    refs = [
        node
        for node in walk(tree)
        if node.kind != "constant" and node.value == "messages"
    ]
    for index, node in enumerate(tree.children):
        if len(refs) == 1 and node.kind == "for" and node.children[0] == messages_node:
            return index
    return None


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into `text` and its `loss_spans`.

    Spans cover the template's generation blocks, as end-exclusive code point offsets. The result
    has one row per `conv_id` and `part`, with `part` in [0, `n_parts`). Only conversations longer
    than `turns_per_part` are split, and concatenating their parts in order gives the full text.
    Splitting raises `TemplateError` unless the template uses `messages` only in one top-level loop.

    Rows are ordered by turn (nulls last), then by role and text, and are not deduplicated. A null
    role or text is treated as an empty string. Rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    template = template or ChatTemplate()
    fields = (
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("content"),
    )
    message = F.struct(F.isnull("turn").alias("is_last"), "turn", *fields).alias(
        "message"
    )
    messages = turns.select("conv_id", F.xxhash64("conv_id").alias("route"), message)
    sorted_turns = F.sort_array(F.collect_list("message")).alias("messages")

    turn_counts = messages.groupBy("route").count()
    long_conv_keys = stage(
        turn_counts.where(F.col("count") > turns_per_part).select("route")
    )
    has_long = not long_conv_keys.isEmpty()
    if has_long and not template.renders_in_parts:
        raise TemplateError(
            f"The template can't render over {turns_per_part} turns in parts"
        )

    join_long = partial(lookup_join, messages, long_conv_keys, ["route"], ["message"])
    parts = (
        (join_long("left_anti") if has_long else messages)
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    parts = parts.withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1), "total": F.size("messages")}
    )
    if has_long:
        long_conv_parts = _group_turns_by_part(join_long("left_semi"), turns_per_part)
        parts = parts.unionByName(long_conv_parts.agg(sorted_turns))

    part, n_parts = (F.col(name).cast("long") for name in ("part", "n_parts"))
    rendered = _render(
        template, F.col("messages"), part * turns_per_part, F.col("total")
    )
    return parts.select("conv_id", part, n_parts, rendered.alias("rendered")).select(
        "conv_id", "part", "n_parts", "rendered.*"
    )


def _group_turns_by_part(messages: DataFrame, turns_per_part: int) -> GroupedData:
    """Number each conversation's turns with a distributed scan, then group them by part."""
    with_row_id = messages.withColumn("copy", F.monotonically_increasing_id())
    slices = ordered.slice_in_order(
        with_row_id, ["conv_id"], ["message", "copy"], turns_per_part
    )
    numbered = slices.scan(
        number=ordered.running_count(), total=ordered.total(F.lit(1))
    ).rows
    part = F.floor((F.col("number") - 1) / turns_per_part).alias("part")
    n_parts = F.ceil(F.col("total") / turns_per_part).alias("n_parts")
    return numbered.groupBy("conv_id", part, n_parts, "total")


def _render(template: ChatTemplate, *input_cols: Column) -> Column:
    @F.arrow_udf("text string, loss_spans array<struct<start: int, end: int>>")
    def render_parts(
        messages: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        texts, spans = [], []
        for output in map(
            template.render, values(messages), values(offsets), values(totals)
        ):
            texts.append("".join(output.pieces))
            spans.append(output.spans)
        columns = [pa.array(texts, pa.string()), pa.array(spans, _SPANS_TYPE)]
        return pa.StructArray.from_arrays(columns, ["text", "loss_spans"])

    return render_parts(*input_cols)
