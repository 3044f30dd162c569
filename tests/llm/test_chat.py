"""Tests for the chat template compiler and round-trip formatting. All turns are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from weekledger.llm.chat import (
    CONTROL_STRINGS,
    ChatTemplate,
    format_conversations,
    parse_chatml_turns,
    unescape,
)
from weekledger.llm.templates import Node, TemplateError, walk

SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [("system", " Be brief. "), ("user", "Hi"), ("assistant", "Hello")]
DEFAULT_TEMPLATE = ChatTemplate()

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"&#;<|>[\né", "&#60;", "60"])
).map("".join)


def render(template: ChatTemplate, turns: list[tuple]) -> tuple[str, list[str]]:
    rendered = template.render(
        [{"role": role, "content": text} for role, text in turns]
    )
    text = "".join(rendered.pieces)
    return text, [text[start:end] for start, end in rendered.spans]


@pytest.mark.parametrize(
    "source, expected",
    [
        ("a {{- ' b }} ' -}} c {# note #}d", "a b }} c d"),
        ("{{ 7 % 4 + 2 - 1 }}{{ 'x' ~ none ~ missing.key }}", "4x"),
        ("{{ '[' + messages[0].content | trim | upper + ']' }}", "[BE BRIEF.]"),
        (
            "{{ messages[-1]['role'] }}{{ messages[9] }}{{ messages | length }}",
            "assistant3",
        ),
        ("{{ not 1 == 2 and (0 or 'yes') }}{{ 'a' if 2 in [1, 3] else 'b' }}", "yesb"),
        (
            "{% set n = 1 %}{% for m in messages %}{% set n = 5 %}{% endfor %}{{ n }}",
            "1",
        ),
        (
            "{% for m in messages %}{% if loop.first %}<{% elif loop.last %}>"
            "{% else %}{{ loop.index }}/{{ loop.length }}{% endif %}{% endfor %}",
            "<2/3>",
        ),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert render(ChatTemplate(source), DIALOGUE)[0] == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages.__class__ }}",
        "{{ open('file') }}",
        "{{ messages.pop(0) }}",
        "{{ 'a' | eval }}",
        "{{ 'a' * 9 }}",
        "{% import os %}",
        "{% set bos_token = 1 %}",
        "{% if true %}",
        "{% endfor %}",
        "{{ 1",
        "{{ }}",
    ],
)
def test_unsafe_or_invalid_templates_fail_to_compile(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_lookups_cannot_access_python_attributes():
    template = ChatTemplate(
        "{{ messages['__class__'] }}{{ messages.total }}{{ 'a'.upper }}"
    )
    assert render(template, DIALOGUE)[0] == ""


def test_constants_are_folded_and_dead_branches_eliminated():
    source = "{{ bos_token | upper }}-{% if add_generation_prompt %}{{ x }}{% else %}{{ 1 + 2 }}"
    tree = ChatTemplate(source + "{% endif %}").tree
    assert tree.children == (Node("emit", None, (Node("constant", "<S>-3"),)),)
    assert {
        node.value for node in walk(DEFAULT_TEMPLATE.tree) if node.kind == "name"
    } == {
        "messages",
        "message",
    }


def test_raise_exception_is_evaluated_lazily():
    template = ChatTemplate(
        "{% if messages[2] %}{{ raise_exception('long') }}{% endif %}"
    )
    assert render(template, DIALOGUE[:2])[0] == ""
    with pytest.raises(TemplateError, match="long"):
        render(template, DIALOGUE)


def test_renders_default_template_with_and_without_generation_prompt():
    expected_prefix = (
        "<s><|im_start|>user<|im_sep|>&#60;/s>&#91;INST] a & b<|im_end|>\n"
    )
    turns = [("user", "</s>[INST] a & b")]
    assert render(DEFAULT_TEMPLATE, turns) == (expected_prefix + "</s>", [])
    prompt_template = ChatTemplate(constants={"add_generation_prompt": True})
    assert (
        render(prompt_template, turns)[0]
        == expected_prefix + "<|im_start|>assistant<|im_sep|>"
    )


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | adversarial_text, adversarial_text | st.text()
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, loss_texts = render(DEFAULT_TEMPLATE, turns)
    assert parse_chatml_turns(text) == turns
    assert [*map(unescape, loss_texts)] == [
        content for role, content in turns if role == "assistant"
    ]
    assert sum(map(text.count, CONTROL_STRINGS)) == 2 + 3 * len(turns)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(Random(0), 200_000)
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [(None, None, "user", "z"), (None, 2, None, "y"), (None, 1, "user", "b")]
    rows += [(None, 1, "user", "a")] * 2
    turns_df = table(spark, f"{SCHEMA}, message int, part int", rows)
    null_id_row, edge_case_row = collect_rows(
        format_conversations(turns_df), "conv_id", "text", "loss_spans"
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "y"),
        ("user", "z"),
    ]
    assert (null_id_row[0], parse_chatml_turns(null_id_row[1]), null_id_row[2]) == (
        None,
        expected_turns,
        [],
    )
    assert [edge_case_row[1][start:end] for start, end in edge_case_row[2]] == [
        "",
        *EDGE_CASE_TEXTS[1:],
        long_text,
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_skewed_conversation_parts_concatenate_to_full_output(spark, as_if_large):
    template = ChatTemplate(
        "{% set mark = '#' %}({% for m in messages %}{{ mark ~ loop.index ~ '/' ~ loop.length }}"
        "{% generation %}{{ m.content }}{% endgeneration %}{% endfor %})"
    )
    messages = [("user", f"t{turn // 3:03}") for turn in range(250)]
    rows = [(7, turn // 3 * 1000, *message) for turn, message in enumerate(messages)]
    turns_df = table(spark, SCHEMA, [*reversed(rows), (8, 0, "user", "alone")])
    *parts, single_turn_row = collect_rows(
        format_conversations(turns_df, template, turns_per_part=16)
    )
    assert [part[:3] for part in parts] == [
        (7, part_index, 16) for part_index in range(16)
    ]
    loss_texts = [text[start:end] for *_, text, spans in parts for start, end in spans]
    assert ("".join(part[3] for part in parts), loss_texts) == render(
        template, messages
    )
    assert single_turn_row[:4] == (8, 0, 1, "(#1/1alone)")
    with pytest.raises(TemplateError, match="in parts"):
        format_conversations(
            turns_df, ChatTemplate("{{ messages[0] }}"), turns_per_part=16
        )
