"""Tests for the template compiler and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsnap.llm.chat import format_conversations
from gridsnap.llm.instruct_format import (
    CONTROL_TOKENS,
    INSTRUCT,
    audit_formatted,
    parse_turns,
)
from gridsnap.llm.template_compiler import ChatTemplate, Turn
from gridsnap.llm.template_syntax import Constant, Name, Output, TemplateError
from tests.llm.builders import row_multiset, table

ADVERSARIAL_PARTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "[", "<", "/s>", "\n", "😀", "{{ eos }}"])
)
TEXTS = ADVERSARIAL_PARTS.map("".join)
FRAGMENTS = st.lists(
    st.sampled_from("[ ] INST [IN ST] < s> / \\".split()), max_size=2
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def message_loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def render(template: ChatTemplate, messages: list[tuple[str, str]]):
    return template.render(
        Turn(*message, i, len(messages)) for i, message in enumerate(messages)
    )


def turns_frame(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<"
            + message_loop_template("{{ m.role | upper }}:{{ m['content'] | trim }};")
            + ">",
            "<USER:hi;BOT:yo;>",
        ),
        (
            message_loop_template(
                "{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}"
            ),
            "1/2,2/2",
        ),
        (
            message_loop_template(
                "{% if loop.index0 % 2 == 1 and m.text %}odd{% else %}even{% endif %}"
            ),
            "evenodd",
        ),
        (
            message_loop_template(
                "{% if false %}a{% elif m.role not in ['bot'] %}b{% else %}c{% endif %}"
            ),
            "bc",
        ),
        (
            "{% set n = 1 + 2 %}"
            + message_loop_template("{% set t = m.text | length %}{{ t - n }} "),
            "1 -1 ",
        ),
        (
            " {#- note -#} "
            + message_loop_template(" {{- '%}\\n' ~ (none or 'x') -}} "),
            "%}\nx%}\nx",
        ),
        (
            "{% if true %}{% set a = 'x' %}{% endif %}"
            + message_loop_template("{{ a }}"),
            "xx",
        ),
        (
            message_loop_template(
                "{% set a = 0 %}{% if loop.last %}{% set a = m.role %}{% endif %}{{ a }}"
            ),
            "0bot",
        ),
        (
            "{% set a = 1 %}"
            + message_loop_template("{% set a = 2 %}{{ a }}")
            + "{{ a }}",
            "221",
        ),
        (
            message_loop_template(
                "{{ ['a', 'b'][loop.index0] }}{{ m.role | replace('t', 'x') }}"
            ),
            "auserbbox",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert (
        render(ChatTemplate(source), [("user", " hi "), ("bot", "yo")])[0] == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = message_loop_template(
        "a{{ ('b' ~ n) | upper }}{% if n > 1 %}c{% else %}{{ no }}{% endif %}{{m.text}}"
    )
    body = ChatTemplate(source, constants={"n": 2}).tree[1:-1]
    assert body == (Output(Constant("aB2c")), Output(Name("message.text")))


def test_escapes_control_token_produced_by_filter():
    template = ChatTemplate(
        message_loop_template("{{ '[INST]' + m.text | upper }}"), ["[INST]"]
    )
    assert render(template, [("user", "[inst]")])[0] == "[INST][\\INST]"


def test_template_control_tokens_are_never_silently_escaped():
    for expr in ("('[INST] ' + m.text) | trim", "['[INST]', ''][loop.index0]"):
        with pytest.raises(TemplateError, match="control string"):
            ChatTemplate(message_loop_template("{{ " + expr + " }}"), ["[INST]"])
    prefixed = "{% set a = '' %}{% if loop.first %}{% set a = '[INST]' %}{% endif %}{{ a + m.text }}"
    stripped = "{{ m.text | replace('[INST]', '') }}"
    template = ChatTemplate(
        message_loop_template(f"{prefixed},{stripped};"), ["[INST]"]
    )
    assert render(template, [("", "a"), ("", "[INST]")])[0] == "[INST]a,a;[\\INST],;"


def test_replace_filter_handles_long_text():
    template = ChatTemplate(
        message_loop_template("{{ m.text | replace('\\n', '<br>') }}")
    )
    assert render(template, [("user", "\n" * 800_000)])[0] == "<br>" * 800_000


@pytest.mark.parametrize(
    "body",
    [
        "[{role}]{text}",
        "{role}{text}",
        "[IN{role}ST]<{text}",
        "{role}s>[INST]{text}",
        "]{text}[",
    ],
)
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.tuples(FRAGMENTS, FRAGMENTS), min_size=1, max_size=4), st.integers(0, 4)
)
def test_prevents_control_token_injection_across_boundaries(
    body, messages, split_index
):
    gen_block = "{% generation %}{{ m.text }}{% endgeneration %}"
    template = ChatTemplate(
        message_loop_template(body.format(role="{{ m.role }}", text=gen_block)),
        CONTROL_TOKENS,
    )
    turns = [Turn(*message, i, len(messages)) for i, message in enumerate(messages)]
    parts = [
        template.render(chunk) for chunk in (turns[:split_index], turns[split_index:])
    ]
    rendered = "".join(text for text, _ in parts)
    unescape = template.escaper.unescape
    assert all(
        rendered.count(token) == body.count(token) * len(messages)
        for token in CONTROL_TOKENS
    )
    assert unescape(rendered) == "".join(
        body.format(role=role, text=text) for role, text in messages
    )
    loss_texts = [
        unescape(text[start:end]) for text, spans in parts for start, end in spans
    ]
    assert loss_texts == [text for _, text in messages]


@pytest.mark.parametrize(
    "source",
    [
        message_loop_template("{{ m.__class__ }}"),
        message_loop_template("{{ m.text.__class__ }}"),
        message_loop_template("{{ ''.__class__ }}"),
        message_loop_template("{{ open('file') }}"),
        message_loop_template("{{ __builtins__ }}"),
        message_loop_template("{{ m }}"),
        message_loop_template("{{ m.text | eval }}"),
        message_loop_template("{{ m.text | replace }}"),
        message_loop_template("{{ '%99999999999d' % 1 }}"),
        message_loop_template("{% set a = 'x' %}" + "{% set a = a ~ a %}" * 60),
        message_loop_template("{% set a = m.text %}" + "{% set a = a ~ a %}" * 60),
        message_loop_template("{{ 'x'" + " | replace('x', 'xxxxxxxx')" * 20 + " }}"),
        message_loop_template("{{ m.text" + " | replace('x', 'xxxxxxxx')" * 20 + " }}"),
        message_loop_template("{{ m.text | replace('x', m.text) }}"),
        message_loop_template("{% if m.text %}{% set a = 1 %}{% endif %}{{ a }}"),
        message_loop_template("{% include 'file' %}"),
        message_loop_template(message_loop_template("")),
        message_loop_template(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        message_loop_template("") + message_loop_template(""),
        message_loop_template("{% if true %}"),
        "{{ 'never closed'",
        "no loop",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ROLES, TEXTS), min_size=1))
def test_conversation_round_trips(messages):
    text, spans = render(INSTRUCT, messages)
    assert list(parse_turns(text)) == messages
    loss_texts = [INSTRUCT.escaper.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in messages if role == "assistant"]


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, "assistant", "</s>😀"),
        (1, -3, None, None),
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
    ]
    first_text = (
        "<s>[ROLE][/ROLE]</s>[ANS]<\\/s>😀</s>[INST]tie[/INST][INST]last[/INST]"
    )
    second_text = "<s>[ANS]twice</s>[ANS]twice</s>"
    expected = [
        (1, 0, 1, first_text, [(25, 31)]),
        (None, 0, 1, second_text, [(8, 13), (22, 27)]),
    ]
    assert row_multiset(
        format_conversations(turns_frame(spark, rows), INSTRUCT)
    ) == row_multiset(expected)


@pytest.mark.parametrize("turns_per_part", [4096, 7])
def test_splitting_long_conversations_preserves_text_and_audit(spark, turns_per_part):
    conversations = {
        1: [("user", "long " * 300_000), ("assistant", "")],
        2: [(("user", "assistant")[n % 2], f"[INST] {n}") for n in range(100)],
        None: [("assistant", "again")] * 30,
    }
    rows = [
        (conv_id, conv_id and 1000 * i, *message)
        for conv_id, messages in conversations.items()
        for i, message in enumerate(messages)
    ]
    formatted_df = format_conversations(
        turns_frame(spark, rows), INSTRUCT, turns_per_part
    )
    parts = sorted(formatted_df.collect(), key=lambda row: row.part)
    expected = []
    for conv_id, messages in conversations.items():
        texts = [row.text for row in parts if row.conv_id == conv_id]
        assert "".join(texts) == render(INSTRUCT, messages)[0]
        assert len(texts) == -(-len(messages) // turns_per_part)
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        sha, loss_sha = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(messages), sha, len(loss_text), loss_sha, len("".join(texts)))
        )
    assert row_multiset(audit_formatted(formatted_df)) == row_multiset(expected)


def test_splits_conversations_by_byte_size(spark):
    lengths = [41, 41, 41, 400, 1, 1, 1, 1, 1, 1, 1]
    conversations = {
        None: [("assistant", f"{i % 10}" * length) for i, length in enumerate(lengths)],
        1: [("user", "é" * 48), ("user", "")],
        2: [("user", "é" * 48)],
    }
    rows = [
        (conv_id, i, *message)
        for conv_id, messages in conversations.items()
        for i, message in enumerate(messages)
    ]
    formatted_df = format_conversations(
        turns_frame(spark, rows), INSTRUCT, 6, bytes_per_part=100
    )
    parts = sorted(formatted_df.collect(), key=lambda row: row.part)
    for conv_id, turn_counts in {None: [2, 2, 2, 5], 1: [1, 1], 2: [1]}.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        actual = [
            (row.part, row.n_parts, len(list(parse_turns(row.text))))
            for row in conv_parts
        ]
        assert actual == [
            (part, len(turn_counts), count) for part, count in enumerate(turn_counts)
        ]
        assert (
            "".join(row.text for row in conv_parts)
            == render(INSTRUCT, conversations[conv_id])[0]
        )


def test_handles_empty_input(spark):
    assert (
        audit_formatted(
            format_conversations(turns_frame(spark, []), INSTRUCT)
        ).collect()
        == []
    )
