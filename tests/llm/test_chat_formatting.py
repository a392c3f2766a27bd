"""Tests for chat formatting, using round trips and templates with known spans. All turns are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm.chat_formatting import (
    format_chats,
    parse_chats,
    render_with_spans,
)
from counterweight.llm.chat_templates import (
    CHAT_ML,
    TURN_TAGS,
    ChatTemplate,
    TaggedTemplate,
    Turn,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, text
from tests.llm.test_prefix_trie import SCHEMA

ADVERSARIAL_FRAGMENTS = (
    "<turn>",
    "</turn>",
    "</turn",
    "<",
    "\\",
    "u{",
    "3c}",
    r"\u{probe}",
    "\n",
    "#",
    "<|im_end|>",
    "a",
    "😀",
)
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)


def make_dialogue(n_turns):
    return [
        Turn(("user", "assistant")[n % 2], f"<think>why {n}</think>said {n} " * (n % 3))
        for n in range(n_turns)
    ]


def closed(turns):
    return (
        "<s>" + "".join(f"<{role}>{content}<end>" for role, content in turns) + "</s>"
    )


def numbered(turns):
    return "".join(
        f"{n}. {role}: {content}\n" for n, (role, content) in enumerate(turns)
    )


def forgetful(turns):
    history = [
        Turn(role, re.sub("<think>.*?</think>", "", content))
        for role, content in turns[:-1]
    ]
    return TURN_TAGS.render([*history, *turns[-1:]])


def strict(turns):
    roles = [role for role, _ in turns if role != "system"]
    if not roles or roles != ["user", "assistant"] * (len(roles) // 2):
        raise LookupError("every question needs one answer")
    return closed(turns)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)),
    st.sampled_from((TURN_TAGS, CHAT_ML, TaggedTemplate("##", "###"))),
)
def test_escaping_prevents_markup_injection(turns, template):
    ((formatted, spans),) = render_with_spans(template, turns)
    assert template.parse(formatted) == turns
    assert [
        (span.role, unescape(formatted[span.text_start : span.text_end]))
        for span in spans
    ] == turns
    rendered_turns = [template.render([template.escape(turn)]) for turn in turns]
    assert [formatted[span.start : span.end] for span in spans] == rendered_turns


def test_ordinary_backslashes_and_brackets_are_not_escaped():
    turn = Turn("user", r"if a < b: print('\n', r'\frac{1}{2}', '<b>')")
    assert TURN_TAGS.escape(turn) == turn
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closed, ["3c"])
    with pytest.raises(ValueError, match="sequence of turns"):
        TURN_TAGS.parse("<turn>user\ncut off")


@pytest.mark.parametrize("n_turns", [2, 5, 48, 81])
def test_closing_tag_is_not_treated_as_history_rewrite(n_turns):
    turns = make_dialogue(n_turns)
    ((formatted, spans),) = render_with_spans(
        ChatTemplate(closed, ("<s>", "</s>", "<end>")), turns
    )
    first, *middle, last = (f"<{role}>{content}<end>" for role, content in turns)
    assert [formatted[span.start : span.end] for span in spans] == [
        f"<s>{first}",
        *middle,
        f"{last}</s>",
    ]
    assert [
        (span.turn, formatted[span.text_start : span.text_end]) for span in spans
    ] == [(n, turn.text) for n, turn in enumerate(turns)]


def test_spans_are_exact_when_markup_depends_on_full_history():
    turns = make_dialogue(120)
    ((formatted, spans),) = render_with_spans(ChatTemplate(numbered), turns)
    assert [formatted[span.start : span.end] for span in spans] == numbered(
        turns
    ).splitlines(keepends=True)


def test_rendering_scales_linearly_with_conversation_length():
    render_sizes = []
    template = ChatTemplate(
        lambda turns: render_sizes.append(len(turns)) or TURN_TAGS.render(turns)
    )
    assert len(next(render_with_spans(template, make_dialogue(4000))).spans) == 4000
    assert sum(render_sizes) < 40 * 4000


@pytest.mark.parametrize("n_turns", [7, 50])
def test_history_rewrite_starts_new_part(n_turns):
    turns = make_dialogue(n_turns)
    parts = list(render_with_spans(ChatTemplate(forgetful), turns))
    assert len(parts) == 1 + sum(bool(turn.text) for turn in turns[:-1])
    assert all(
        part.text == forgetful(turns[: part.spans[-1].turn + 1]) for part in parts
    )
    assert [
        (s.role, part.text[s.text_start : s.text_end])
        for part in parts
        for s in part.spans
    ] == turns


def test_trimmed_or_omitted_text_is_flagged_as_not_verbatim():
    template = ChatTemplate(
        lambda turns: "".join(
            f"[{content.strip()}]" for role, content in turns if role != "system"
        )
    )
    ((formatted, spans),) = render_with_spans(
        template,
        [Turn("system", "hidden"), Turn("user", " a "), Turn("assistant", "b")],
    )
    actual = [
        (formatted[span.text_start : span.text_end], span.is_verbatim) for span in spans
    ]
    assert actual == [("", False), ("a", False), ("b", True)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn, st.sampled_from(("system", "user", "assistant")), ADVERSARIAL_TEXT
        )
    ),
    st.sampled_from((1, 9)),
)
def test_omitted_turns_before_closing_tag_are_not_treated_as_history_rewrite(
    base_turns, repeats
):
    template = ChatTemplate(
        lambda turns: closed([t for t in turns if t.role != "system"]),
        ("<s>", "</s>", "<end>"),
    )
    ((formatted, spans),) = render_with_spans(template, base_turns * repeats)
    expected_texts = [
        content * (role != "system") for role, content in base_turns * repeats
    ]
    assert [
        unescape(formatted[span.text_start : span.text_end]) for span in spans
    ] == expected_texts
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted
    assert all(
        span.start <= span.text_start <= span.text_end <= span.end for span in spans
    )


@pytest.mark.parametrize("opening", [[], [Turn("system", "be brief")]])
@pytest.mark.parametrize("n_turns", [2, 6, 1000])
def test_spans_of_rejected_prefixes_are_resolved_from_next_render(opening, n_turns):
    turns = opening + make_dialogue(n_turns)
    render_sizes = []
    template = ChatTemplate(
        lambda subset: render_sizes.append(len(subset)) or strict(subset),
        ("<s>", "</s>"),
        [LookupError],
    )
    ((formatted, spans),) = render_with_spans(template, turns)
    assert [
        (span.role, formatted[span.text_start : span.text_end]) for span in spans
    ] == turns
    assert (
        "".join(formatted[span.start : span.end] for span in spans)
        == formatted
        == closed(turns)
    )
    assert sum(render_sizes) < 40 * n_turns


def test_refusals_are_recorded_per_row_and_unexpected_errors_propagate(spark):
    chats_df = spark.createDataFrame(
        [(1, make_dialogue(4)), (2, make_dialogue(3)), (3, None)], SCHEMA
    )
    formatted_df = format_chats(chats_df, ChatTemplate(strict, refusals=[LookupError]))
    assert [
        (row.conv_id, row.text, len(row.loss_mask), row.refusal)
        for row in formatted_df.collect()
    ] == [
        (1, closed(make_dialogue(4)), 2, None),
        *(
            (conv_id, None, 0, "LookupError: every question needs one answer")
            for conv_id in (2, 3)
        ),
    ]
    assert parse_chats(formatted_df.filter("conv_id > 1")).isEmpty()
    with pytest.raises(LookupError):
        list(render_with_spans(ChatTemplate(strict), make_dialogue(4)))


def test_format_and_parse_chats_round_trip(spark):
    chats = [
        [
            ("user", content),
            ("assistant", content),
            (None, "x"),
            ("assistant", "</turn>\n"),
        ]
        for content in EDGE_CASE_TEXTS
    ]
    rows = [
        *enumerate(
            [*chats, [("assistant", text(2, 50_000))], make_dialogue(300), [], None]
        ),
        (0, chats[0]),
        (None, []),
    ]
    chats_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' AS text", "1 AS part", "2 AS given"
    )
    formatted_df = format_chats(chats_df)
    expected = []
    for conv_id, turns in rows:
        turns = [(role or "", content or "") for role, content in turns or ()]
        expected.append(
            (
                conv_id,
                0,
                turns,
                "".join(content for role, content in turns if role == "assistant"),
            )
        )
    assert [row[:4] for row in parse_chats(formatted_df).collect()] == expected
    assert formatted_df.filter("rewrites_history").isEmpty()
    assert parse_chats(format_chats(chats_df.limit(0))).isEmpty()


def test_splits_only_conversations_with_history_rewrites(spark):
    chats_df = spark.createDataFrame(
        [(1, make_dialogue(2)), (2, make_dialogue(3))], SCHEMA
    )
    rows = format_chats(chats_df, ChatTemplate(forgetful)).collect()
    assert [
        (row.conv_id, row.part, row.rewrites_history, len(row.loss_mask))
        for row in rows
    ] == [
        (1, 0, False, 1),
        (2, 0, True, 1),
        (2, 1, True, 0),
    ]
