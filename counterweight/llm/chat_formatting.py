"""Format conversations for training with any chat template, and compute their loss masks.

The template is treated as a black box. Successive prefixes of the conversation are rendered, and the text that each
output adds to the previous one is the new turn's span. Re-rendering with a probe marker in place of that turn's text
separates markup from content.

Some templates rewrite history, for example by dropping the reasoning of earlier responses or moving the system prompt.
An output then no longer starts with the previous one, which invalidates the existing spans. The conversation is split
into *parts* at that point, so each turn is trained on once, in exactly the context the model would have seen.

Other templates reject some prefixes, such as those that don't end with an assistant turn. The skipped turns are then
located together in the next prefix that renders successfully.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from counterweight.llm.batches import rows_to_batches, configure_arrow_batch_size
from counterweight.llm.chat_templates import (
    TURN_TAGS,
    ChatTemplate,
    TaggedTemplate,
    Turn,
    unescape,
)
from counterweight.llm.conversations import CLEAN_TURNS_EXPR

# This marker cannot occur in escaped text.
_PROBE_MARKER = r"\u{probe}"
# Long conversations are rendered in windows, each with the opening turns and the preceding turns as context. Both
# sizes are even to support templates that require alternating roles.
_STRETCH_TURNS, _CONTEXT_TURNS = 16, 2

_OFFSET_FIELDS = dict.fromkeys(("start", "end", "text_start", "text_end"), pa.int64())
_SPAN_TYPE = pa.struct(
    {
        "turn": pa.int32(),
        "role": pa.string(),
        **_OFFSET_FIELDS,
        "is_verbatim": pa.bool_(),
    }
)
_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int32()}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "text": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "rewrites_history": pa.bool_(),
        "refusal": pa.string(),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "turns": pa.list_(_TURN_TYPE),
        "loss_text": pa.string(),
        "n_chars": pa.int64(),
    }
)


class Span(NamedTuple):
    """A turn's code point offsets, with and without markup. ``is_verbatim`` is true if its text was not altered."""

    turn: int
    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    is_verbatim: bool

    def moved(self, n_turns: int, n_chars: int) -> "Span":
        return self._replace(
            turn=self.turn + n_turns,
            **{name: getattr(self, name) + n_chars for name in _OFFSET_FIELDS},
        )

    def cut(self, max_offset: int) -> "Span":
        return self._replace(
            **{name: min(getattr(self, name), max_offset) for name in _OFFSET_FIELDS}
        )


class RenderedPart(NamedTuple):
    """A rendered conversation prefix and the spans of the turns that are trained on in it."""

    text: str
    spans: list[Span]


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = TURN_TAGS,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply a chat template to conversations in the ``collect_turns`` output schema, without a shuffle.

    Each output row has ``conv_id``, ``part``, the formatted ``text``, the ``spans`` of its turns, a ``loss_mask``
    covering the text of ``loss_roles``, and ``rewrites_history``. Unless that flag is true, a conversation produces a
    single row with part 0. If the template rejects the full conversation, the row has the error in ``refusal``, a null
    text, and empty spans and loss mask.

    Null roles and texts become empty strings, and texts are never truncated. Empty or null ``turns`` produce an empty
    text. Null and duplicate IDs pass through, other columns are ignored, and empty input produces empty output.
    """

    def format_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in _iter_rows(batches):
            try:
                parts = render_with_spans(template, [Turn(**turn) for turn in turns])
            except template.refusals as error:
                yield conv_id, 0, None, [], [], False, f"{type(error).__name__}: {error}"
                continue
            for part_idx, (text, spans) in enumerate(parts):
                mask = [
                    (span.text_start, span.text_end)
                    for span in spans
                    if span.role in loss_roles
                ]
                yield conv_id, part_idx, text, spans, mask, len(spans) < len(
                    turns
                ), None

    configure_arrow_batch_size(conversations.sparkSession)
    return conversations.selectExpr(
        "bigint(conv_id) AS conv_id", f"{CLEAN_TURNS_EXPR} AS turns"
    ).mapInArrow(
        lambda batches: rows_to_batches(
            format_rows(batches), _FORMATTED_SCHEMA, lambda row: len(row[2] or "")
        ),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def parse_chats(
    formatted_df: DataFrame, template: TaggedTemplate = TURN_TAGS
) -> DataFrame:
    """Parse ``format_chats`` output back into ``turns``, along with ``n_chars`` and the masked ``loss_text``.

    Conversations rejected by the template have a null text and are filtered out.
    """

    def parse_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, part, text, mask in _iter_rows(batches):
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in mask
            )
            yield conv_id, part, template.parse(text), loss_text, len(text)

    rendered_df = formatted_df.where("text IS NOT NULL")
    return rendered_df.select(*_KEY_FIELDS, "text", "loss_mask").mapInArrow(
        lambda batches: rows_to_batches(
            parse_rows(batches), _PARSED_SCHEMA, lambda row: 2 * row[-1]
        ),
        from_arrow_schema(_PARSED_SCHEMA),
    )


def render_with_spans(
    template: ChatTemplate, turns: Sequence[Turn]
) -> Iterator[RenderedPart]:
    """Escape and render one conversation, assigning each turn a span in exactly one part.

    If the template rejects the full conversation, the error is raised eagerly rather than during iteration.
    """
    escaped = [template.escape(turn) for turn in turns]
    full_text = template.render(escaped)
    windowed_part = (
        _render_by_window(template, escaped, full_text)
        if len(turns) > 2 * _STRETCH_TURNS
        else None
    )
    return (
        iter([windowed_part]) if windowed_part else _render_by_prefix(template, escaped)
    )


def _render_by_prefix(
    template: ChatTemplate, turns: list[Turn]
) -> Iterator[RenderedPart]:
    # ``history_end`` is the end offset of the last turn text found in the rendered output.
    prev_text = ""
    spans = []
    n_processed = 0
    history_end = 0
    for prefix_len in range(1, len(turns) + 1):
        prefix = turns[:prefix_len]
        if (text := _try_render(template, prefix)) is None:
            continue
        start = _first_diff_offset(prev_text, text, template.control_strings)
        if start < history_end:
            yield RenderedPart(prev_text, spans)
            spans, history_end = [], 0
        for turn_idx in range(n_processed, prefix_len):
            text_range = _locate_text(template, prefix, turn_idx, text)
            text_start, text_end = text_range or (start, start)
            start = min(start, text_start)
            _truncate_spans(spans, start)
            role = unescape(turns[turn_idx].role)
            is_verbatim = text[text_start:text_end] == turns[turn_idx].text
            spans.append(
                Span(
                    turn_idx, role, start, len(text), text_start, text_end, is_verbatim
                )
            )
            if text_range:
                start = history_end = text_end
        prev_text, n_processed = text, prefix_len
    yield RenderedPart(prev_text, spans)


def _try_render(template: ChatTemplate, turns: list[Turn]) -> str | None:
    """Render the turns, or return None if the template rejects them."""
    try:
        return template.render(turns)
    except template.refusals:
        return None


def _locate_text(
    template: ChatTemplate, turns: list[Turn], turn_idx: int, rendered: str
) -> tuple[int, int] | None:
    """Return the offsets of one turn's text in ``rendered``, or None if its probe marker is not rendered."""
    probed_turns = [
        *turns[:turn_idx],
        Turn(turns[turn_idx].role, _PROBE_MARKER),
        *turns[turn_idx + 1 :],
    ]
    head, marker, tail = (_try_render(template, probed_turns) or "").partition(
        _PROBE_MARKER
    )
    if not marker:
        return None
    start = _common_prefix_length(head, rendered)
    return start, len(rendered) - _common_prefix_length(
        tail[::-1], rendered[start:][::-1]
    )


def _truncate_spans(spans: list[Span], offset: int) -> None:
    """Truncate spans in place at ``offset``, e.g. when a closing marker moves to the next turn. Turn text is kept."""
    for i in reversed(range(len(spans))):
        span = spans[i]
        if span.end <= offset:
            return
        spans[i] = span.cut(
            max(offset, span.text_end) if span.text_start < span.text_end else offset
        )


def _render_by_window(
    template: ChatTemplate, turns: list[Turn], full_text: str
) -> RenderedPart | None:
    """Compute a long conversation's spans in linear time, or return None if the windows don't match ``full_text``."""
    spans, offset = [], 0
    for window_start in range(0, len(turns), _STRETCH_TURNS):
        context = (
            turns[:_CONTEXT_TURNS] + turns[window_start - _CONTEXT_TURNS : window_start]
            if window_start
            else []
        )
        # Include lookahead turns, since they determine where the window's last span ends.
        window = turns[window_start : window_start + _STRETCH_TURNS + _CONTEXT_TURNS]
        (text, part_spans), *extra_parts = _render_by_prefix(template, context + window)
        window_spans = part_spans[len(context) :][:_STRETCH_TURNS]
        is_complete = not extra_parts and len(window_spans) == len(
            window[:_STRETCH_TURNS]
        )
        if not is_complete or not full_text.startswith(
            text[window_spans[0].start : window_spans[-1].end], offset
        ):
            return None
        spans += [
            span.moved(window_start - len(context), offset - window_spans[0].start)
            for span in window_spans
        ]
        offset = spans[-1].end
    return RenderedPart(full_text, spans) if offset == len(full_text) else None


def _first_diff_offset(before: str, after: str, control_strings: Sequence[str]) -> int:
    """Where two outputs part ways. Within a control string, that is at its start."""
    offset = _common_prefix_length(before, after)
    if offset == len(before):
        return offset
    starts = (
        before.find(token, max(offset - len(token) + 1, 0), offset + len(token) - 1)
        for token in control_strings
    )
    return min((start for start in starts if start >= 0), default=offset)


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
