"""SQL expression builders for finding and replacing text spans. Offsets are in code points and end-exclusive."""

from counterweight.functions.sql import bind, literal

_SCAN_BLOCK_SIZE = 256


def _prefix_scan(values: str, step_template: str) -> str:
    """Build a prefix scan over integers, starting at 0: the state before each value, followed by the final state.

    ``step_template`` combines ``{state}`` and ``{value}``. Appending copies the array, so the scan uses small blocks.
    """
    blocks = f"transform(sequence(1, size(folded) + 1, {_SCAN_BLOCK_SIZE}), first -> slice(folded, first, {_SCAN_BLOCK_SIZE}))"
    next_state = step_template.format(state="element_at(states, -1)", value="item")
    carry = "array(element_at(element_at(done, -1), -1))"
    block_scan = f"aggregate(block, {carry}, (states, item) -> concat(states, array({next_state})))"
    full_scan = f"aggregate({blocks}, array(array(0)), (done, block) -> concat(done, array(slice({block_scan}, 2, {_SCAN_BLOCK_SIZE}))))"
    return bind("folded", values, f"flatten({full_scan})")


def _slice_utf32(start: str, end: str) -> str:
    """Slice the UTF-32 text bound to ``wide``. Offset lookup is O(1), whereas ``substring`` on a string has to scan."""
    return f"decode(concat(X'0000FEFF', substring(wide, 4 * ({start}) + 1, 4 * ({end} - ({start})))), 'UTF-32')"


def find_all(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches of a pattern, as structs of ``start``, ``end`` and ``value``."""
    end_offsets = _prefix_scan(
        "transform(found, (one, i) -> length(gaps[i]) + length(one))",
        "{state} + {value}",
    )
    match_struct = "named_struct('start', ends[i + 1] - length(one), 'end', ends[i + 1], 'value', one)"
    spans = bind("ends", end_offsets, f"transform(found, (one, i) -> {match_struct})")
    spans = bind("gaps", f"split({text}, {literal(pattern)})", spans)
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return bind("found", matches, f"IF(size(found) = 0, array(), {spans})")


def with_context(text: str, matches: str, width: int) -> str:
    """Add ``before`` and ``after`` context of up to ``width`` characters to each match from ``find_all``."""
    context_struct = f"""named_struct('start', one.start, 'end', one.end, 'value', one.value,
        'before', {_slice_utf32(f"greatest(one.start - {width}, 0)", "one.start")},
        'after', {_slice_utf32("one.end", f"one.end + {width}")})"""
    matches_with_context = bind(
        "wide", f"encode({text}, 'UTF-32')", f"transform(bare, one -> {context_struct})"
    )
    return bind("bare", matches, f"IF(size(bare) = 0, array(), {matches_with_context})")


def reach(spans: str) -> str:
    """For spans sorted by start, compute the running maximum ``end`` before each span, then the overall maximum."""
    return _prefix_scan(f"{spans}.end", "greatest({state}, {value})")


def replace_spans(text: str, spans: str) -> str:
    """Replace each span with its ``replacement``. Spans must be sorted by start; overlapping spans are merged."""
    segment = f"IF(span.start < reached[i], '', concat({_slice_utf32('reached[i]', 'span.start')}, span.replacement))"
    tail = _slice_utf32("element_at(reached, -1)", f"length({text})")
    concatenated = (
        f"concat(array_join(transform(swapped, (span, i) -> {segment}), ''), {tail})"
    )
    replaced_text = bind(
        "wide",
        f"encode({text}, 'UTF-32')",
        bind("reached", reach("swapped"), concatenated),
    )
    return bind("swapped", spans, f"IF(size(swapped) = 0, {text}, {replaced_text})")
