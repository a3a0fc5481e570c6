"""Format conversations as training windows that fit a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import chunk_by_weight, in_small_batches, map_rows
from halfstar.llm.chat_template import (
    TURN_END,
    escape,
    format_header,
    parse_turns,
    unescape,
)
from halfstar.llm.tokens import ID_BYTES, TokenizerConfig, tokenize_rows
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_sorted_row_number
from halfstar.runtime.materialize import carry_over, materialize

SYSTEM, ASSISTANT = "system", "assistant"
TURN_SCHEMA = "conv_id long, turn long, role string, text string, tokens long"
SECTION_SCHEMA = "conv_id long, section long"
AUDIT_INPUT_SCHEMA = "conv_id long, first_turn long, text string, loss_spans array<struct<start: long, end: long>>, n_context_turns int"
WINDOW_SCHEMA = f"{AUDIT_INPUT_SCHEMA}, n_new_turns int, n_tokens long, over_budget boolean, n_turns long"
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)
WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TokenBudget:
    """The token limit per window, and the limits on history repeated as context in later windows.

    Conversations with more than ``section_turns`` turns are split across tasks. This does not affect the output.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 512


class _Turn(NamedTuple):
    role: str
    text: str
    tokens: int


@in_small_batches
def format_windows(
    turns: DataFrame, vocabulary: TokenizerConfig, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Split conversations, given as ``(conv_id, turn, role, text)`` rows, into windows of whole turns.

    Each window starts with ``n_context_turns`` context turns (the leading system turn, if any, plus recent history),
    followed by as many new turns as fit. ``first_turn`` is the zero-based index of the first new turn. ``loss_spans``
    are the code point ranges of ``text`` that cover new assistant messages, so each is a training target exactly once.
    Turns are never truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. ``n_turns`` is the conversation's total turn count. Token counts include the template markers.

    Null texts and roles are treated as empty, and null ids form one conversation. Rows are ordered by turn (nulls
    last), role and text, and are not deduplicated. Empty input returns no rows. Other columns are ignored.
    """
    if budget.history_turns < 0 or min(budget.tokens, budget.section_turns) < 1:
        raise ValueError(
            "a window and a section need room, and the history may not be negative"
        )
    string_exprs = dict(
        role="coalesce(string(role), '')", text="coalesce(string(text), '')"
    )
    turns_df = turns.select(
        *aliased_exprs(conv_id="bigint(conv_id)", turn="bigint(turn)", **string_exprs)
    )
    long_convs = materialize(
        turns_df.groupBy("conv_id").count().where(col("count") > budget.section_turns)
    )

    def filter_and_count_tokens(how: str) -> DataFrame:
        filtered_df = lookup(turns_df, long_convs, "conv_id", how, null_safe=True)
        return map_rows(
            filtered_df, _count_turn_tokens, TURN_SCHEMA, vocabulary=vocabulary
        )

    short_convs_df = (
        filter_and_count_tokens("left_anti")
        .repartition("conv_id")
        .sortWithinPartitions(*_turn_sort_keys())
    )
    windows_df = map_rows(
        short_convs_df, _build_short_conversation_windows, WINDOW_SCHEMA, budget=budget
    )
    return (
        windows_df.union(
            _build_long_conversation_windows(
                filter_and_count_tokens("left_semi"), budget
            )
        )
        if long_convs.rows
        else windows_df
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Parse and checksum each conversation's windows, to verify that no content was lost, added or injected.

    Returns ``n_turns``; ``turns_sha256``, over the role, newline, text and newline of every turn; ``loss_chars``
    and ``loss_sha256`` of the unescaped text under the loss mask; ``formatted_chars``; and ``n_windows``.

    Conversations with contiguous windows are hashed map-side, and only the remaining windows are shuffled. Hashing is
    order-dependent, so each remaining conversation is streamed through a single task, one window at a time.
    """
    input_df = windows_df.select(
        "conv_id",
        "first_turn",
        "text",
        "loss_spans",
        "n_context_turns",
        "n_new_turns",
        "n_turns",
    )
    partial_df = map_rows(
        input_df,
        _audit_complete_conversations,
        f"{AUDIT_INPUT_SCHEMA}, audit struct<{AUDIT_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(sorted_df, _audit_remaining_conversations, AUDIT_SCHEMA)


def _count_turn_tokens(
    rows: Iterable[tuple], vocabulary: TokenizerConfig
) -> Iterator[tuple]:
    for row, ids in tokenize_rows(
        rows,
        lambda row: format_header(row[-2]) + escape(row[-1]) + TURN_END,
        vocabulary,
    ):
        yield *row, len(ids) // ID_BYTES


def _build_short_conversation_windows(
    rows: Iterable[tuple], budget: TokenBudget
) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        turns = dict(enumerate(_Turn(*row[-3:]) for row in conv_rows))
        yield from (
            (conv_id, *window, len(turns))
            for window in _ConversationSlice(turns, budget).windows(0, len(turns))
        )


def _build_long_conversation_windows(
    turns_df: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Build windows for long conversations by splitting them into sections that are processed in parallel.

    A section's entry offset, where its first window starts, is less than ``reach``, an upper bound on turns per window.
    Each section therefore maps every possible entry offset to the next section's, and only these small mappings are
    resolved sequentially per conversation.
    """
    materialized = carry_over(
        turns_df.withColumn("copy", monotonically_increasing_id()),
        least="greatest(min(tokens), 1)",
    )
    numbered_df = with_sorted_row_number(
        materialized.frame, [*_turn_sort_keys(), "copy"], "number"
    )
    materialized.release()
    conv_stats = materialize(
        numbered_df.groupBy("conv_id").agg(
            *aliased_exprs(first="min(number)", n_turns="count(1)")
        )
    )
    reach = budget.tokens // materialized.facts["least"] + 1
    size = max(budget.section_turns, reach)
    last_use_sql = f"if(place = 0 AND role = '{SYSTEM}', n_turns - 1, least(place + {budget.history_turns}, n_turns - 1))"
    section_exprs = aliased_exprs(
        section=f"explode(sequence(greatest(place - {reach}, 0) div {size}, {last_use_sql} div {size}))"
    )
    indexed_df = lookup(numbered_df, conv_stats, "conv_id", null_safe=True).select(
        "*", *aliased_exprs(place="number - first")
    )
    replicated_df = indexed_df.select("*", *section_exprs)
    section_key = ["conv_id", "section"]

    def partition_by_section(rows: DataFrame) -> DataFrame:
        projected_df = rows.select(
            *section_key, "n_turns", "entry", "place", "role", "text", "tokens"
        )
        return projected_df.repartition(*section_key).sortWithinPartitions(
            *section_key, "place"
        )

    token_counts_df = partition_by_section(
        replicated_df.withColumns({"text": lit(""), "entry": lit(0)})
    )
    exits_df = map_rows(
        token_counts_df,
        _compute_exit_offsets,
        f"{SECTION_SCHEMA}, exits array<int>",
        budget=budget,
        size=size,
        reach=reach,
    )
    entries_df = map_rows(
        exits_df.repartition("conv_id").sortWithinPartitions(section_key),
        _resolve_entry_offsets,
        f"{SECTION_SCHEMA}, entry int",
    )
    sections_df = partition_by_section(
        lookup(replicated_df, materialize(entries_df), section_key, null_safe=True)
    )
    return map_rows(
        sections_df, _build_section_windows, WINDOW_SCHEMA, budget=budget, size=size
    )


def _compute_exit_offsets(
    rows: Iterable[tuple], budget: TokenBudget, size: int, reach: int
) -> Iterator[tuple]:
    for (conv_id, section, n_turns, _), conv_slice in _group_sections(rows, budget):
        first, exit_by_start = section * size, {}
        for start in reversed(range(first, min(first + size, n_turns))):
            end = conv_slice.span(start)[1].stop
            exit_by_start[start] = exit_by_start.get(end, end)
        yield conv_id, section, [
            exit_by_start[start] - first - size
            for start in range(first, min(first + reach, n_turns))
        ]


def _resolve_entry_offsets(rows: Iterable[tuple]) -> Iterator[tuple]:
    entry_offset = 0
    for conv_id, section, exit_offsets in rows:
        entry_offset = entry_offset if section else 0
        yield conv_id, section, entry_offset
        entry_offset = (
            exit_offsets[entry_offset] if entry_offset < len(exit_offsets) else 0
        )


def _build_section_windows(
    rows: Iterable[tuple], budget: TokenBudget, size: int
) -> Iterator[tuple]:
    for (conv_id, section, n_turns, entry_offset), conv_slice in _group_sections(
        rows, budget
    ):
        windows = conv_slice.windows(
            section * size + entry_offset, min((section + 1) * size, n_turns)
        )
        yield from ((conv_id, *window, n_turns) for window in windows)


def _group_sections(
    rows: Iterable[tuple], budget: TokenBudget
) -> Iterator[tuple[tuple, _ConversationSlice]]:
    for key, section_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
        yield key, _ConversationSlice(
            {row[-4]: _Turn(*row[-3:]) for row in section_rows}, budget
        )


def _turn_sort_keys() -> list[Column | str]:
    return ["conv_id", asc_nulls_last("turn"), "role", "text"]


class _ConversationSlice:
    """A contiguous range of a conversation's turns, plus its system turn if any, keyed by turn index."""

    def __init__(self, turns: dict[int, _Turn], budget: TokenBudget):
        self._turns, self._budget = turns, budget
        self._system = [0] if 0 in turns and turns[0].role == SYSTEM else []
        self._sums = list(
            accumulate((turn.tokens for turn in turns.values()), initial=0)
        )
        self._skipped = max(turns) + 1 - len(turns)

    def span(self, start: int) -> tuple[list[int], range]:
        """Return the context and new turn indices of the window at ``start``, by binary search over the prefix sums."""
        prefix_sums = self._sums
        offset = self._skipped
        budget = self._budget
        system_indices = self._system if start else []
        available_tokens = budget.tokens - sum(
            self._turns[index].tokens for index in system_indices
        )
        history_budget = min(
            budget.history_tokens, available_tokens - self._turns[start].tokens
        )
        earliest_start = (
            bisect_left(prefix_sums, prefix_sums[start - offset] - history_budget)
            + offset
        )
        history_start = min(
            max(earliest_start, start - budget.history_turns, len(system_indices)),
            start,
        )
        end = max(
            bisect_right(
                prefix_sums, prefix_sums[history_start - offset] + available_tokens
            )
            - 1
            + offset,
            start + 1,
        )
        return [*system_indices, *range(history_start, start)], range(start, end)

    def windows(self, start: int, stop: int) -> Iterator[tuple]:
        """Render the consecutive windows that begin at turn indices from ``start`` up to ``stop`` (exclusive)."""
        while start < stop:
            context_turns, new_turns = (
                [self._turns[index] for index in indices]
                for indices in self.span(start)
            )
            yield start, *_render_window(context_turns, new_turns, self._budget)
            start += len(new_turns)


def _render_window(
    context_turns: Sequence[_Turn], new_turns: Sequence[_Turn], budget: TokenBudget
) -> tuple:
    parts, loss_spans, length = [], [], 0
    for index, turn in enumerate([*context_turns, *new_turns]):
        text = escape(turn.text)
        parts.append(format_header(turn.role) + text + TURN_END)
        length += len(parts[-1])
        if turn.role == ASSISTANT and index >= len(context_turns):
            loss_spans.append(
                (length - len(TURN_END) - len(text), length - len(TURN_END))
            )
    n_tokens = sum(turn.tokens for turn in [*context_turns, *new_turns])
    return (
        "".join(parts),
        loss_spans,
        len(context_turns),
        len(new_turns),
        n_tokens,
        n_tokens > budget.tokens,
    )


def _audit_complete_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replace adjacent windows that cover a whole conversation with its audit row, and pass the rest through."""
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        for windows in chunk_by_weight(conv_rows, WINDOW_BATCH_SIZE):
            if sum(n_new_turns for *_, n_new_turns, _ in windows) == windows[0][-1]:
                yield conv_id, None, None, None, None, _digest(
                    conv_id, sorted(windows, key=itemgetter(1))
                )
            else:
                yield from ((*window[:-2], None) for window in windows)


def _audit_remaining_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, audit), windows in groupby(rows, itemgetter(0, -1)):
        yield tuple(audit.values()) if audit else _digest(conv_id, windows)


def _digest(conv_id: int | None, windows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, _, formatted, loss_spans, n_context_turns, *_ in windows:
        for role, text in parse_turns(formatted)[n_context_turns:]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for target in (
            unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        ):
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(formatted)
        n_windows = n_windows + 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
