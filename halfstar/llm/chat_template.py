"""Chat template formatting and parsing, with escaping that prevents content from injecting turn markers."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_MARKER_PREFIX_PATTERN = re.compile(r"<(\\*\|)")
_ESCAPED_MARKER_PREFIX_PATTERN = re.compile(r"<\\(\\*\|)")


def escape(text: str) -> str:
    r"""Reversibly escape special tokens by adding a backslash to every ``<|``, ``<\|`` and so on."""
    return _MARKER_PREFIX_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_MARKER_PREFIX_PATTERN.sub(r"<\1", text)


def format_header(role: str) -> str:
    """Return the header for a turn. The role is percent-encoded, so it cannot contain a marker or newline."""
    return f"{TURN_START}{quote(role)}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into its original ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unquote(role), unescape(text)) for role, _, text in turns]
