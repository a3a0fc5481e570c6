"""Extract PII mentions from a single text: validated entities, candidate identifiers, and their context patterns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from string import ascii_letters, digits

BASE_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

EMAIL_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not change the matches; it avoids retrying at every position in a long run of digits.
IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Groups of letters and digits, such as a word, a username, or an account, passport or customer number.
TOKEN_PATTERN = re.compile(
    r"(?<!\w)[A-Za-z0-9]+(?:(?:[._/-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]+)*"
)
# Shorter numbers are more likely to be counts, prices or years.
MIN_NUMBER_DIGITS = 6
LETTER_PATTERN = re.compile("[A-Za-z]")
DIGIT_PATTERN = re.compile("[0-9]")
DIGIT_OR_AT_PATTERN = re.compile("[0-9@]")

SLOT_PLACEHOLDER = "<>"
CONTEXT_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
# Context window sizes, as (tokens before the mention, tokens after the mention).
CONTEXT_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


def mentions(
    text: str, min_number_digits: int = MIN_NUMBER_DIGITS
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for the base entities and the candidate identifiers that do not overlap them."""
    if not DIGIT_OR_AT_PATTERN.search(text):
        return []
    entities = list(find_base_entities(text))
    tokens = (token for token in TOKEN_PATTERN.finditer(text) if not token[0].isalpha())
    candidate_spans = (
        token.span() for token in tokens if _is_identifier(token[0], min_number_digits)
    )
    return entities + _exclude_entity_overlaps(entities, candidate_spans, len(text))


def find_plain_tokens(
    text: str, min_number_digits: int = MIN_NUMBER_DIGITS
) -> list[tuple[str, int, int]]:
    """Return spans for the words and short numbers that ``mentions`` skips. They count as identifiers only if seeded."""
    spans = (
        token.span()
        for token in TOKEN_PATTERN.finditer(text)
        if not _is_identifier(token[0], min_number_digits)
    )
    return _exclude_entity_overlaps(find_base_entities(text), spans, len(text))


def find_base_entities(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation, in linear time."""
    previous_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield "email", start, previous_end
    detectors = (
        ("ip", IP_ADDRESS_PATTERN, _is_ip_address),
        ("card", CARD_NUMBER_PATTERN, _is_card_number),
        ("phone", PHONE_NUMBER_PATTERN, _is_phone_number),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def tokenize_context(
    text: str, mention_spans: Sequence[tuple[str, int, int]]
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the lowercased word and punctuation tokens, with digits normalized to 0, and each mention's token range."""
    tokens, char_to_token = [], {0: 0}
    for start, end in pairwise(
        sorted(
            {
                0,
                len(text),
                *(boundary for _, *span in mention_spans for boundary in span),
            }
        )
    ):
        tokens += CONTEXT_TOKEN_PATTERN.findall(
            DIGIT_PATTERN.sub("0", text[start:end].lower())
        )
        char_to_token[end] = len(tokens)
    return tokens, [
        (char_to_token[start], char_to_token[end]) for _, start, end in mention_spans
    ]


def build_context_patterns(tokens: Sequence[str], start: int, end: int) -> list[str]:
    """Build the lexical patterns, such as ``reach me at <>``, around a token range from ``tokenize_context``."""
    shapes = (
        (left, right)
        for left, right in CONTEXT_SHAPES
        if left <= start and end + right <= len(tokens)
    )
    return [
        " ".join(
            [
                *tokens[start - left : start],
                SLOT_PLACEHOLDER,
                *tokens[end : end + right],
            ]
        )
        for left, right in shapes
    ]


def _exclude_entity_overlaps(
    entities: Iterable[tuple], spans: Iterable[tuple[int, int]], text_length: int
) -> list[tuple[str, int, int]]:
    entity_mask = bytearray(text_length)
    for _, start, end in entities:
        entity_mask[start:end] = b"\1" * (end - start)
    return [
        (DISCOVERED_KIND, start, end)
        for start, end in spans
        if 1 not in entity_mask[start:end]
    ]


def _is_identifier(token: str, min_number_digits: int) -> bool:
    return len(_extract_digits(token)) >= (
        1 if LETTER_PATTERN.search(token) else min_number_digits
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    card_digits = _extract_digits(text)
    luhn_sum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return 13 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
