"""Regex-based detection of PII in standard formats, which needs no model."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
MAX_CARD_DIGITS = 19


class Span(NamedTuple):
    """A PII span from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# The optional domain and the look-behind make a long run of letters or digits fail once, not at each position.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\d+")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    Substrings of an invalid match are not retried.
    """
    rules = []
    if "@" in text:
        rules.append(("email", _EMAIL, _has_domain))
    if any(digit in text for digit in "0123456789"):
        rules += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def validate_span(text: str, span: Span) -> list[Span]:
    """Validate the digits of a span detected by format alone, and return its valid sub-spans.

    This filters out false positives, such as order numbers tagged as cards and versions tagged as IP addresses.
    """
    value = text[span.start : span.end]
    if span.kind == "card":
        return _find_card_spans(
            text,
            [match.span() for match in _NUMBER.finditer(text, span.start, span.end)],
        )
    return (
        [] if span.kind == "ip" and ":" not in value and not _is_ip(value) else [span]
    )


def _find_card_spans(text: str, digit_groups: list[tuple[int, int]]) -> list[Span]:
    """Return the leftmost-longest runs of digit groups that form valid card numbers."""
    card_spans, last_end = [], 0
    for i, (start, _) in enumerate(digit_groups):
        valid_ends = (
            end
            for _, end in reversed(digit_groups[i : i + MAX_CARD_DIGITS])
            if _is_card(text[start:end])
        )
        if start >= last_end and (end := next(valid_ends, None)):
            card_spans.append(Span("card", start, end))
            last_end = end
    return card_spans


def _has_domain(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in _NUMBER.findall(match)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether ``match`` has 13 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdecimal()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (
        13 <= len(digits) <= MAX_CARD_DIGITS
        and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
