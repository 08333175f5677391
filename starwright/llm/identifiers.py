"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is discarded without trying shorter or later matches inside it.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only the first digit of a run can start a leftmost match; trying the others would be quadratic.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)

_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers, sorted by start then `IDENTIFIER_KINDS` order. Kinds may overlap."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in digits):
        detectors = (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
    return sorted(spans, key=lambda span: span.start)


def canonicalize_identifier(text: str, span: Span) -> str:
    """Return the canonical form: digits only for card and phone numbers, otherwise lowercase."""
    value = text[span.start : span.end]
    return _extract_digits(value) if span.kind in ("card", "phone") else value.lower()


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, to avoid rescanning long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    card_number = _extract_digits(value)
    if len(card_number) not in CARD_DIGITS:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in card_number[-2::-2])
    return (sum(map(int, card_number[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return len(_extract_digits(value)) in PHONE_DIGITS
