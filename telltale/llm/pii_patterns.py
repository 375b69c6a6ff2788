"""Patterns for fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails validation is
discarded, and no part of it is rescanned. All searches run in linear time, even on adversarial input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, ordered by kind and then by start offset."""
    spans = list(_find_emails(text))
    if DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans.extend(
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    # Matching the local part first would rescan every long word, so match the domain and scan backwards.
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in DIGIT_PATTERN.findall(match)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(DIGIT_PATTERN.findall(match)) <= 15
