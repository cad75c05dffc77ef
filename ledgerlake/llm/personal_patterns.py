"""Pattern-based detection of personal data, in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name")
SPAN_TYPE = "struct<kind: string, start: long, end: long>"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")


class Span(NamedTuple):
    """A half-open range of code points labelled with one of `KINDS`."""

    kind: str
    start: int
    end: int


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind and start.

    An IP address needs four octets up to 255, a card number 13 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 9 to 15 digits. Substrings of a match that fails
    validation are not retried.
    """
    spans = [Span("email", *offsets) for offsets in _find_emails(text)]
    rules = ("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, scanning back from each domain to avoid quadratic time on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = match.translate(_STRIP_SEPARATORS)
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(match.translate(_STRIP_SEPARATORS)) <= 15
