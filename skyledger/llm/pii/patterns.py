"""Regex-based detection of PII with a recognizable format. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")

_REVERSED_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span covering code points ``start`` to ``end`` (exclusive). ``kind`` is one of :data:`KINDS`."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in :data:`KINDS` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(
        (len(octet := padded.lstrip("0")), octet) <= (3, "255")
        for padded in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 12 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, searching backwards from each domain to avoid trying every start in a long run of letters."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _REVERSED_LOCAL_PART.match(
            text[search_start : domain.start()][::-1]
        ):
            yield Span("email", domain.start() - local_part.end(), domain.end(), True)
        search_start = domain.end() if local_part else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span(), True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)
