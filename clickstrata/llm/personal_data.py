"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from clickstrata.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[+0-9][\x20().0-9+-]{6,}")
_NON_DIGITS = re.compile(r"[^0-9]+")


def _is_ip(match: str) -> bool:
    return all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255"
        for octet in re.split(r"(?:^|\.)0*", match)
    )


def _is_card(match: str) -> bool:
    number = _NON_DIGITS.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(number))
    )
    return 13 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", match)) <= 15


_NUMBERS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    ("card", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
)


def _emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @. Trying a local part at every position is quadratic in long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def find_personal_data(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then start offset.

    An IP address has four octets of at most 255, a card number has 13 to 19 digits that pass the Luhn check, and a
    phone number has a leading + and 9 to 15 digits. An invalid match is not searched for shorter matches.
    """
    spans = list(_emails(text))
    numeric_runs = [run.span() for run in _NUMERIC_RUN.finditer(text)]
    for kind, pattern, is_valid in _NUMBERS:
        matches = (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        )
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def entity_of(text: str, span: Span) -> str:
    """Return a span's normalized `kind:value` entity key: digits only for cards and phones, otherwise lowercase."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NON_DIGITS.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"
