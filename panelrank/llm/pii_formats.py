"""Format-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind uses leftmost, non-overlapping regex matches. A match that fails validation is dropped
without retrying a shorter one. All scans run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every IP, card or phone match lies within such a run. The shortest, an IP address, has 7 characters.
_NUMERIC_RUN_RE = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_spans_by_format(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans sorted by start, then in ``PII_KINDS`` order.

    Offsets are in code points and end-exclusive.
    """
    spans = [("email", start, end) for start, end in _find_email_spans(text)]
    for run in _NUMERIC_RUN_RE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part; a forward search would retry at every character."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
