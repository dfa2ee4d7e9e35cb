"""Regex-based PII detection: emails, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Callable, Iterator

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP suffixes are optional in the regex and enforced by the validator instead. A long
# run of letters or digits is then scanned once, rather than retried from each of its characters.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each pattern's valid, leftmost non-overlapping matches."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )
