"""Rule-based detection of PII with a known format. All searches are linear in the text length."""

import re
import string
from collections.abc import Iterable, Iterator

from claimloom.llm.spans import Span, by_start

SEED_KINDS = ("email", "ip", "card", "phone")
ADJACENT_NUMBER_KIND = "number"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Match only at the start of a digit run: a match that fails there would also fail inside the run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
_NUMBER_BOUNDARY_PATTERN = re.compile(r" (?<=[0-9] )[0-9]")
_STANDALONE_CARD_PATTERN = re.compile(
    r"(?<![0-9.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9-])"
)


def find_seed_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    valid_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip_address),
            ("card", _CARD_PATTERN, _is_card_number),
            ("phone", _PHONE_PATTERN, _is_phone_number),
        )
        for match in pattern.finditer(text)
        if is_valid(match.group())
    )
    return by_start([*_find_email_spans(text), *valid_spans])


def find_rule_based_spans(text: str) -> list[Span]:
    """Return seed spans, plus card and phone numbers that merge with an adjacent number.

    The latter have kind `ADJACENT_NUMBER_KIND`. For example, a phone number, a space and an IP
    address match as one number that is too long to be a seed. To recover such numbers, mask the
    seeds, then mask cards in standard formats, and search the remaining text again.
    """
    seeds = find_seed_spans(text)
    if not _NUMBER_BOUNDARY_PATTERN.search(text):
        return seeds
    masked = _mask_spans(text, seeds)
    matches = _STANDALONE_CARD_PATTERN.finditer(masked)
    cards = [
        Span(ADJACENT_NUMBER_KIND, *match.span())
        for match in matches
        if _is_card_number(match.group())
    ]
    recovered = (
        span._replace(kind=ADJACENT_NUMBER_KIND)
        for span in find_seed_spans(_mask_spans(masked, cards))
    )
    return by_start([*seeds, *cards, *recovered])


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Overwrite each span with newlines. Spans must be sorted by start and may overlap."""
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += text[cursor:start], "\n" * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain and scan backwards for its local part, to avoid testing every word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
