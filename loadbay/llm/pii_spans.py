"""Find definite (base) and candidate PII spans in text.

All patterns run in linear time, even on long runs of digits or letters.
Offsets are in code points, and end offsets are exclusive.
"""

import bisect
import itertools
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_RE = re.compile("[0-9]")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALISED_PATTERN = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++"
_WORD_START_PATTERN = r"(?<![\w.+-])"
_SPELLED_AT = r" ?[\[({]at[\])}] ?"
_SPELLED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _CandidateMatcher(NamedTuple):
    """A pattern whose matches yield candidate spans, from the start of group `value` to the end of the last group.

    For speed, it runs only on texts that contain one of its `clues` (case-insensitive), and a digit if `needs_digit`.
    """

    kind: str
    pattern: str
    clues: Sequence[str] = ("",)
    needs_digit: bool = False


_CANDIDATE_MATCHERS = (
    _CandidateMatcher(
        "mailbox",
        rf"(?i){_WORD_START_PATTERN}(?P<value>[\w.+-]++(?:{_SPELLED_AT}[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++"
        rf"| at [\w.-]++(?:{_SPELLED_DOT}[\w-]++)++))",
        clues=("]", ")", "}", " dot "),
    ),
    _CandidateMatcher(
        "number",
        rf"{_WORD_START_PATTERN}(?P<value>\(?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,}}+)",
        needs_digit=True,
    ),
    _CandidateMatcher(
        "iban",
        r"(?P<value>[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30})\b",
        needs_digit=True,
    ),
    _CandidateMatcher(
        "device",
        r"(?i)(?<![\w:-])(?P<value>[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}|[0-9a-f]{2}(?:-[0-9a-f]{2}){5})\b",
        clues=(":", "-"),
        needs_digit=True,
    ),
    _CandidateMatcher(
        "secret",
        r"""(?i)(?:password|passwd|passphrase|pwd|secret|token|key)["']? {0,2}[:=] {0,2}["']?"""
        r"""(?P<value>[^\s"',;]{6,}+)""",
        clues=(":", "="),
    ),
    _CandidateMatcher(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?P<value>[A-Za-z0-9_-]{20,}+)",
        needs_digit=True,
    ),
    _CandidateMatcher("secret", r"(?P<value>AKIA[A-Z0-9]{16})\b"),
    _CandidateMatcher(
        "name",
        rf"(?P<value>{_CAPITALISED_PATTERN})(?= (?!(?P=value)\b)({_CAPITALISED_PATTERN}))",
    ),
    _CandidateMatcher(
        "address",
        r"(?P<value>[0-9](?<![\w.].)[0-9]{0,4}(?:,? (?:rue|avenue|calle)(?: de| la| du){0,2})?"
        rf"(?: {_CAPITALISED_PATTERN}){{1,4}})",
        needs_digit=True,
    ),
)
KINDS = (*BASE_KINDS, *dict.fromkeys(matcher.kind for matcher in _CANDIDATE_MATCHERS))


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def extract_digits(value: str) -> str:
    return "".join(_DIGIT_RE.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match each ``@domain``, then extend left over the local part. Matching the local part first would be quadratic."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def sort_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by start, then by kind in `KINDS` order, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_base_spans(text: str) -> list[Span]:
    """Find e-mail and IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    """
    spans = list(_find_emails(text))
    if _has_digit(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def find_candidate_spans(text: str, base_spans: Sequence[Span]) -> list[Span]:
    """Find possible PII spans that do not overlap `base_spans`. Most are false positives for the labelers to reject."""
    has_digit = _has_digit(text)
    lower_text = text.lower()
    candidates = {
        Span(kind, match.start("value"), match.end(match.lastindex))
        for kind, pattern, clues, needs_digit in _CANDIDATE_MATCHERS
        if (has_digit or not needs_digit) and any(clue in lower_text for clue in clues)
        for match in re.finditer(pattern, text)
    }
    starts = [span.start for span in base_spans]
    max_ends = [0, *itertools.accumulate((span.end for span in base_spans), max)]
    return sort_spans(
        [
            span
            for span in candidates
            if max_ends[bisect.bisect_left(starts, span.end)] <= span.start
        ]
    )
