r"""Parse Spark's glob syntax: ``*``, ``?``, ``[a-z]``, ``[^a]``, ``{a,b}``, and ``\`` to escape."""

import re
from typing import NamedTuple

_SPECIAL_CHARS = re.compile(r"[\\*?\[\]{}]")
_TOKEN = re.compile(
    r"\\(?P<escaped>.)|(?P<wildcard>[*?]|\[[^\]/]+\]|\{[^{}]*\})|(?P<plain>.)",
    re.DOTALL,
)


class ParsedPattern(NamedTuple):
    """A parsed glob: the literal prefix before its first wildcard, and a regular expression for the remainder."""

    fixed: str
    rest: str
    names_files: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return _SPECIAL_CHARS.sub(r"\\\g<0>", path)


def _token_to_regex(token: re.Match) -> str:
    wildcard = token["wildcard"]
    if wildcard is None:
        return re.escape(token[token.lastgroup])
    if wildcard.startswith("{"):
        return f"(?:{'|'.join(_TOKEN.sub(_token_to_regex, choice) for choice in wildcard[1:-1].split(','))})"
    if wildcard.startswith("["):
        return "(?!/)[" + re.sub("^!", "^", re.sub(r"[\[&]", r"\\\g<0>", wildcard[1:]))
    return "[^/]*" if wildcard == "*" else "[^/]"


def parse_pattern(pattern: str) -> ParsedPattern:
    """Parse a glob. `names_files` is set if its last segment has a wildcard; otherwise it may also match folders."""
    wildcards = [token for token in _TOKEN.finditer(pattern) if token["wildcard"]]
    prefix_end = wildcards[0].start() if wildcards else len(pattern)
    return ParsedPattern(
        fixed=_TOKEN.sub(lambda token: token[token.lastgroup], pattern[:prefix_end]),
        rest=_TOKEN.sub(_token_to_regex, pattern[prefix_end:]),
        names_files=bool(wildcards) and "/" not in pattern[wildcards[-1].end() :],
    )
