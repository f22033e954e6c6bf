"""Regex, gazetteer and context labelers. Each labels a span as PII (1) or not PII (-1), or abstains (0).

Individual labelers may be noisy: their reliabilities are estimated from the corpus.
"""

import re
import zlib
from typing import NamedTuple

from loadbay.llm.pii_spans import BASE_KINDS, Span, extract_digits, passes_luhn
from loadbay.llm.weak_labels import N_HASH_BUCKETS

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard formats for each kind.
CANONICAL_FORMS = {
    "email": r".+\.[A-Za-z]{2,}",
    "ip": r"[1-9]\d{0,2}(\.(0|[1-9]\d{0,2})){3}",
    "card": r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"\+\d{1,3}[ .-]?(\(\d{1,4}\))?([ .-]?\d){6,12}",
    "mailbox": r"(?i).+(\W|\bdot\W+)(com|org|net|edu|gov|de|fr|es|uk)",
    "number": r"\d{3}-\d{2}-\d{4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d([ .]\d\d){4}",
    "iban": r"[A-Z]{2}\d\d( ?[A-Z0-9]{4}){3,7}( ?[A-Z0-9]{1,3})?",
    "device": r"\w\w([:-])\w\w(\1\w\w){4}|\w{1,4}(:\w{1,4}){7}|[23f]\w{3}(:\w{1,4})*::[\w:]+",
    "secret": r"AKIA[A-Z0-9]{16}|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|sk[-_][\w-]{20,}|AIza[\w-]{35}",
    "address": r"\d{1,5},? ((rue|avenue|calle) .+|.+ (Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard))",
}
# Common false positives by kind: amounts, years, times, template variables, paths.
LOOKALIKE_FORMS = {
    "number": r"\d+\.\d+|\d{1,3}([ .]\d{3})+|((1[5-9]|20)\d\d[ /-]*)+|(\d{1,2} )+\d{1,2}",
    "device": r"\d\d?(:\d\d){3}",
    "secret": r"[$%<{\[(/].*|.*[({]|[A-Za-z_.]+\(.*|(.)\1+|[a-z]+(-[a-z0-9]+){3,}",
    "address": r"(1[5-9]|20)\d\d .*",
}

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _words("""
    alejandro alice andreas andrew anna anthony antonio barbara camille carlos carmen catherine charles christopher
    daniel david elizabeth emily emma francisco françois hans isabel isabelle james jane javier jean jennifer
    jessica john josé joseph juan julia jürgen karen klaus laura linda lucía manuel maria marie mary maría matthew
    michael michel monika nathalie nicolas olivia patricia paul peter petra philippe pierre richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang
""")
SURNAMES = _words("""
    anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzalez gonzález
    hernandez hoffmann jackson johnson jones lee leroy lopez lópez martin martinez martínez meyer miller moore
    moreau müller petit pérez rodriguez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner
    weber white williams wilson
""")
# Words that commonly appear in real values, by kind.
KNOWN_WORDS = {
    "email": _words(
        "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
    ),
    "mailbox": _words(
        "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo com org net edu"
    ),
    "address": _words(
        "ave avenue boulevard calle court drive lane place rd road rue square st street way"
    ),
}
# Prefixes of real values: card issuers, calling codes, IBAN country codes and API key vendors.
KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("+1", "+33", "+34", "+44", "+49", "+52", "+56"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL", "PT"),
    "secret": ("AIza", "AKIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-"),
}
# Words that indicate a placeholder, a shared address, an organisation or a place.
NON_PII_WORDS = _words("""
    admin association bank changeme city college company corporation county dummy false foundation general inc info
    institute lake license ltd museum none noreply null password placeholder public redacted river sample school
    support true undefined university version your
""")
# Preceding context words that indicate a value's kind.
CONTEXT_CUES = {
    "email": _words("contact correo courriel email mail write"),
    "mailbox": _words("contact correo courriel email mail reach write"),
    "ip": _words("address client host ip login"),
    "card": _words("card carte credit kreditkarte mastercard tarjeta visa"),
    "phone": _words("call fax mobile phone tel telefon teléfono téléphone"),
    "number": _words("""
        account birth birthday born call dob fax geboren mobile passport phone security ssn tel telefon teléfono
        téléphone
    """),
    "iban": _words("account compte cuenta iban konto transfer"),
    "device": _words("address device ip ipv mac"),
    "secret": _words("apikey bearer key passphrase passwd password pwd secret token"),
    "name": _words(
        "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora signed sincerely"
    ),
    "address": _words("address adresse deliver dirección live lives resides ship"),
}
# Preceding context words that indicate a value is not PII.
NON_PII_CUES = _words("""
    build checksum commit digest doi hash invoice isbn issn md order page release revision sha sku ticket total version
""")

_WORD_RE = re.compile(r"[^\W\d_]+")
_CANONICAL_REGEXES = {
    kind: re.compile(pattern) for kind, pattern in CANONICAL_FORMS.items()
}
_LOOKALIKE_REGEXES = {
    kind: re.compile(pattern) for kind, pattern in LOOKALIKE_FORMS.items()
}
_SHAPE_PARTS_RE = re.compile(r"(?P<d>\d+)|(?P<A>[A-Z]+)|(?P<a>[^\W\dA-Z]+)")


class Candidate(NamedTuple):
    """A span and its context, as input to labelers. `words`, `before` and `after` are lower-case words in and around it."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        value = text[span.start : span.end]
        before = _WORD_RE.findall(
            text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
        )
        after = _WORD_RE.findall(text[span.end : span.end + CONTEXT_CHARACTERS].lower())
        return cls(
            span.kind,
            value,
            _WORD_RE.findall(value.lower()),
            before[-CONTEXT_WORDS:],
            after[:CONTEXT_WORDS],
        )


def canonical_form(span: Candidate) -> int:
    return int(
        span.kind in _CANONICAL_REGEXES
        and _CANONICAL_REGEXES[span.kind].fullmatch(span.value) is not None
    )


def lookalike_form(span: Candidate) -> int:
    is_lookalike = (
        span.kind in _LOOKALIKE_REGEXES
        and _LOOKALIKE_REGEXES[span.kind].fullmatch(span.value) is not None
    )
    return -int(is_lookalike and not canonical_form(span))


def check_digits(span: Candidate) -> int:
    """Accept base spans (already validated), check IBANs by mod 97, and reject numbers over 12 digits that fail Luhn."""
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    if span.kind == "number":
        return -int(
            len(digits := extract_digits(span.value)) > 12 and not passes_luhn(digits)
        )
    return int(span.kind in BASE_KINDS)


def mixed_characters(span: Candidate) -> int:
    """Vote on whether a candidate secret mixes letters and digits, which ordinary words and numbers do not."""
    if span.kind != "secret":
        return 0
    return 1 if span.words and extract_digits(span.value) else -1


def known_part(span: Candidate) -> int:
    has_known_word = not KNOWN_WORDS.get(span.kind, frozenset()).isdisjoint(span.words)
    if has_known_word or span.value.startswith(KNOWN_PREFIXES.get(span.kind, ())):
        return 1
    return -int(span.kind == "address")


def given_name(span: Candidate) -> int:
    if span.kind != "name":
        return 0
    return 1 if span.words[0] in GIVEN_NAMES else -int(not personal_cue(span))


def surname(span: Candidate) -> int:
    return int(span.kind == "name" and span.words[-1] in SURNAMES)


def impersonal_word(span: Candidate) -> int:
    return -int(not NON_PII_WORDS.isdisjoint(span.words))


def personal_cue(span: Candidate) -> int:
    """Vote PII if a context cue precedes the span. For a name, check only its first word and the two before it."""
    context_words = (
        span.before[-2:] + span.words[:1] if span.kind == "name" else span.before
    )
    return int(not CONTEXT_CUES[span.kind].isdisjoint(context_words))


def impersonal_cue(span: Candidate) -> int:
    return -int(not NON_PII_CUES.isdisjoint(span.before[-2:]))


def unannounced(span: Candidate) -> int:
    """Vote against numbers and codes with no context cue or canonical format, as they are common and rarely PII."""
    return -int(
        span.kind in ("number", "secret", "device")
        and not personal_cue(span)
        and not canonical_form(span)
    )


REGEX_LABELERS = (canonical_form, lookalike_form, check_digits, mixed_characters)
GAZETTEER_LABELERS = (known_part, given_name, surname, impersonal_word)
CONTEXT_LABELERS = (personal_cue, impersonal_cue, unannounced)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
N_FEATURES = 7


def apply_labelers(span: Candidate) -> list[int]:
    """Return one vote per labeler, in `LABELERS` order."""
    return [labeler(span) for labeler in LABELERS]


def features(span: Candidate) -> list[int]:
    """Return hashed classifier features, each crossed with the kind: shape, length, span words and context words."""
    shape = _SHAPE_PARTS_RE.sub(lambda match: match.lastgroup, span.value)
    raw_features = (
        None,
        shape,
        len(span.value),
        span.words[:1],
        span.words[-1:],
        span.before[-1:],
        span.after[:1],
    )
    return [
        zlib.crc32(ascii((span.kind, *feature)).encode()) % N_HASH_BUCKETS
        for feature in enumerate(raw_features)
    ]
