"""Weak labelers for candidate spans. Each votes 1 (PII), -1 (not PII) or 0 (abstain).

Labelers may be noisy: their accuracies are estimated from their agreement with each other.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Canonical formats and common false positives for each kind.
_CANONICAL_FORMATS = {
    "email": r"(?i)\W[a-z]{2,12}$",
    "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$",
    "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "phone": r"^[+(]|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}[0-9 ]+$",
    "national_id": r"^[0-8]",
    "secret": r"^(?:\p{XDigit}{32,}|(?=.*[a-z])(?=.*[A-Z])\p{Alnum}{24,})$",
}
_FALSE_POSITIVE_PATTERNS = {
    "ip": r"[0-9]{4}",
    "card": r"^97[89]|^([0-9])(?:[ -]?\1)++$|^(?:19|20)[0-9]{2}-[01][0-9]-",
    "phone": r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{2,3}([ .])[0-9]{3}\1[0-9]{3}$",
    "national_id": r"^(?:000|666|9)|-00-|0000$",
    "secret": r"(?:[-_][a-z]{2,}){2}",
}

# Gazetteers: email providers and top-level domains, card issuer prefixes, country calling codes,
# IBAN country codes, and well-known access key prefixes.
_MAIL_PROVIDERS = _any_of("gmail gmx hotmail icloud outlook proton yahoo")
_TOP_LEVEL_DOMAINS = _any_of("com de edu es fr gov net org uk")
_CALLING_CODES = _any_of(
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 90 91"
)
_KNOWN_VALUES = {
    "email": rf"(?i)\b{_MAIL_PROVIDERS}\b|\b{_TOP_LEVEL_DOMAINS}$",
    "card": "^" + _any_of("2[2-7] 3[4-7] 4 5[1-5] 6011 62 65"),
    "phone": rf"^\+{_CALLING_CODES}",
    "iban": "^" + _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"),
    "secret": "^" + _any_of("AIza AKIA gh[pos]_ glpat- [ps]k_live_ sk- xox[bp]-"),
}
# Non-identifying values: role mailboxes, loopback addresses, netmasks and toll-free numbers.
_PLACEHOLDERS = {
    "email": r"(?i)^" + _any_of("info no-?reply postmaster support webmaster") + r"\b",
    "ip": r"^" + _any_of("0 127 255") + r"\.",
    "phone": r"^(?:\+1 ?)?\(?8(?:00|66|77|88)\b",
    "secret": "(?i)" + _any_of("changeme example placeholder xxxx"),
}

# Common given names and surnames, and words that indicate an organisation, place or title.
_PERSON_NAMES = _any_of("""
    Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emma Fatima Francisco Hans James Jane Jean Jennifer John José Joseph Juan Julia Klaus
    Laura Linda Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika Patricia Paul
    Peter Pierre Richard Robert Sarah Sophie Susan Thomas Ursula Wei William Wolfgang
    Bernard Brown Davis Dubois Fernández Fischer García González Johnson Jones Kim López Martin
    Martínez Miller Müller Nguyen Rodríguez Schmidt Schneider Singh Smith Wang Weber Williams
    """)
_NON_PERSON_NAMES = _any_of("""
    Airport Avenue Bank Church City College Company County Foundation Hospital Hotel Inc Institute
    Island Lake License Ltd Museum Park Public River Road School Station States Street University
    """)

# Context keywords that indicate each kind of PII, and words that precede or follow non-PII values.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-?mail write",
    "ip": "address client host ip login",
    "card": "amex card carte karte mastercard paid tarjeta visa",
    "phone": "call fax mobile phone reach tel telefon teléfono téléphone",
    "iban": "account compte cuenta iban konto transfer",
    "national_id": "security ssn taxpayer",
    "secret": "(?:api_?)?key bearer passw(?:or)?d secret token",
    "name": "call contact dear dr frau herr madame monsieur mr mrs ms name patient señora?",
}
_NON_PII_WORDS_BEFORE = _any_of(
    "build checksum commit invoice isbn md5 order serial sha[0-9]* version"
)
_NON_PII_WORDS_AFTER = _any_of(
    "bytes copies dollars euros? items km people points units views"
)
_PII_WORDS_AFTER = (
    r"(?:cvv|exp(?:ires)?|ext|is (?:her|his|my)|lives|said|was born|wrote)"
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    conditions = (
        (span.kind == kind) & span[field].rlike(pattern)
        for kind, pattern in patterns.items()
    )
    return reduce(or_, conditions)


def form(span: Column) -> Column:
    return _vote(
        _matches(span, "value", _CANONICAL_FORMATS),
        _matches(span, "value", _FALSE_POSITIVE_PATTERNS),
    )


def checksum(span: Column) -> Column:
    return _vote(span.passes_check, ~span.passes_check)


def known_value(span: Column) -> Column:
    return _vote(
        _matches(span, "value", _KNOWN_VALUES), _matches(span, "value", _PLACEHOLDERS)
    )


def known_person(span: Column) -> Column:
    is_name = span.kind == "name"
    in_gazetteer = span.value.rlike(rf"(?U)\b{_PERSON_NAMES}\b")
    return _vote(is_name & in_gazetteer, is_name & ~in_gazetteer)


def known_thing(span: Column) -> Column:
    return _vote(
        F.lit(False), _matches(span, "value", {"name": rf"\b{_NON_PERSON_NAMES}\b"})
    )


def words_before(span: Column) -> Column:
    within_two_words = r"(?:\W++\w++)?\W*+$"
    patterns = {
        kind: rf"(?iU)\b{_any_of(words)}{within_two_words}"
        for kind, words in _CONTEXT_KEYWORDS.items()
    }
    has_non_pii_context = span.before.rlike(
        rf"(?iU)\b{_NON_PII_WORDS_BEFORE}{within_two_words}"
    )
    return _vote(_matches(span, "before", patterns), has_non_pii_context)


def words_after(span: Column) -> Column:
    pii_pattern, non_pii_pattern = (
        rf"(?iU)^\W*+{words}\b" for words in (_PII_WORDS_AFTER, _NON_PII_WORDS_AFTER)
    )
    return _vote(span.after.rlike(pii_pattern), span.after.rlike(non_pii_pattern))


def company(span: Column) -> Column:
    """Vote PII for non-name spans that co-occur with another base span.

    A text with confirmed PII tends to contain more personal numbers and addresses.
    """
    return _vote((span.other_base_spans > 0) & (span.kind != "name"), F.lit(False))


REGEX_LABELERS = (form, checksum)
GAZETTEER_LABELERS = (known_value, known_person, known_thing)
CONTEXT_LABELERS = (words_before, words_after, company)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def apply_labelers(span: Column) -> Column:
    return F.array(*(labeler(span) for labeler in LABELERS))
