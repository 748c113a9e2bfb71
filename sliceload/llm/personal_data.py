"""Detect PII and secrets by expanding spans around anchor matches.

A single Aho-Corasick pass over a text finds every at-sign, URL scheme, keyword and number prefix.
Each anchor is dispatched to the parser for its PII type. A parser only inspects the surrounding
text and never rescans before the end of its previous span, so runtime is linear in text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import suppress

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from sliceload.llm.batches import select_id_and_text, map_rows, iter_rows

# A parser takes the text, the anchor offset and the end offset of its previous span. It returns
# (start, end, is_valid) for the span it consumed, or None if nothing matched.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int], ParseResult]

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_ALPHANUMERIC_OR_COLON = frozenset(string.ascii_letters + string.digits + ":")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_CANDIDATE = re.compile(r"[A-Za-z0-9:]++(?:\.[0-9]++)*+")
_URL_CREDENTIALS = re.compile(r"://([^\s/:@]++:[^\s/@]++)@")
_IBAN = re.compile(r"(?i:iban)\W{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(
    r"(?ai)[a-z]{3,8}\.?(?: (?:number|no\.?))?[ :#=]{1,4}([a-z]{0,2}\d[\d-]*)"
)
_SECRET_ASSIGNMENT = re.compile(r"""[\w-]{1,40}+["']? ?[=:] ?["']?([^\s"',;]++)""")
_ACCESS_KEY = re.compile(r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})(?![A-Za-z0-9])")

# Email addresses obfuscated against scrapers, with "at" or "dot" spelled out in brackets.
_OBFUSCATED_AT = ("[at]", "(at)", "{at}")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai).at. ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)

# Street addresses (street name and house number) in English, French, Spanish and German formats.
_ENGLISH_STREETS = (
    "Avenue",
    "Boulevard",
    "Drive",
    "Lane",
    "Road",
    "Street",
    "Ave",
    "Blvd",
    "Rd",
)
_FRENCH_STREETS = ("avenue", "boulevard", "rue")
_SPANISH_STREETS = ("Avenida", "Calle")
_GERMAN_STREETS = ("strasse", "straße", " Strasse", " Straße")
_NAME = r"[A-ZÀ-ÖØ-Þ][\w'-]{1,24}"
_HOUSE = r"[0-9]{1,5}[A-Za-z]?"
_STREET_PATTERNS = (
    rf"{_HOUSE}(?: {_NAME}| [0-9]{{1,3}}(?:st|nd|rd|th)){{1,3}} (?:{'|'.join(_ENGLISH_STREETS)})",
    rf"{_HOUSE},? (?:{'|'.join(_FRENCH_STREETS)}) (?:de l'|de la |des? |du )?{_NAME}(?: {_NAME})?",
    rf"(?:{'|'.join(_SPANISH_STREETS)}) (?:de la |del? )?{_NAME}(?: {_NAME})?,? {_HOUSE}",
    rf"{_NAME}(?:{'|'.join(_GERMAN_STREETS)}) {_HOUSE}",
)
_STREET_ADDRESS = re.compile(rf"(?<![\w.-])(?:{'|'.join(_STREET_PATTERNS)})(?!\w)")
_MAX_STREET_ADDRESS_LENGTH = 100

_ACCOUNT_KEYWORDS = ("account", "acct", "passport", "ssn")
_SECRET_KEYWORDS = (
    "api-key",
    "api_key",
    "apikey",
    "passwd",
    "password",
    "secret",
    "token",
)


def _find_run_start(
    text: str, end: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while end > min_start and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, at: int, min_start: int) -> ParseResult:
    start = _find_run_start(text, at, min_start, _EMAIL_LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, at) if start < at else None
    return domain and (start, domain.end(), True)


def _parse_ipv4(text: str, at: int, min_start: int) -> ParseResult:
    start = _find_run_start(text, at, min_start, frozenset(string.digits))
    if not (match := _DOTTED_QUAD.match(text, start)):
        return None
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)


def _parse_card(text: str, at: int, min_start: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, at)
    digits = _extract_digits(match[0])
    return *match.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)


def _parse_phone(text: str, at: int, min_start: int) -> ParseResult:
    match = _PHONE_NUMBER.match(text, at)
    return match and (*match.span(), 8 <= len(_extract_digits(match[0])) <= 15)


def _parse_ipv6(text: str, at: int, min_start: int) -> ParseResult:
    start = _find_run_start(text, at, min_start, _ALPHANUMERIC_OR_COLON)
    match = _IPV6_CANDIDATE.match(text, start)
    with suppress(ValueError):
        ipaddress.IPv6Address(match[0])
        return *match.span(), len(_extract_digits(match[0])) >= 3
    return *match.span(), False


def _parse_url_credentials(text: str, at: int, min_start: int) -> ParseResult:
    match = _URL_CREDENTIALS.match(text, at)
    return match and (*match.span(1), True)


def _parse_iban(text: str, at: int, min_start: int) -> ParseResult:
    """Match the longest run of character groups after the keyword that passes the mod-97 check."""
    candidate = match[1] if (match := _IBAN.match(text, at)) else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return match.start(1), match.start(1) + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_account(text: str, at: int, min_start: int) -> ParseResult:
    match = None if text[at - 1 : at].isalpha() else _ACCOUNT.match(text, at)
    return match and (*match.span(1), 6 <= len(_extract_digits(match[1])) <= 20)


def _parse_secret(text: str, at: int, min_start: int) -> ParseResult:
    if access_key := _ACCESS_KEY.match(text, at):
        return *access_key.span(), True
    match = _SECRET_ASSIGNMENT.match(text, at)
    return match and (
        *match.span(1),
        len(match[1]) >= 8 and not match[1].rstrip(".").isalpha(),
    )


def _parse_obfuscated_email(text: str, at: int, min_start: int) -> ParseResult:
    end = at - (text[at - 1 : at] == " ")
    start = _find_run_start(text, end, min_start, _EMAIL_LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, at) if start < end else None
    return domain and (start, domain.end(), domain[0][-2:].isalpha())


def _parse_street_address(text: str, at: int, min_start: int) -> ParseResult:
    bounds = (
        max(at - _MAX_STREET_ADDRESS_LENGTH, min_start),
        at + _MAX_STREET_ADDRESS_LENGTH,
    )
    spans = (address.span() for address in _STREET_ADDRESS.finditer(text, *bounds))
    return next(((start, end, True) for start, end in spans if start <= at < end), None)


_PARSERS: dict[str, Parser] = {
    "email": _parse_email,
    "ip": _parse_ipv4,
    "card": _parse_card,
    "phone": _parse_phone,
    "ipv6": _parse_ipv6,
    "login": _parse_url_credentials,
    "iban": _parse_iban,
    "account": _parse_account,
    "secret": _parse_secret,
    "spelled_email": _parse_obfuscated_email,
    "street": _parse_street_address,
}
PII_TYPES = tuple(_PARSERS)


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and PII type."""

    def case_variants(*keywords: str) -> list[str]:
        return [
            variant
            for word in keywords
            for variant in (word, word.title(), word.upper())
        ]

    digits = string.digits
    anchors_by_type = {
        "email": ["@"],
        "ip": [f"{a}.{b}" for a in digits for b in digits],
        "card": [a + sep + b for a in digits for sep in ("", " ", "-") for b in digits],
        "phone": [f"+{digit}" for digit in digits],
        "ipv6": [f":{char}" for char in string.hexdigits + ":"],
        "login": ["://"],
        "iban": case_variants("iban"),
        "account": case_variants(*_ACCOUNT_KEYWORDS),
        "secret": ["AKIA", "ghp_", "apiKey", *case_variants(*_SECRET_KEYWORDS)],
        "spelled_email": case_variants(*_OBFUSCATED_AT),
        "street": [
            *(f" {word}" for word in _ENGLISH_STREETS + _FRENCH_STREETS),
            *_SPANISH_STREETS,
            *_GERMAN_STREETS,
        ],
    }
    automaton = ahocorasick.Automaton()
    for pii_type, anchors in anchors_by_type.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), pii_type))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return ``(pii_type, start, end)`` spans, sorted by ``PII_TYPES`` order and then position.

    Offsets are in code points. Spans of the same type are leftmost, non-overlapping matches. A
    span that fails validation is dropped, and no part of it is retried.
    """
    prev_ends, spans = defaultdict(int), []
    for last_index, (length, pii_type) in automaton.iter(text):
        at = last_index - length + 1
        if at >= prev_ends[pii_type] and (
            parsed := _PARSERS[pii_type](text, at, prev_ends[pii_type])
        ):
            start, prev_ends[pii_type], is_valid = parsed
            if is_valid:
                spans.append((pii_type, start, prev_ends[pii_type]))
    return sorted(spans, key=lambda span: PII_TYPES.index(span[0]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share the first tag."""
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    redacted: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and, optionally, the ``redacted`` text for each input row.

    Detects email addresses (including those obfuscated with ``[at]``), IPv4 and IPv6 addresses,
    card numbers of 16 to 19 digits that pass the Luhn check, international phone numbers of 8 to
    15 digits, URL credentials, IBANs, account numbers and secrets that follow a keyword, and
    street addresses with a house number in English, French, Spanish or German format.

    Null texts are treated as empty and have no spans; long texts are not truncated. Null IDs and
    duplicate rows pass through, other columns are ignored, and empty input gives an empty result.
    No shuffle is required.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automaton = build_anchor_automaton()
        for doc_id, text in iter_rows(batches):
            spans = find_spans(text, automaton)
            yield doc_id, spans, redact(text, spans) if redacted else None

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>, redacted string"
    pii_df = map_rows(
        select_id_and_text(docs, id_col, text_col), scan_partition, schema
    )
    return pii_df if redacted else pii_df.drop("redacted")
