"""Detect PII with a known format, and other candidate identifiers, in a single text.

Offsets are in code points, with exclusive ends. Every scan runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import regex

# PII kinds with a known format. Mentions that start at the same offset are listed in this order.
PII_KINDS = ("email", "ip", "card", "phone")
# The value assigned to a key, token or password.
SECRET = "secret"
SEED_KINDS = (*PII_KINDS, SECRET)
# An identifier with no known format, which can only be classified as PII from its contexts.
CANDIDATE = "candidate"
# A known false positive: it looks like an identifier but is not one.
HARMLESS = "harmless"

# A text that does not match this pattern has no mentions.
PREFILTER_PATTERN = r"[0-9@_=:]|[a-z][A-Z]|[\p{Ll},] \p{Lu}\p{Ll}"

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_AT_POSITION = re.compile(_EMAIL)
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = regex.compile(
    r"""(?i)(?:=|:(?= ?["']))(?<=(?:key|token|secret|password)["']? ?.) ?["']?\K[\w+/=-]{8,}"""
)

# Alphanumeric tokens, optionally with inner punctuation, that are not ordinary words: they contain
# a digit, an at sign, an underscore, or an uppercase letter after a lowercase one.
_IDENTIFIER_HINT = re.compile("[0-9@_]|[a-z][A-Z]")
_IDENTIFIER = re.compile(
    rf"(?<![\w@./-])(?=[\w./-]*?(?:{_IDENTIFIER_HINT.pattern}))[\w@./-]++"
)
# Alphabetic candidates, recognised by context: capitalised words in mid-sentence, and the word
# after a label such as `user:` or `login=`.
_NAME = regex.compile(r"\p{Lu}(?<=[\p{Ll},:] .)\p{Ll}++\b(?:[ '-]\p{Lu}\p{Ll}++\b)*+")
_HANDLE = regex.compile(r"[:=](?<=\w ?.) ?\K\p{L}++\b(?:[.-]\p{L}++\b)*+")
# Dates, decimal numbers and small integers.
_QUANTITY = re.compile(
    r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./](?:\d\d){1,2}|\d+\.\d+|\d{1,3}"
)

_NEXT_TOKEN = regex.compile(r"\w+|[^\w\s]")
_PREVIOUS_TOKEN = regex.compile(_NEXT_TOKEN.pattern, regex.REVERSE)


def find_mentions(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield `(kind, start, end)` for each known-format match, then for non-overlapping candidates.

    A match that fails validation is not reported as its kind and is not retried. A near miss, such
    as a card number with a wrong check digit, is reported as `HARMLESS`.
    """
    matched_mask = bytearray(len(text))
    for kind, match, is_valid in _match_known_formats(text):
        matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
        yield (kind if is_valid else HARMLESS, *match.span())
    for match in chain.from_iterable(
        pattern.finditer(text) for pattern in (_IDENTIFIER, _NAME, _HANDLE)
    ):
        value = match[0].strip("./-")
        start = match.start() + match[0].index(value)
        if value.strip("@_") and matched_mask.find(1, *match.span()) < 0:
            matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
            yield (
                HARMLESS if _QUANTITY.fullmatch(value) else CANDIDATE
            ), start, start + len(value)


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's lexical patterns: its neighbouring tokens around a `<>` placeholder.

    One context token cannot distinguish a name from an ordinary word, so alphabetic mentions
    require two.
    """
    min_tokens = 1 if _IDENTIFIER_HINT.search(text, start, end) else 2
    before = [
        token[0].lower()
        for token in islice(_PREVIOUS_TOKEN.finditer(text, 0, start), 2)
    ]
    after = [token[0].lower() for token in islice(_NEXT_TOKEN.finditer(text, end), 2)]
    return [
        " ".join([*reversed(before[:n_before]), "<>", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before)
        and n_after <= len(after)
        and n_before + n_after >= min_tokens
    ]


def get_identity_key(kind: str, value: str, patterns: list[str]) -> str:
    """Return the key that groups mentions of the same identifier.

    Known formats and code-like identifiers are keyed by value alone. An alphabetic candidate may be
    a name in one context and an ordinary word in another, so its key includes its context patterns.
    """
    return (
        value
        if kind != CANDIDATE or _IDENTIFIER_HINT.search(value)
        else "\n".join([value, *patterns])
    )


def _match_known_formats(text: str) -> Iterator[tuple[str, re.Match, bool]]:
    end = 0 if "@" in text else len(text)
    while match := _EMAIL_AT_POSITION.match(text, end) or _EMAIL_AT_BOUNDARY.search(
        text, end
    ):
        yield "email", match, True
        end = match.end()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield "ip", match, all((len(octet), octet) <= (3, "255") for octet in octets)
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19:
            yield "card", match, _passes_luhn(digits)
    for match in _PHONE.finditer(text):
        yield "phone", match, 9 <= len(_extract_digits(match[0])) <= 15
    for match in _SECRET.finditer(text):
        yield SECRET, match, True


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
