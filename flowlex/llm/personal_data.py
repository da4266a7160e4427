"""Personal data in text: regular expressions propose, checksums confirm, context adjusts.

Each kind has a pattern that proposes spans and a check that confirms them: digit
counts, part ranges, Luhn for cards, mod 97 for bank accounts (IBAN). What the check
leaves open is settled by words nearby, which raise a span's score. E-mail addresses,
IP addresses, card and phone numbers that pass their check are always reported; spans
of the other kinds only when their score reaches ``threshold``.

Spans are in code points, end exclusive, leftmost and non-overlapping per kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column

from flowlex.llm.texts import per_value

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

# Quantifiers are possessive, and a run of digits is entered only at its start, so
# that long runs cost no more than their length. Neither changes what matches.
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")

#: Words that make a span of the kind likelier when they stand nearby, by kind.
CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adresse", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|credit", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta|bank", re.I),
    "id_number": re.compile(r"ssn|social security|passport|\bid\b|ausweis|pasaporte", re.I),
}
KINDS = tuple(CONTEXT)
ALWAYS = KINDS[:4]


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``: all address characters before it, then a dotted domain."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _confirmed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans that pass their check, with the score that the check alone earns."""
    for span in _emails(text):
        yield "email", *span, 0.9
    if not DIGIT.search(text):
        return
    for found in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
            yield "ip", *found.span(), 0.7
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span(), 0.8
    for found in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(found[0])) <= 15:
            yield "phone", *found.span(), 0.7
    for found in IBAN.finditer(text):
        account = found[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod97(account):
            yield "iban", *found.span(), 0.9
    for found in ID_NUMBER.finditer(text):
        yield "id_number", *found.span(), 0.3


def find_spans(text: str | None, threshold: float = THRESHOLD) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by start, then kind in the order of KINDS."""
    spans = []
    for kind, start, end, score in _confirmed(text or ""):
        around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, score + CONTEXT_BONUS * bool(CONTEXT[kind].search(around)))
        if kind in ALWAYS or score >= threshold:
            spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, threshold: float = THRESHOLD) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end, _ in find_spans(text, threshold):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return text if not parts else "".join([*parts, text[done:]])


def personal_data(text: Column, threshold: float = THRESHOLD) -> Column:
    """All spans of each text; null and empty texts have none."""
    return per_value(lambda: lambda value: find_spans(value, threshold), SPANS)(text)


def redacted(text: Column, threshold: float = THRESHOLD) -> Column:
    """Each text without its personal data; null stays null."""
    return per_value(lambda: lambda value: redact(value, threshold), "string")(text)
