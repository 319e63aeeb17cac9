"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Each kind has a pattern, a check of what the pattern found (the Luhn digit of a card, the
remainder by 97 of a bank account, the range of an address's parts) and a score to start from. A word near
the span that goes with the kind raises the score, a word that speaks against it lowers it, and spans
below a minimum are dropped. E-mail and IP addresses, cards and phone numbers with a country code
are told by their form; no word nearby takes them below the usual minimum. Phone numbers without a country code
look like any other number and need such a word.

Every pattern passes over a text in time proportional to its length, whatever the text holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from batchworks.llm.texts import Chunk, add_columns

MIN_SCORE = 0.5
NEAR_BEFORE, NEAR_AFTER = 48, 24
FOR, AGAINST = 0.3, -0.2

_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A pattern that begins with a single class is searched for much faster than one that begins with a
# look-behind, so what must not stand before a span is asked after its first character.
# The first two match every number, so that a long one is passed over once; group 1 tells the wanted ones.
_FOUR_PARTS = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_WITH_COUNTRY = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
)
_WITHOUT_COUNTRY = re.compile(r"[0-9](?<![0-9A-Za-z+.,-].)[0-9]{1,4}\)?(?:[ /.-]{1,2}[0-9]{2,8}){1,4}(?![0-9A-Za-z])")


class Span(NamedTuple):
    kind: str
    start: int  # code points from the text's start
    end: int  # the first code point after it
    score: float


def luhn(digits: str) -> bool:
    """Whether the last of the digits is the right check digit of a payment card."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number leaves the remainder 1, as all of them do."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # what comes before `free` belongs to an earlier address or sign
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in _FOUR_PARTS.finditer(text):
        if found[1]:
            parts = [part.lstrip("0") for part in found[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _DIGITS.finditer(text):
        if found.end() - found.start() >= 12:
            digits = _only_digits(found[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _WITH_COUNTRY.finditer(text):
        if 9 <= len(_only_digits(found[0])) <= 15:
            yield found.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for found in _ACCOUNT.finditer(text):
        groups = found[0].split(" ")
        while groups:  # a short word in capitals may follow the number
            number = "".join(groups)
            if len(number) >= 15 and mod_97(number):
                yield found.start(), found.start() + len(" ".join(groups))
                break
            groups.pop()


def _short_phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _WITHOUT_COUNTRY.finditer(text):
        if 7 <= len(_only_digits(found[0])) <= 12:
            yield found.span()


class Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words_for: frozenset[str]
    words_against: frozenset[str]


def _words(text: str) -> frozenset[str]:
    return frozenset(re.findall(r"\w+", text.lower()))


_PHONE_WORDS = _words("phone telephone tel call mobile cell fax telefon handy anrufen téléphone appelez teléfono móvil")
_NUMBER_WORDS = _words("order invoice version isbn issn serial part page bestellung rechnung facture pedido factura")

# Spans of the first four are told by their form alone.
KINDS = [
    Kind("email", _emails, 0.9, _words("mail email contact write kontakt courriel correo"), _words("noreply")),
    Kind("ip", _ip_addresses, 0.7, _words("ip address host server login adresse dirección"), _words("version release")),
    Kind("card", _cards, 0.7, _words("card credit visa mastercard payment karte kreditkarte carte tarjeta"), _NUMBER_WORDS),
    Kind("phone", _phones, 0.7, _PHONE_WORDS, _NUMBER_WORDS),
    Kind("iban", _accounts, 0.8, _words("iban account bank konto compte cuenta"), _NUMBER_WORDS),
    Kind("short_phone", _short_phones, 0.3, _PHONE_WORDS, _NUMBER_WORDS),
]
BY_FORM = [kind.name for kind in KINDS[:4]]


def personal_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """The personal data in a text, by start and then in the order of ``KINDS``.

    Spans of the kinds in ``BY_FORM`` may overlap each other; the others are left out where they would
    overlap one found before.
    """
    spans: list[Span] = []
    for kind in KINDS:
        taken = sorted((s.start, s.end) for s in spans) if kind.name not in BY_FORM else []
        passed = 0
        for start, end in kind.find(text):
            while passed < len(taken) and taken[passed][1] <= start:
                passed += 1
            if passed < len(taken) and taken[passed][0] < end:
                continue
            near = _words(f"{text[max(0, start - NEAR_BEFORE) : start]}\n{text[end : end + NEAR_AFTER]}")
            score = kind.score
            score += 0 if near.isdisjoint(kind.words_for) else FOR
            score += 0 if near.isdisjoint(kind.words_against) else AGAINST
            if round(score, 6) >= min_score:
                spans.append(Span(kind.name, start, end, min(round(score, 6), 1.0)))
    order = {kind.name: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s.start, order[s.kind]))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of spans that overlap, the first
    one names them all."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"<{span.kind.upper()}>"]
        end = max(end, span.end)
    return "".join(parts) + text[end:]


_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``personal`` to every row of ``docs``: an array of ``kind``, ``start``, ``end`` (in code points, the
    end exclusive) and ``score`` for the personal data in its ``text``.

    Null and empty texts have an empty array. A column of ``docs`` named ``personal`` is replaced; an
    empty table gives an empty result. Each row is judged for itself, so repeated rows are kept.
    """

    def found(chunk: Chunk) -> list[pa.Array]:
        texts = chunk.rows.column("text")
        return [pa.array([[s._asdict() for s in personal_spans(t.as_py() or "", min_score)] for t in texts], _SPAN_TYPE)]

    return add_columns(docs, f"personal {_SPANS}", found)


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Every row of ``docs`` with the personal data in ``text`` replaced by its kind; null texts stay null."""

    def cleaned(chunk: Chunk) -> list[pa.Array]:
        texts = chunk.rows.column("text").to_pylist()
        return [pa.array([t and masked(t, personal_spans(t, min_score)) for t in texts], pa.string())]

    return add_columns(docs, "_masked string", cleaned).withColumn("text", F.col("_masked")).drop("_masked")
