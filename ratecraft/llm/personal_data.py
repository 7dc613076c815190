"""Personal data in whole texts: patterns propose spans, checks confirm them, context adjusts the score.

Kinds, in the order used for spans that start together:

* ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits, Luhn checksum) and ``phone``
  (with a leading plus, 9 to 15 digits) are always reported.
* ``iban`` has the length that its country prescribes and a valid mod-97 checksum. Countries that
  prescribe none may have 15 to 34 characters.
* ``local_phone`` is a number without a country prefix. Digits alone prove little, so it is
  reported only if a word nearby speaks of telephones.

Spans of one kind don't overlap; the leftmost candidate wins, and one that fails its check is
skipped as a whole, except that an IBAN may start within a failed one. Places count characters, the end is exclusive. A null or empty text has no
spans. Every input row gives one output row, repeated rows too.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ratecraft.session import map_arrow

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
CONTEXT_SCORE, LEAST_SCORE, CONTEXT_CHARS = 0.3, 0.5, 40

# Words that announce each kind, in English, French, German and Spanish.
CONTEXT = {
    "email": "mail email contact courriel correo kontakt",
    "ip": "ip address host server adresse serveur servidor",
    "card": "card visa mastercard credit carte karte tarjeta",
    "phone": "phone tel telephone call mobile fax telefon telefono téléphone teléfono",
    "iban": "iban account bank compte konto cuenta",
    "local_phone": "phone tel telephone call mobile fax telefon telefono téléphone teléfono",
}
_CONTEXT = {kind: frozenset(words.split()) for kind, words in CONTEXT.items()}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9](?:[ ()/-]{0,2}[0-9]){6,14}(?![0-9])")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\w+")

# Characters of an IBAN without blanks, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_ACCOUNT = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in set(IBAN_LENGTHS.values())}
_ANY_ACCOUNT = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs. The country sets the length, so capitals and numbers that follow are not taken for a part."""
    floor = 0
    for m in _IBAN_START.finditer(text):
        account = _ACCOUNT.get(IBAN_LENGTHS.get(m[0][:2]), _ANY_ACCOUNT).match(text, m.end())
        if m.start() >= floor and account and mod_97(m[0] + account[0]):
            floor = account.end()
            yield m.start(), floor


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ signs, so that long runs of letters cost nothing."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def _near(text: str, start: int, kind: str) -> bool:
    words = _WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())
    return not _CONTEXT[kind].isdisjoint(words)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in a text, by start and kind."""
    found = [("email", *span) for span in emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                found.append(("phone", *m.span()))
        found += [("iban", *span) for span in ibans(text)]
        # A match is free if all spans that start before its end have ended by its start.
        taken = sorted(span[1:] for span in found)
        starts, ends = [a for a, _ in taken], list(itertools.accumulate((b for _, b in taken), max))
        for m in _LOCAL_PHONE.finditer(text):
            before = bisect_left(starts, m.end())
            if (not before or ends[before - 1] <= m.start()) and _near(text, m.start(), "local_phone"):
                found.append(("local_phone", *m.span()))
    scored = [(kind, a, b, min(1.0, BASE_SCORE[kind] + CONTEXT_SCORE * _near(text, a, kind))) for kind, a, b in found]
    return sorted((x for x in scored if x[3] >= LEAST_SCORE), key=lambda x: (x[1], KINDS.index(x[0])))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id and ``found``, its spans with ``kind``, ``start``, ``end`` and ``score``."""
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType()), StructField("score", DoubleType())])
    arrow_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(x.as_py() or "") for x in batch.column(1)]
            rows = [[dict(zip(("kind", "start", "end", "score"), x)) for x in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(arrow_span))], [doc_id, "found"])

    return map_arrow(docs.select(doc_id, text), search,
                     StructType([docs.schema[doc_id], StructField("found", ArrayType(span))]))
