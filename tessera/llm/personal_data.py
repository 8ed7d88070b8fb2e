"""Find personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Kinds with a firm pattern (e-mail address, IP address, payment card, phone number) count wherever
their pattern and check hold. Others start from a low score and need words nearby that speak for
them: an IBAN passes its mod-97 check, and a number with separators becomes a phone number only
next to a word such as "tel" or "call". Every pattern is applied so that it reads a text once.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import add_columns

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
FIRM = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO EG GT HU LB PL SV", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
_IBAN_LENGTHS = {x: length for length, countries in _IBAN_COUNTRIES.items() for x in countries.split()}
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL = re.compile(r"(?<![0-9.+-])\(?[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![.-]?[0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")

_SPEAKS_FOR = {
    "iban": re.compile(r"\b(?:iban|bic|bank|account|konto|compte|cuenta)\b", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:tel|phone|call|mobile|fax|telefon|anruf|téléphone|teléfono|móvil)\b", re.IGNORECASE),
}
_SPEAKS_AGAINST = re.compile(r"\b(?:order|invoice|isbn|version|serial|ticket)\b", re.IGNORECASE)


class Span(NamedTuple):
    """A piece of personal data; start and end are code points, end exclusive."""

    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Payment card check: double every second digit from the right, then the sum ends in 0."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """IBAN check: first four characters to the end, letters as 10 to 35, remainder 1."""
    return int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What precedes an at sign is read backwards, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Every four numbers in a row of dotted numbers are a match; each must be at most 255."""
    for found in _DOTTED.finditer(text):
        if found[0].count(".") < 3:
            continue
        parts, start = found[0].split("."), found.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in parts[i : i + 4]):
                yield start, end
            start = end + 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check. Capital words that follow one look like more of its groups.

    A number ends where its country's numbers do, or else at the last end of a group that passes.
    """
    found = _IBAN.search(text)
    while found:
        start, ends = found.start(), [found.end(), *(found.start() + i for i in range(len(found[0]) - 1, 0, -1) if found[0][i] == " ")]
        length = _IBAN_LENGTHS.get(found[0][:2])
        if length:
            ends = [x for x in ends if len(text[start:x].replace(" ", "")) == length] + ends[:1]
        end = next((x for x in ends if len(number := text[start:x].replace(" ", "")) >= 12 and mod97(number)), None)
        if end:
            yield start, end
        found = _IBAN.search(text, end or start + 2)


def _scored(kind: str, text: str, start: int, end: int) -> Span:
    """Points for the pattern and check, more or less for the words around. These alone never rule out an IBAN, which has passed its check."""
    around = text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS]
    score = 0.6 if kind == "iban" else 0.3
    score += 0.4 * bool(_SPEAKS_FOR[kind].search(around)) - 0.3 * bool(_SPEAKS_AGAINST.search(around))
    return Span(start, end, kind, max(score, MIN_SCORE) if kind == "iban" else score)


def find_personal_data(text: str | None) -> list[Span]:
    """All spans by start, then kind. Firm kinds have the score 1; others overlap no firm span."""
    if not text:
        return []
    found = [Span(a, b, "email", 1.0) for a, b in _emails(text)]
    found += [Span(a, b, "ip", 1.0) for a, b in _ips(text)]
    for x in _DIGITS.finditer(text):
        if x.end() - x.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", x[0])) <= 19 and luhn(digits):
            found.append(Span(*x.span(), "card", 1.0))
    if "+" in text:
        found += [Span(*x.span(), "phone", 1.0) for x in _PLUS.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", x[0])) <= 15]
    more = [_scored("iban", text, *x) for x in _ibans(text)]
    more += [_scored("local_phone", text, *x.span()) for x in _LOCAL.finditer(text)]
    taken = sorted(found)
    starts, last_ends = [x.start for x in taken], list(accumulate((x.end for x in taken), max))
    for span in more:
        before = bisect_left(starts, span.end)
        if span.score >= MIN_SCORE and not (before and last_ends[before - 1] > span.start):
            found.append(span)
    return sorted(found, key=lambda x: (x.start, KINDS.index(x.kind)))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal_data, the spans in each text, and redacted_text.

    A null text has no spans and stays null. Every row is read by itself, so repeated rows get the
    same spans, and the time for a long text grows with its length. Columns named like the added ones are replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        spans, plain = [], []
        for value in texts:
            text = value.as_py()
            found = find_personal_data(text)
            spans.append([x._asdict() for x in found])
            plain.append(redact(text, found) if found else text)
        return [pa.array(spans, kind), pa.array(plain, pa.string())]

    return add_columns(docs, "personal_data array<struct<start:int,end:int,kind:string,score:double>>, redacted_text string", compute)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data in each document, with all places where it stands."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = mark_personal_data(docs)
    spans = F.col("personal_data")
    firm = F.filter(spans, lambda x: x["kind"].isin(*FIRM))
    return found.select("doc_id", *(_count(spans, x).alias(f"n_{x}") for x in FIRM), F.sha2(_listed(firm), 256).alias("base_sha256"), _listed(spans).alias("spans"))
