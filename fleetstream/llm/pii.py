"""Personal data in texts: plain identifiers, and disguised ones found in a
normalised copy whose spans are mapped back to the source."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No search starts inside a run of digits: a match from there would also exist
# from the run's start, and long runs would take quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Matches of local part, at sign, domain with a dot; found from the at signs."""
    free = 0  # where the next address may start
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find(text: str) -> dict[str, list[Span]]:
    """Plain identifiers of each kind, leftmost first, without overlaps within a
    kind: e-mail addresses, IPv4 addresses, card numbers of 13 to 19 digits that
    pass the Luhn check, and international phone numbers of 9 to 15 digits."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        spans["email"] = list(_emails(text))
    spans["ip"] = [m.span() for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans["card"].append(m.span())
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


# Letters and marks that look like ASCII ones: Cyrillic, Greek, full-width forms.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧον", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXov"))
_LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_LOOKALIKES |= {"‐": "-", "‑": "-", "–": "-", "−": "-", "․": ".", "。": ".", " ": " ", " ": " ", " ": " "}
# Matching without regard to case takes these for s, i, I and K.
_LOOKALIKES |= {"ſ": "s", "ı": "i", "İ": "I", "\u212a": "K"}
_TO_ASCII = str.maketrans(_LOOKALIKES)
_HIDDEN = "­​‌‍⁠﻿"  # characters without width

_DIGITS = "zero one two three four five six seven eight nine".split()
_DIGIT = "|".join(_DIGITS)
_GAP = r"[ \t]*"
# White space before a disguise is taken from its first character only: a search
# from every character of a long run would take quadratic time.
_BEFORE = r"(?<![ \t])[ \t]*"
# What a transducer rewrites, in the order tried at each place.  Bare "at" and
# "dot" count only together, around an address: name at host dot org.
_DISGUISE = re.compile(
    rf"(?P<drop>[{_HIDDEN}]+)"
    rf"|(?P<at>{_BEFORE}(?:\[{_GAP}(?:at|@){_GAP}\]|\({_GAP}(?:at|@){_GAP}\)|\{{{_GAP}(?:at|@){_GAP}\}}|<{_GAP}at{_GAP}>){_GAP})"
    rf"|(?P<dot>{_BEFORE}(?:\[{_GAP}(?:dot|\.){_GAP}\]|\({_GAP}(?:dot|\.){_GAP}\)|\{{{_GAP}(?:dot|\.){_GAP}\}}|<{_GAP}dot{_GAP}>){_GAP})"
    r"|(?P<bare_at>[ ]at[ ](?=[A-Za-z0-9-]+(?:[ ]dot[ ][A-Za-z0-9-]+)+))"
    r"|(?P<bare_dot>(?<=[A-Za-z0-9])[ ]dot[ ](?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus[ ](?=(?:{_DIGIT}|[0-9])))"
    rf"|(?P<digits>\b(?:{_DIGIT})(?:[ -](?:{_DIGIT}))*\b)",
    re.IGNORECASE,
)
_SPELLED = re.compile(_DIGIT, re.IGNORECASE)


def normalise(text: str) -> tuple[str, np.ndarray]:
    """The text with disguises undone, and for each of its characters (and the
    end) the place in the source that it comes from.

    Look-alike characters are replaced one for one.  Characters without width
    go; "[at]", "(dot)", "name at host dot org", "plus" before digits and
    spelled digits become the characters they stand for.
    """
    text = text.translate(_TO_ASCII)
    out: list[str] = []
    origin: list[np.ndarray] = []
    done = 0
    for m in _DISGUISE.finditer(text):
        kind, start = m.lastgroup, m.start()
        out.append(text[done:start])
        origin.append(np.arange(done, start))
        done = m.end()
        if kind == "digits":
            words = [(start + w.start(), str(_DIGITS.index(w[0].lower()))) for w in _SPELLED.finditer(m[0])]
            out += [d for _, d in words]
            origin.append(np.array([at for at, _ in words], np.int64))
        elif kind != "drop":
            out.append({"at": "@", "bare_at": "@", "plus": "+"}.get(kind, "."))
            origin.append(np.array([start], np.int64))
    out.append(text[done:])
    origin.append(np.arange(done, len(text) + 1))
    return "".join(out), np.concatenate(origin)


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Identifiers that show only once disguises are undone, as source spans.

    A span ends where its last normalised character's source ends, so a last
    spelled digit is covered whole.
    """
    none: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if not _DISGUISE.search(text) and (text.isascii() or text.translate(_TO_ASCII) == text):
        return none  # normalising would change nothing
    plain, origin = normalise(text)
    for kind, found in find(plain).items():
        for a, b in found:
            # The last character's source runs up to the next one's, less
            # characters that were dropped or spaces after a spelled digit.
            start, last, end = int(origin[a]), int(origin[b - 1]), int(origin[b])
            end = last + max(1, len(text[last:end].rstrip(_HIDDEN + " ")))
            none[kind].append((start, end))
    return none


def all_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans, and disguised ones that overlap none of them or extend one of
    their own kind, as "john@mail.example dot com" does."""
    base = find(text)
    starts: list[int] = []  # plain spans, joined where they overlap
    ends: list[int] = []
    for a, b in sorted(x for spans in base.values() for x in spans):
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)

    def adds(kind: str, a: int, b: int) -> bool:
        first, last = bisect_right(ends, a), bisect_left(starts, b)
        if first == last:
            return True
        own = base[kind]
        at = bisect_left(own, (a, a))
        inside = at < len(own) and own[at][1] <= b and own[at] != (a, b)
        return inside and a <= starts[first] and ends[last - 1] <= b

    more = find_disguised(text)
    return base, {kind: [x for x in spans if adds(kind, *x)] for kind, spans in more.items()}


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each input row: its key, ``plain`` and ``disguised``, arrays
    of (kind, start, end) sorted by kind as in ``KINDS`` and by start.

    Offsets count characters (code points) of the source; ``end`` is exclusive.
    A null text counts as empty; rows without personal data get empty arrays.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = "array<struct<kind: string, start: int, end: int>>"
    schema = rows.select("key", F.lit(None).cast(spans).alias("plain"), F.lit(None).cast(spans).alias("disguised")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def listed(found: dict[str, list[Span]]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k in KINDS for a, b in sorted(found[k])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [all_spans(x.as_py()) for x in batch.column(1)]
            columns = [pa.array([listed(x[i]) for x in both], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "plain", "disguised"])

    return rows.mapInArrow(run, schema)
