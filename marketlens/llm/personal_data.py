"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Kinds with a fixed meaning are reported wherever their rule holds:

- ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19 digits that
  pass Luhn) and ``phone`` (a plus sign and 9 to 15 digits).

Two more kinds need support beyond their pattern, and count from a score of
``KEEP_SCORE`` on:

- ``iban``: country code, check digits and account number, confirmed by the
  remainder 1 modulo 97.
- ``national_id``: nine digits as 3-2-4, which look like many other numbers and
  so count only next to words that name such an id.

Offsets count code points, with an exclusive end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.storage import map_batches

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "national_id")
KEEP_SCORE = 0.6
CONTEXT_CHARACTERS = 40

_LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts with a run of digits; trying inside the run again would take quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_GAP = re.compile(r"\x20")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_HINTS = {
    "iban": re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank|banque|banco)\b", re.IGNORECASE),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id|identity number)\b", re.IGNORECASE),
}
_PRIOR = {"iban": 0.7, "national_id": 0.3}
_HINT_WEIGHT = 0.3


class Span(NamedTuple):
    """One finding: its kind, where it is, and how sure it is (0 to 1)."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check of payment card numbers: every second digit from the right counts double."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check of international account numbers: letters count from 10, the first four signs go last."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(sign, 36)) for sign in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Look around each at sign instead of trying every place of a long word."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    if "." in text:
        for found in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
                yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                yield found.span()


def _context_score(kind: str, text: str, start: int, end: int) -> float:
    """The kind's prior, raised where a word that names the kind stands close by."""
    near = text[max(0, start - CONTEXT_CHARACTERS) : start] + "\n" + text[end : end + CONTEXT_CHARACTERS]
    return _PRIOR[kind] + _HINT_WEIGHT * bool(_HINTS[kind].search(near))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Look on right after each confirmed number, and inside a candidate that no end confirms."""
    found = _IBAN.search(text)
    while found:
        start = found.start()
        free = start + 4
        # In capitals the pattern runs into the next words, so shorter ends are tried as well.
        for end in [found.end(), *(start + gap.start() for gap in reversed(list(_GAP.finditer(found[0]))))]:
            account = text[start:end].replace(" ", "")
            if 15 <= len(account) <= 34 and passes_mod_97(account):
                free = end
                yield start, end
                break
        found = _IBAN.search(text, free)


def _added(text: str) -> Iterator[Span]:
    for start, end in _ibans(text):
        yield Span("iban", start, end, _context_score("iban", text, start, end))
    if "-" in text:
        for found in _NATIONAL_ID.finditer(text):
            yield Span("national_id", *found.span(), _context_score("national_id", text, *found.span()))


_BASE_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by kind in the order of the kinds above, then by start."""
    if not text:
        return []
    found = [Span(kind, start, end, 1.0) for kind in BASE_KINDS for start, end in _BASE_FINDERS[kind](text)]
    added = sorted((s for s in _added(text) if s.score >= KEEP_SCORE), key=lambda s: (ADDED_KINDS.index(s.kind), s.start))
    return found + added


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {kind: [] for kind in BASE_KINDS}
        digests, listed = [], []
        for value in batch.column(1):
            spans = find_spans(value.as_py())
            base = [s for s in spans if s.kind in counts]
            for kind, column in counts.items():
                column.append(sum(s.kind == kind for s in base))
            digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
            listed.append(_joined(spans))
        columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(digests, pa.string()), pa.array(listed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in counts), "base_sha256", "spans"])


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Personal data of every row of ``documents`` (doc_id, text), one row out per row in.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the fixed kinds,
    ``base_sha256`` is a digest of their spans, and ``spans`` lists all spans as
    ``kind:start:end``. Null and empty texts have no spans.
    """
    read = documents.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return read.transform(map_batches, _scan, f"doc_id long, {counts}, base_sha256 string, spans string")
