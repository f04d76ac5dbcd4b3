"""Random text written as RFC 4180 CSV reads back unchanged (all text made up by the generator)."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.sources import csv as csv_source

PIECES = st.sampled_from([",", '"', '""', "\r\n", "\n", " ", "  ", "a", "Z", "ç", "\U0001f600", "1", "NA "])
TEXT = st.lists(PIECES, min_size=1, max_size=8).map(lambda parts: "x" + "".join(parts))


def _field(text: str) -> str:
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6), st.booleans())
def test_text_round_trip(spark, rows, crlf):
    newline = "\r\n" if crlf else "\n"
    folder = tempfile.mkdtemp(prefix="run-roundtrip-", dir="/tmp")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8-sig" if crlf else "utf-8", newline="") as out:
        out.write("id,a,b" + newline)
        for i, (a, b) in enumerate(rows):
            out.write(f"{i},{_field(a)},{_field(b)}{newline}")
    got = csv_source.read_csv(spark, path).orderBy("id").collect()
    assert [(r.a, r.b) for r in got] == rows
