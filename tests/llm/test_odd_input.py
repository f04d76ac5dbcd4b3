"""Letters of rare scripts, pages with broken markup, endless digits and clashing column names."""

import re
import time

import numpy as np

from marketlens.llm.language import fit_languages, predict_languages
from marketlens.llm.page_text import parse
from marketlens.llm.personal_data import find_spans
from marketlens.llm.placement import place_records


def test_only_letters_make_a_language(make_documents):
    model = fit_languages(make_documents([(1, "el gato come pescado", "es", None), (2, "the cat eats fish", "en", None)]))
    texts = ["12 😀", "、。", "ⵜⴰⵎⴰⵣⵉⵖⵜ", "the cat", "“—” …", "x"]
    found = predict_languages(make_documents([(k, text, None, None) for k, text in enumerate(texts)]), model, "doc_id").orderBy("doc_id").collect()
    assert [r.lang_pred for r in found][:5] == ["und", "und", "en", "en", "und"]
    assert found[5].lang_pred in ("en", "es") and [r.score for r in found][:3] == [0.0, 0.0, 0.5]


def test_pages_go_on_after_an_open_drawing():
    page = parse("<p>Take <math><mi>x</mi> = 5</math> apples.</p><svg><path d='M0'><p>One.</p><script>no</script><p>Two.</p>")
    assert page.texts == ["Take x = 5 apples.", "One.", "Two."]


def test_long_runs_of_digits_take_no_time():
    started = time.process_time()
    assert find_spans("1" * 1_000_000 + ". 10.0.0.1")[0].kind == "ip"
    assert find_spans("1.1" * 300_000) is not None
    assert time.process_time() - started < 20


def test_base_rules_equal_their_patterns():
    patterns = {
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }

    def digits(match):
        return re.sub("[^0-9]", "", match)

    def luhn(number):
        doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(number))]
        return sum(doubled) % 10 == 0

    random = np.random.default_rng(6)
    for alphabet, length in (("0123..  +", 30), ("01234567899 -", 24), ("12345+( )-.", 25)):
        for _ in range(1500):
            text = "".join(random.choice(list(alphabet), length))
            for kind, (pattern, holds) in patterns.items():
                expected = [m.span() for m in re.finditer(pattern, text) if holds(m[0])]
                assert [(s.start, s.end) for s in find_spans(text) if s.kind == kind] == expected, text


def test_placement_equals_turns_taken_one_by_one(spark):
    rows = [(k, f"key {k % 50}", "own", "own") for k in range(200)] + [(999, None, "own", "own")]
    records = spark.createDataFrame(rows, "row int, key string, slot_shards string, shard_names string")
    placed = place_records(records, "key", ["a", "b", "c"], 101).collect()
    assert len(placed) == 201 and all(r.slot_shards == r.shard_names == "own" for r in placed)
    assert len({(r.key, r.slot, r.shard) for r in placed}) == 51
    fewer = {r.key: r.shard for r in place_records(records, "key", ["a", "b"], 101).collect()}
    moved = {r.key for r in placed if r.shard != "c" and fewer[r.key] != r.shard}
    assert len(moved) < 12
    assert place_records(records.limit(0), "key", ["a"], 101).collect() == []
