"""Near-duplicate groups against all pairs compared by hand."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import near_duplicates
from marketlens.llm.components import connected_components, union_find
from marketlens.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import prose


def shingle_set(text):
    found = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected_groups(rows, percent=85):
    sets = {i: shingle_set(text) for i, text, *_ in rows}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), union_find(links).get(i, i)) for i in sets}


def edited(text, seed, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[random.Random(seed).randrange(len(words))] = f"new{seed}"
        seed += 1000
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 150)
    texts = [edited(base, k, k % 4) for k in range(60)] + [base] * 5 + [prose(k, 40) for k in range(2, 12)]
    texts += [None, "", " \n\t", "one two", "ONE  two", "two one", "é a b c d", "É a b c d", prose(5, 40).upper(), prose(99, 9000)]
    return [(3 * k + 1, text, "en", "s") for k, text in enumerate(texts)]


def found_groups(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_groups_equal_all_pairs_compared(make_documents, rows):
    result = near_duplicate_groups(make_documents(rows)).cache()
    assert found_groups(result) == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result.collect())


def test_large_groups_are_dealt_out_in_blocks(make_documents, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    assert found_groups(near_duplicate_groups(make_documents(rows))) == expected_groups(rows)


def test_links_are_kept_before_they_go_to_python_again(make_documents, rows, monkeypatch):
    plans = []

    def watched(links):
        plans.append(links._jdf.queryExecution().toString())
        return connected_components(links)

    monkeypatch.setattr(near_duplicates, "connected_components", watched)
    found_groups(near_duplicate_groups(make_documents(rows)))
    assert len(plans) == 2 and not any("MapInArrow" in plan for plan in plans)


def test_one_document_of_each_group_stays(make_documents, rows):
    kept = without_near_duplicates(make_documents([*rows, rows[0], (None, "a b c", None, None)]))
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c in expected_groups(rows).values()})
    assert ids.count(None) == 1
    assert kept.columns == make_documents([]).columns


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark, make_documents):
    words = prose(3, 104).split(" ")
    texts = [" ".join(words), " ".join([*words[:50], "changed", *words[51:70], "again", *words[71:]])]
    one, two = map(shingle_set, texts)
    assert 0.81 < len(one & two) / len(one | two) < 0.83
    documents = make_documents([(k, text, "en", "s") for k, text in enumerate(texts)])
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()] == [0]


def test_empty_table(make_documents):
    assert near_duplicate_groups(make_documents([])).collect() == []


def test_low_thresholds_are_refused(make_documents):
    with pytest.raises(ValueError):
        near_duplicate_groups(make_documents([]), percent=50)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(10, 200)]
    links = [*chain, *((1000, k) for k in range(1001, 1100)), (5, 5), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()}
    assert found == {k: 10 for k in range(10, 201)} | {k: 1000 for k in range(1000, 1100)}


def test_share_of_equal_slots_estimates_similarity():
    shared, own = np.arange(600, dtype=np.uint64), np.arange(1000, 1400, dtype=np.uint64)
    sets = [np.concatenate([shared, own[:200]]), np.concatenate([shared, own[200:]])]
    values = near_duplicates.signatures(np.repeat([0, 1], 800), np.concatenate(sets) * np.uint64(0x9E3779B97F4A7C15), 2)
    assert abs((values[0] == values[1]).mean() - 0.6) < 0.12
