"""The manifest's hash tree against a plain recursion over lists."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.merkle import prove_records, record_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The digests beside each leaf's way up, the last node, and a function that folds another leaf."""
    beside = [[] for _ in nodes]
    member = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in member[k]:
                    beside[leaf].append((list(nodes[run.start : k]), list(nodes[k + 1 : run.stop])))
        member = [[leaf for k in run for leaf in member[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return beside, nodes[0]


def prove_plainly(rows, changed):
    """doc_id → (leaf, subroot, root, proof, folded root) of rows (doc_id, text, lang, source)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        groups.setdefault(row[3], []).append(row)
    trees = {source: climb([plain_leaf(row) for row in group]) for source, group in groups.items()}
    above, root = climb([subroot for _, subroot in trees.values()])
    out = {}
    for (source, group), up in zip(groups.items(), above):
        beside, subroot = trees[source]
        for row, own in zip(group, beside):
            folded = plain_leaf(changed(row))
            for left, right in own + up:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join(d for left, right in own + up for d in left + right))
            out[row[0]] = (plain_leaf(row), subroot, root, proof, folded)
    return out


def proofs(documents, present="upper(text)"):
    columns = ("doc_id", "text", "lang", "source")
    now = record_digest("doc_id", F.expr(present), "lang", "source")
    return prove_records(documents, "doc_id", "source", record_digest(*columns), now)


@pytest.mark.parametrize(
    "sizes",
    [{"a": 4096 * 2 + 1, None: 17, "é": 1, "B": 16, "null": 2}, {f"s{k}": 1 + k % 3 for k in range(40)}, {"only": 1}, {"only": 257}],
    ids=["large group", "many groups", "one record", "one group"],
)
def test_equals_a_plain_recursion(make_documents, sizes):
    rows, chosen = [], random.Random(1)
    for source, n in sizes.items():
        rows += [(len(rows) + k, chosen.choice([None, "", "TEXT", f"text é {k}"]), chosen.choice([None, "en"]), source) for k in range(n)]
    chosen.shuffle(rows)
    expected = prove_plainly(rows, lambda row: (row[0], row[1] and row[1].upper(), *row[2:]))
    found = proofs(make_documents(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == expected[r.doc_id]
        assert r.verified == (r.folded_root == r.root) and r.version[-1] == r.folded_root


def test_unchanged_records_lead_back_to_the_root(make_documents):
    # One record comes twice, one has no key, and one text is very long.
    rows = [(1, "a", None, "s"), (1, "a", None, "s"), (None, "b", None, "s"), (2, "c" * 3_000_000, None, None)]
    found = proofs(make_documents(rows), "text").collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert {r.doc_id: r.verified for r in proofs(make_documents(rows)).collect()} == {1: False, None: False, 2: False}


def test_an_empty_table_has_no_proofs(make_documents):
    assert proofs(make_documents([(1, "a", None, "s")]).limit(0)).collect() == []
