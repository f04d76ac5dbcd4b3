"""Token files, personal data, mixing, placement, decontamination and neighbours on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs, personal_data, token_records
from marketlens.llm.decontamination import contaminated_documents, without_benchmark
from marketlens.llm.mixing import mix_sources, mixed_documents, permuted, taken_words, targets
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.placement import lookup_table, place_records
from tests.llm.conftest import prose

ODD_TEXTS = [None, "", " ", "a  b ", "it's 'so\n\nodd", "\tx.,y", "1,5 <|endoftext|> €", "a\x1eb. c", ".a ,b", prose(4, 3000)]


def test_token_files_round_trip(make_documents, spark, scratch_dir):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = jobs.vocabulary_path()
    plain = tokenizers.Tokenizer.from_file(vocabulary)
    plain.encode_special_tokens = True
    rows = [(k - 3, text, None, None) for k, text in enumerate([*ODD_TEXTS, "again", "again"])]
    folder = f"{scratch_dir}/files"
    index = token_records.write_token_records(make_documents(rows), folder, vocabulary)
    stored = {}
    for row in index.orderBy(F.rand(1)).collect():
        with open(os.path.join(folder, row.file), "rb") as source:
            source.seek(row.offset)
            stored[row.doc_id] = token_records.unframe(source.read(row.length)).tolist()
    expected = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in rows}
    assert stored == expected
    start = 0
    for row in token_records.read_token_records(index, folder).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, len(expected[row.doc_id]))
        start += row.n_tokens


def test_new_words_are_merged_without_a_search_for_their_bounds(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(jobs.vocabulary_path())
    text = "Zanzibar quöte élan ÀÉ ʰa ªº Ĳssel слово 文字 unwordlike"
    tokenizer = token_records.WordwiseTokenizer(jobs.vocabulary_path())

    def whole_texts(text):
        assert not text, "words need no search for their bounds"
        return np.array([], "H")

    monkeypatch.setattr(tokenizer, "_ids", whole_texts)
    assert tokenizer.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_beside_signs_and_white_space_are_encoded_once(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(jobs.vocabulary_path())
    text = "tree tree, tree) tree;\n\ntree  tree! été: été.\ttree tree\u3000 tree"
    tokenizer = token_records.WordwiseTokenizer(jobs.vocabulary_path())
    merged, others = [], []
    merge, whole_texts = tokenizer._merge, tokenizer._ids
    monkeypatch.setattr(tokenizer, "_merge", lambda word: merged.append(word) or merge(word))
    monkeypatch.setattr(tokenizer, "_ids", lambda text: others.append(text) or whole_texts(text))
    assert tokenizer.encode([text, text])[1].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sorted(merged) == ["tree", "Ġtree", "ĠÃ©tÃ©"]
    assert not re.search(r"\w", "".join(others))


def test_pieces_give_the_ids_of_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(jobs.vocabulary_path())
    plain.encode_special_tokens = True
    signs = [*"   \n\n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u200b", *".,'!-”“", *"abZ019é²ª٣क़の字😀", "'s", "tree", "<|endoftext|>"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(signs, k=chosen.randint(0, 12))) for _ in range(5000)]
    found = token_records.WordwiseTokenizer(jobs.vocabulary_path()).encode(texts)
    assert [ids.tolist() for ids in found] == [code.ids for code in plain.encode_batch(texts, add_special_tokens=False)]


def test_damaged_records_are_noticed():
    record = token_records.frame(np.array([1, 70_000, 2], np.uint32))
    assert token_records.unframe(record).tolist() == [1, 70_000, 2]
    for k in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:k] + bytes([record[k] ^ 1]) + record[k + 1 :])


# All of this personal data is made up.
PERSONAL = "Mail a.b@c.example.org or x@y, call +1 (202) 555-0143, pay 4111 1111 1111 1111 not 4111 1111 1111 1112, from 10.0.0.255 not 10.0.0.256"


def test_personal_data_spans():
    found = {(s.kind, PERSONAL[s.start : s.end]) for s in personal_data.find_spans(PERSONAL)}
    assert found == {("email", "a.b@c.example.org"), ("phone", "+1 (202) 555-0143"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")}
    account = "ACCOUNT GB82 WEST 1234 5698 7654 32 AND SO ON, ssn 078-05-1120, part 078-05-1120"
    kinds = [(s.kind, account[s.start : s.end]) for s in personal_data.find_spans(account)]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds and ("national_id", "078-05-1120") in kinds
    assert personal_data.find_spans("part 078-05-1120") == []
    assert personal_data.redact("to x@y.zz!", personal_data.find_spans("to x@y.zz!")) == "to <email>!"


def test_account_numbers_next_to_other_capitals():
    # Account numbers from public examples, and a made-up reference code.
    first, second = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    for text, accounts in [(f"{first} {second}", [first, second]), (f"{second} {first} {second}", [second, first, second]), (f"REF AB12 {first}", [first])]:
        assert [text[s.start : s.end] for s in personal_data.find_spans(text) if s.kind == "iban"] == accounts


def test_email_rule_equals_its_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(random.choice(list("ab.@@_- é"), 14))
        spans = [(s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "email"]
        assert spans == [m.span() for m in pattern.finditer(text)], text


def test_personal_data_of_odd_rows(make_documents):
    rows = [(1, None, None, None), (2, "", None, None), (3, "é a@b.cc", None, None)]
    found = personal_data.personal_data_report(make_documents(rows)).orderBy("doc_id").collect()
    assert [r.n_email for r in found] == [0, 0, 1] and found[2].spans == "email:2:8"
    assert found[0].base_sha256 == found[1].base_sha256 != found[2].base_sha256


def test_targets_share_the_excess():
    assert targets([100, 100, 100], [3, 1, 2], 450) == [200, 83.33333333333333, 166.66666666666666]
    assert targets([10, 0], [1, 1], 100) == [20, 0]


def test_permutations_are_complete():
    for size in (1, 2, 5, 64, 1000):
        n = np.full(size, size)
        assert sorted(permuted(np.arange(size), n, np.full(size, 9, np.uint64))) == list(range(size))


def test_mix_meets_its_targets(make_documents):
    texts = [None, "", *(prose(k, 10 + 37 * (k % 9)) for k in range(120))]
    rows = [(k, text, "en", [None, "b", "a", "a", "é"][k % 5]) for k, text in enumerate(texts)]
    rows += [rows[7], rows[7], (None, "no id here", None, None)]
    documents = make_documents(rows)
    mix = mix_sources(documents, (3, 1, 2), 1.5)
    taken = taken_words(mix).cache()
    assert taken.count() == len(rows) and taken.where("taken > 2 * size").count() == 0
    for row in taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(row.taken - row.target) <= 512
    again = taken_words(mix_sources(documents, (3, 1, 2), 1.5))
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.collect()))
    mixed = mixed_documents(documents, mix)
    words = Counter()
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
        assert row.n_chars == len(row.text) and row.blocks == "own"
    assert words == Counter({r.doc_id: r.t for r in taken.groupBy("doc_id").agg(F.sum("taken").alias("t")).where("t > 0").collect()})
    assert taken_words(mix_sources(make_documents([]), (3, 1, 2), 1.5)).collect() == []


def test_lookup_table_is_even_and_stable(make_documents):
    names = [f"shard-{k}" for k in range(10)]
    full, less = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, less, strict=True) if a != 9) < 0.2 * 1009
    placed = place_records(make_documents([(1, "a", None, None), (1, "b", None, None), (None, None, None, None)]), "doc_id", names)
    assert len({r.shard for r in placed.where("doc_id = 1").collect()}) == 1 and placed.count() == 3


ITEM = "On Monday Alice buys 12 kg of apples for 30 dollars, and then Alice sells 5 kg of apples to her friend Bob in town."


def test_reworded_benchmark_items_are_found(spark, make_documents):
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "")], "item_id long, text string")
    other = ITEM.replace("Alice", "Carla").replace("12", "40").replace("kg", "pounds").replace("Bob", "Dan")
    mixed_up = ITEM.replace("Alice buys", "Carla buys").replace("Alice sells", "Eve sells").replace("Monday", "Bob").replace("Bob in", "Bob in")
    frame = prose(1, 60)
    texts = [f"{frame} {ITEM} {frame}", ITEM.upper(), f"{frame}. {other}", frame, None, "", ITEM[:50], ITEM.lower()]
    rows = [(k, text, None, None) for k, text in enumerate(texts)]
    found = contaminated_documents(make_documents([*rows, rows[0]]), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 1), (2, 1), (7, 1)]
    assert contaminated_documents(make_documents([(1, mixed_up, None, None)]), benchmark).count() <= 1
    kept = without_benchmark(make_documents([*rows, (None, "x", None, None)]), benchmark)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 4, 5, 6, None])
    assert kept.columns == make_documents([]).columns
    assert contaminated_documents(make_documents([]), benchmark).collect() == []


def test_each_occurrence_of_an_item_is_judged_on_its_own(spark, make_documents):
    series = "Which number comes next in the series 2, 4, 8, 16, 32, 64, 128, 256 and why does it follow from the others?"
    bought = "A farmer has 12 sheep and buys 30 more, then sells 5 of the 12 sheep and 7 of the 30 for 90 dollars in all."
    benchmark = spark.createDataFrame([(1, series), (2, bought)], "item_id long, text string")
    variants = [bought.replace("12", a).replace("30", b).replace("5", c).replace("7", d) for a, b, c, d in [("30", "5", "12", "90"), ("7", "12", "90", "30")]]
    edited = bought.replace("then sells", "then quite soon sells")
    texts = [series, " ".join([bought, *variants]), " ".join([variants[0], edited, variants[1]]), prose(1, 40)]
    found = contaminated_documents(make_documents([(k, text, None, None) for k, text in enumerate(texts)]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 2)]


def test_people_renamed_at_the_start_of_sentences(spark, make_documents):
    question = "Tom has 5 apples in his bag. Tom gives 3 of them to Mia. Tom then buys 8 more apples. How many apples does Tom have?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    renamed = question.replace("Tom", "Anna").replace("5", "9")
    muddled = "Tom has 5 apples in his bag. Mia gives 5 of them to Tom. Eve then buys 5 more apples. How many apples does Ben have?"
    texts = [question, f"{prose(1, 40)}. {renamed} {prose(2, 40)}", question.lower(), muddled]
    found = contaminated_documents(make_documents([(k, text, None, None) for k, text in enumerate(texts)]), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


def test_neighbours_equal_all_pairs_compared(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 8)) * random.uniform(0.5, 3, size=(3000, 1))
    vectors[100:180] = vectors[100]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (None, [1.0] * 8), (9006, [float("inf")] * 8), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, 20).collect()
    near = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(3000), -scores.round(12))) if k != query][:20]
        assert [near[query, rank][0] for rank in range(1, 21)] == order
    assert len(near) == 60 * 20


def test_fewer_vectors_than_wanted(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, 0.0)]
    assert nearest_neighbours(frame.limit(0), F.lit(True), 20).collect() == []
