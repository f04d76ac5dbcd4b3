"""Byte-pair encoding against a plain loop over pairs, and decoding back."""

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest

from marketlens.llm import byte_pairs, jobs
from marketlens.llm.recent import RecentValues
from tests.llm.conftest import prose

TEXTS = [
    None, "", " ", "  ", "a  b ", "it's 'so\n\n odd  's", "\tx.,y", "12 345,6€ ½", "日本語のテキスト тест", "\x00\x85x  　y",
    "a" * 5000, "ab" * 3000 + "a", " " * 4000 + "x", "<|endoftext|>", "👩‍👩‍👧 é é", prose(4, 3000),
]


def encode_plainly(text, ranks):
    """The packed ids of a text: merge the leftmost pair of the lowest rank until none is left."""
    out = []
    for word in byte_pairs.regex.findall(byte_pairs.SPLIT_PATTERN, text):
        parts = [bytes([b]) for b in word.encode()] if word.encode() not in ranks else [word.encode()]
        while len(parts) > 1:
            rank, k = min((ranks.get(a + b, 1 << 30), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        out += [ranks[part] for part in parts]
    return np.array(out, "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    with open(jobs.ranks_path(), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(jobs.ranks_path())


def test_random_words_equal_the_plain_loop(codec, ranks):
    chosen = random.Random(3)
    for alphabet in ("ab", "the in", "etaoins ", "aeioutnsrh", "-=_. \n", "éàüñç"):
        texts = ["".join(chosen.choice(alphabet) for _ in range(chosen.randint(1, 60))) for _ in range(300)]
        assert codec.encode_all(texts) == [encode_plainly(text, ranks) for text in texts]


def test_words_are_split_alike_with_and_without_rare_characters(codec):
    chosen = random.Random(5)
    common, rare = [*map(chr, range(0xD800))], [*map(chr, range(0xE000, 0x30000))]
    for alphabet in (common, common[:0x250], " 's\t\n\x1c\x85\xa0é½²١a1_-", common + rare):
        for _ in range(20):
            text = "".join(chosen.choices(alphabet, k=2000))
            assert codec._words(text) == byte_pairs.regex.findall(byte_pairs.SPLIT_PATTERN, text)


def test_new_words_take_less_than_half_the_time_of_the_plain_loop(codec, ranks):
    text = prose(8, 60_000)
    begun = time.process_time()
    found = codec.encode_all([text])
    merged = time.process_time()
    assert found == [encode_plainly(text, ranks)]
    assert merged - begun < (time.process_time() - merged) / 2


def test_a_small_vocabulary_in_which_long_tokens_overtake_their_parts(tmp_path):
    # Ranks in random order, so that merged tokens often rank before the tokens they are made of.
    chosen = random.Random(11)
    tokens = {bytes([b]) for b in range(256)}
    pairs = sorted({bytes(chosen.choices(b"xyz", k=n)) for n in (2, 2, 2, 3, 3, 3, 4, 4, 5, 6) for _ in range(12)})
    chosen.shuffle(pairs)
    ranked = {token: k for k, token in enumerate([*sorted(tokens), *pairs])}
    path = tmp_path / "small.tiktoken"
    path.write_text("".join(f"{base64.b64encode(token).decode()} {rank}\n" for token, rank in ranked.items()))
    texts = ["".join(chosen.choices("xyz", k=chosen.randint(1, 40))) for _ in range(2000)]
    small = byte_pairs.BytePairCodec(str(path))
    assert small.encode_all(texts) == [encode_plainly(text, ranked) for text in texts]


def test_odd_rows_equal_the_public_library(make_documents, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(k - 3, text, None, None) for k, text in enumerate([*TEXTS, "again", "again"])]
    found = {r.doc_id: r for r in byte_pairs.codec_digest(make_documents(rows), jobs.ranks_path()).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[doc_id])[1:] == expected, text


def test_encoding_and_decoding_apart(make_documents):
    documents = make_documents([(1, "x é\n", None, None), (None, None, None, None)])
    encoded = byte_pairs.encode_texts(documents, jobs.ranks_path())
    decoded = byte_pairs.decode_ids(encoded, jobs.ranks_path())
    assert {r.doc_id: bytes(r.decoded) for r in decoded.collect()} == {1: "x é\n".encode(), None: b""}
    assert byte_pairs.codec_digest(documents.limit(0), jobs.ranks_path()).collect() == []


def test_long_texts_are_encoded_in_parts(codec, monkeypatch):
    text = prose(5, 4000) + "\n\n  " + "x" * 3000 + "  end "
    whole = codec.encode_all([text])[0]
    monkeypatch.setattr(byte_pairs, "STEP_CHARACTERS", 100)
    monkeypatch.setattr(byte_pairs, "STEP_BYTES", 50)
    monkeypatch.setattr(byte_pairs, "STEP_IDS", 7)
    parts = byte_pairs.BytePairCodec(jobs.ranks_path())
    assert parts.encode_all([text, text]) == [whole, whole]
    assert parts.decode_all([whole, b"", whole[:8]])[0] == text.encode()


def test_unknown_ids_are_an_error(codec):
    with pytest.raises(ValueError):
        codec.decode_all([np.array([1 << 20], "<u4").tobytes()])


def test_recent_values_forget_what_stays_unused():
    asked = []

    def double(keys):
        asked.extend(keys)
        return [2 * k for k in keys]

    memory = RecentValues(double, 2)
    for keys in ({1, 2, 3}, {1, 4, 5}, {1, 6, 7}, {1}, {2}):
        found = memory.values(keys)
        assert {k: found[k] for k in keys} == {k: 2 * k for k in keys}
    assert asked.count(1) == 1 and asked.count(2) == 2
