"""Byte-level byte-pair encoding of texts, and decoding, by queries on a merge table.

A text is split by a pattern, and each match, a *word*, is encoded by itself. A
word that is a token is that token. Any other word starts as its single bytes.
As long as two neighbours together are a token, the pair whose token has the
lowest rank is merged, the leftmost first.

Each task keeps the vocabulary and its merge table in a small in-process
database. All new words of a batch are merged together, step by step: a query
joins the neighbouring tokens of all words with the merge table, and every merge
that no other one can prevent is made at once. Equal words are encoded once and
remembered. Decoding joins the different token ids with the vocabulary and
strings the bytes together by position.

Token ids travel as packed little-endian unsigned 32-bit integers, as
``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.recent import RecentValues
from marketlens.llm.storage import map_batches

#: Contractions, words, numbers and signs with the space before them, and other white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for the standard library's engine, which takes half the time but has no names for these classes of characters.
_SPLIT_BY_CLASSES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""

#: Characters that need more than 16 bits. Classes that hold any of them are slow to match in the standard library.
_RARE = re.compile("[\U00010000-\U0010ffff]")

#: Characters of text, bytes of new words and token ids that one step works on.
STEP_CHARACTERS = 1 << 21
STEP_BYTES = 1 << 20
STEP_IDS = 1 << 20

REMEMBERED_WORDS = 600_000

#: No match of the pattern goes on into white space after another character.
_SEAM = regex.compile(r"\S(?=\s)")

#: Stands for the rank of a merge that does not exist.
_NEVER = (1 << 31) - 1

# What two neighbouring tokens can become. ``merged`` is the token that both make together.
# ``right_lost`` is the lowest rank at which the right one can go to its left neighbour, this one or
# a longer one that ends with it, and ``left_lost`` the same for the left one. A pair is ``early`` if
# merging it ahead of its turn is safe: no longer token of lower rank holds the merged token next to a
# neighbour, unless that neighbour would have been merged with its half before.
_NEIGHBOURS = f"""
create table neighbours as
with cuts as (
    select id as whole, bytes[1:cut] as head, bytes[cut + 1:] as tail
    from (select id, bytes, unnest(range(1, octet_length(bytes))) as cut from vocabulary)),
heads as (select whole, v.id as part from cuts join vocabulary v on v.bytes = head),
tails as (select whole, v.id as part from cuts join vocabulary v on v.bytes = tail),
pairs as (
    select l.id as left_id, r.id as right_id, whole as merged
    from cuts join vocabulary l on l.bytes = head join vocabulary r on r.bytes = tail),
late as (
    select s.left_id, s.right_id
    from pairs s join pairs t on t.right_id = s.merged and t.merged < s.merged
    left join pairs u on u.left_id = t.left_id and u.right_id = s.left_id and u.merged < s.merged
    where u.merged is null
  union
    select s.left_id, s.right_id
    from pairs s join pairs t on t.left_id = s.merged and t.merged < s.merged
    left join pairs u on u.left_id = s.right_id and u.right_id = t.right_id and u.merged < s.merged
    where u.merged is null),
found as (
    select left_id, right_id, merged, merged as right_lost, merged as left_lost from pairs
  union all
    select part, right_id, null, merged, null from pairs join tails on whole = left_id
  union all
    select left_id, part, null, null, merged from pairs join heads on whole = right_id)
select left_id::bigint << 32 | right_id as pair, coalesce(min(merged), {_NEVER}) as merged,
    coalesce(min(right_lost), {_NEVER}) as right_lost, coalesce(min(left_lost), {_NEVER}) as left_lost,
    not bool_or(late.left_id is not null) as early
from found left join late using (left_id, right_id) group by left_id, right_id
"""

_MEET = "select place, merged, right_lost, left_lost, early from pairs join neighbours using (pair)"

_SPELL = "select bytes from spelled left join vocabulary using (id) order by place"


@functools.cache
def _common_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for texts without rare characters, with classes as the ``regex`` module knows them."""
    characters = "".join(map(chr, range(1 << 16)))
    classes = {}
    for name, kind in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+")):
        runs = (run.span() for run in regex.finditer(kind, characters))
        classes[name] = "".join(f"\\u{start:04x}-\\u{end - 1:04x}" for start, end in runs)
    return re.compile(_SPLIT_BY_CLASSES.format(**classes))


def _shifted(values: np.ndarray, first) -> np.ndarray:
    """Each element's predecessor."""
    return np.concatenate([[first], values[:-1]]).astype(values.dtype)


def _steps(numbered: Iterable[tuple], size: Callable[..., int], most: int) -> Iterator[list[tuple]]:
    """Runs of (number, value) pairs whose values have a size of ``most`` together, or of one larger value."""
    step, total = [], 0
    for pair in numbered:
        if step and total + size(pair[1]) > most:
            yield step
            step, total = [], 0
        step.append(pair)
        total += size(pair[1])
    if step:
        yield step


class BytePairCodec:
    """Encodes and decodes by a file of ranks: a base64 token and its rank on each line.

    Which characters are letters, digits or white space follows the ``regex``
    module's version of Unicode.
    """

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        with open(ranks, "rb") as lines:
            self._token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._letters = np.array([self._token[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(pattern)
        self._split_common = _common_pattern() if pattern == SPLIT_PATTERN else self._split
        self._known = RecentValues(self._encode_words, REMEMBERED_WORDS)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        table = pa.table({"id": pa.array(self._token.values(), pa.int32()), "bytes": pa.array(self._token, pa.binary())})
        self._db.register("ranks", table)
        self._db.execute("create table vocabulary as select * from ranks")
        self._db.unregister("ranks")
        self._db.execute(_NEIGHBOURS)

    def _query(self, name: str, rows: dict, query: str) -> pa.Table:
        self._db.register(name, pa.table(rows))
        try:
            return self._db.sql(query).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The packed ids of each word."""
        for step in _steps(enumerate(word.encode() for word in words), len, STEP_BYTES):
            yield from self._merge([word for _, word in step])

    def _merge(self, words: list[bytes]) -> list[bytes]:
        out = [self._token.get(word) for word in words]
        rest = [k for k, known in enumerate(out) if known is None]
        out = [None if known is None else known.to_bytes(4, "little") for known in out]
        if rest:
            letters = self._letters[np.frombuffer(b"".join([words[k] for k in rest]), np.uint8)]
            ids, counts = self._merge_letters(np.repeat(np.arange(len(rest)), [len(words[k]) for k in rest]), letters)
            packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            for k, start, end in zip(rest, [0, *ends[:-1]], ends, strict=True):
                out[k] = packed[start:end]
        return out

    def _merge_letters(self, word: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words and their number in each, from (word, id) of single bytes in order."""
        words, done = int(word[-1]) + 1, []
        while len(ids):
            word, ids, closed = self._step(word, ids)
            done.append(closed)
        word, ids = (np.concatenate(column) for column in zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=words)

    def _step(self, word: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Merge pairs of tokens; what is left of words that had any, and the tokens of the other words.

        A step merges every pair that no other merge can reach any more: its rank is below all at
        which one of its tokens could go to a neighbour. It also merges the best pair of the word,
        and every second one in a run of equal tokens, from the left.
        """
        place = np.arange(len(ids))
        inside = _shifted(word, -1) == word
        pairs = np.flatnonzero(inside) - 1
        found = self._query("pairs", {"place": pairs, "pair": ids[pairs].astype(np.int64) << 32 | ids[pairs + 1]}, _MEET)
        at = found["place"].to_numpy()
        merged, right_lost, left_lost = np.full((3, len(ids)), _NEVER, np.int32)
        early = np.zeros(len(ids), bool)
        for column, name in ((merged, "merged"), (right_lost, "right_lost"), (left_lost, "left_lost"), (early, "early")):
            column[at] = found[name].to_numpy()

        heads = np.flatnonzero(~inside)
        ranked = merged.astype(np.int64) << 32 | place
        best = np.repeat(np.minimum.reduceat(ranked, heads), np.diff(heads, append=len(ids)))
        equal_before = inside & (_shifted(ids, -1) == ids)
        second = (place - np.maximum.accumulate(np.where(equal_before, 0, place))) % 2 == 1
        alone = (merged < _shifted(right_lost, _NEVER)) & (merged <= np.append(left_lost[1:], _NEVER))
        in_run = (merged == best >> 32) & (equal_before | (merged != _shifted(merged, _NEVER))) & ~second
        taken = (merged != _NEVER) & ((ranked == best) | early & (alone | in_run))

        is_open = best >> 32 != _NEVER
        left = is_open & ~_shifted(taken, False)
        return word[left], np.where(taken, merged, ids)[left], (word[~is_open], ids[~is_open])

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts between which no match of the pattern lies."""
        start = 0
        while len(text) - start > STEP_CHARACTERS:
            seam = _SEAM.search(text, start + STEP_CHARACTERS)
            if seam is None:
                break
            yield text[start : seam.end()]
            start = seam.end()
        yield text[start:]

    def _words(self, text: str) -> list[str]:
        rare = not text.isascii() and _RARE.search(text)
        return (self._split if rare else self._split_common).findall(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        out = [[] for _ in texts]
        parts = ((k, part) for k, text in enumerate(texts) for part in self._parts(text))
        for step in _steps(parts, len, STEP_CHARACTERS):
            split = [(k, self._words(part)) for k, part in step]
            known = self._known.values(set(chain.from_iterable(words for _, words in split)))
            for k, words in split:
                out[k].append(b"".join(map(known.__getitem__, words)))
        return [b"".join(ids) for ids in out]

    def decode_all(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each row of packed token ids stands for; a ``ValueError`` for an unknown id."""
        out = [[] for _ in packed]
        parts = ((k, ids[at : at + 4 * STEP_IDS]) for k, ids in enumerate(packed) for at in range(0, len(ids), 4 * STEP_IDS))
        for step in _steps(parts, len, 4 * STEP_IDS):
            for (k, _), text in zip(step, self._spell([ids for _, ids in step]), strict=True):
                out[k].append(text)
        return [b"".join(texts) for texts in out]

    def _spell(self, packed: list[bytes]) -> list[bytes]:
        ids = pa.array(np.frombuffer(b"".join(packed), "<u4")).dictionary_encode()
        spelled = {"place": np.arange(len(ids.dictionary)), "id": ids.dictionary}
        known = self._query("spelled", spelled, _SPELL)["bytes"].cast(pa.large_binary()).combine_chunks()
        if known.null_count:
            raise ValueError("token ids that the vocabulary does not hold")
        text = known.take(ids.indices)
        starts = np.append(0, np.cumsum(pc.binary_length(text).to_numpy()))
        ends = starts[np.cumsum([len(row) // 4 for row in packed])].tolist()
        whole = (text.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        return [whole[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]


@functools.cache
def _codec(ranks: str, pattern: str) -> BytePairCodec:
    """One codec per Python worker, so that the words it knows serve all tasks of the worker."""
    return BytePairCodec(ranks, pattern)


def _run(ranks: str, pattern: str, encode: bool, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            key, values = batch.columns[0], batch.columns[1].to_pylist()
            ids = codec.encode_all([text or "" for text in values]) if encode else [packed or b"" for packed in values]
            columns = {"doc_id": key, "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(codec.decode_all(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_texts(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) of every row of ``documents`` (doc_id, text).

    A null text is an empty one, and an empty text has no ids. Rows that repeat a
    doc_id and rows without one are encoded like any other; other columns are
    left out. An empty table gives an empty table. A text is encoded in parts, so
    a long one takes memory for itself and its ids only. ``ranks`` is a path that
    every executor can open.
    """
    texts = documents.select(F.col("doc_id"), F.col("text").cast("string"))
    return map_batches(texts, _run(ranks, pattern, True, False), f"doc_id {_type(documents)}, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``encoded`` (doc_id, ids): the bytes that the ids stand for.

    Null ids are none. An id that is not in the vocabulary fails the job.
    """
    ids = encoded.select("doc_id", F.col("ids").cast("binary"))
    return map_batches(ids, _run(ranks, SPLIT_PATTERN, False, True), f"doc_id {_type(encoded)}, ids binary, decoded binary")


def round_trip(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode_ids(encode_texts(...))`` in one pass through Python."""
    texts = documents.select(F.col("doc_id"), F.col("text").cast("string"))
    return map_batches(texts, _run(ranks, pattern, True, True), f"doc_id {_type(documents)}, ids binary, decoded binary")


def _type(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()


def codec_digest(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, to compare codecs and to find damage."""
    return round_trip(documents, ranks, pattern).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
