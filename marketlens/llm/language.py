"""Language of each document, as a mixture of languages over its words.

Every word gets a likelihood under each language from its character trigrams.
Expectation-maximisation over the words of a document then estimates how much
of it is in each language. The set of languages is the one with the best
likelihood after a penalty per language, so a few borrowed words do not add a
language. The largest share names the document.

Trigrams are counted over all labelled documents; texts are read as UTF-8 bytes
with A-Z as a-z, and everything but letters parts words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columnar import TextSlice, mix, text_slices
from marketlens.llm.storage import map_batches

UNKNOWN = "und"
BUCKETS = 1 << 16
EM_TURNS = 12

#: Nats that a further language must add to the log-likelihood, times the log of the number of words.
LANGUAGE_PENALTY = 3.0


class LanguageModel(NamedTuple):
    """Languages in code-point order, and the log-probability of each trigram bucket in each."""

    languages: list[str]
    weights: np.ndarray


def _letter_table() -> np.ndarray:
    """Byte to symbol: 0 parts words. Bytes of letters beyond ASCII are kept as they are."""
    table = np.zeros(256, np.uint32)
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letter_table()

#: Lead bytes 0xC2 and 0xE2 start signs such as no-break spaces, quotes and dashes, with rare exceptions.
_SIGN_LEADS = {0xC2: 2, 0xE2: 3}


def _symbols(part: TextSlice) -> np.ndarray:
    symbols = _LETTERS[part.data]
    for lead, length in _SIGN_LEADS.items():
        at = np.flatnonzero(part.data == lead)
        for k in range(length):
            symbols[np.minimum(at + k, len(symbols) - 1)] = 0
    return symbols


def _trigrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each trigram, first trigram of each word, first word of each row).

    A trigram ends at each letter of a word and starts up to two letters before;
    letters before the word count as blank.
    """
    n = len(part.data)
    rows = len(part.offsets) - 1
    none = np.zeros(0, np.int64)
    if not n:
        return none, none, np.zeros(rows + 1, np.int64)
    symbols = _symbols(part)
    inside = symbols != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = part.offsets[:-1]
    heads = heads[heads < n]
    begins[heads] = inside[heads]
    before = np.zeros(n, np.uint32)
    before[1:] = symbols[:-1]
    before[begins] = 0
    earlier = np.zeros(n, np.uint32)
    earlier[1:] = before[:-1]
    earlier[begins] = 0
    at = np.flatnonzero(inside)
    code = (earlier[at] << np.uint32(16)) | (before[at] << np.uint32(8)) | symbols[at]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    word_heads = np.flatnonzero(begins)
    return code.astype(np.int64), np.searchsorted(at, word_heads), np.searchsorted(word_heads, part.offsets)


def _count(languages: list[str]):
    """Sum each task's trigrams per language, so that a task sends one row per language."""
    place = {name: k for k, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            labels = np.array([place[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for part in text_slices(batch.column(0)):
                codes, heads, firsts = _trigrams(part)
                bounds = np.append(heads, len(codes))[firsts]
                owner = np.repeat(labels[part.first : part.last], np.diff(bounds))
                counts += np.bincount(owner * BUCKETS + codes, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[language, bucket])],
            ["language", "bucket", "n"],
        )

    return run


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) with a text and a label.

    The driver receives one number per language and trigram bucket, at most
    65,536 per language, whatever the size of the corpus.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    counted = labelled.transform(map_batches, _count(languages), "language int, bucket int, n long")
    sums = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[sums.column("language").to_numpy(), sums.column("bucket").to_numpy()] += sums.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _by_row(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum each row's stretch of ``values``, whose last axis runs over words."""
    sums = np.zeros((*values.shape[:-1], len(firsts) - 1))
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        sums[..., full] = np.add.reduceat(values, firsts[full], axis=-1)
    return sums


def _fit_mixture(likely: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each row by expectation-maximisation, and the log-likelihood."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    words = np.maximum(np.diff(firsts), 1)
    shares = allowed / allowed.sum(axis=0)
    for _ in range(EM_TURNS):
        joint = likely * shares[:, owner]
        shares = _by_row(joint / joint.sum(axis=0), firsts) / words
    total = (likely * shares[:, owner]).sum(axis=0)
    return shares, _by_row(np.log(np.maximum(total, 1e-300)), firsts)


def language_mixtures(likely: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Share of each language in each row, over the set of languages with the best penalised likelihood.

    ``likely`` holds one column per word: its likelihood in each language,
    scaled to a maximum of one. ``firsts`` is the first word of each row.
    """
    n = likely.shape[0]
    rows = len(firsts) - 1
    alone = _by_row(np.log(np.maximum(likely, 1e-300)), firsts)
    best = alone.argmax(axis=0)
    chosen = np.zeros((n, rows))
    chosen[best, np.arange(rows)] = 1
    words = np.diff(firsts)
    penalty = LANGUAGE_PENALTY * np.log(np.maximum(words, 2))
    score = alone.max(axis=0)
    # No mixture beats a likelihood of one per word, so most rows need no more than their best language.
    mixed = np.flatnonzero((-score > penalty) & (words > 1))
    if n == 1 or not len(mixed):
        return chosen
    keep = np.zeros(rows, bool)
    keep[mixed] = True
    likely = likely[:, np.repeat(keep, words)]
    firsts = np.concatenate([[0], np.cumsum(words[mixed])])
    shares, _ = _fit_mixture(likely, firsts, np.ones((n, len(mixed))))
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    top = score[mixed]
    for size in range(2, n + 1):
        shares, fit = _fit_mixture(likely, firsts, (rank < size).astype(float))
        value = fit - (size - 1) * penalty[mixed]
        better = value > top
        top = np.where(better, value, top)
        chosen[:, mixed[better]] = shares[:, better]
    return chosen


def _predict(model: LanguageModel):
    weights = model.weights.astype(np.float32)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                codes, heads, firsts = _trigrams(part)
                rows = len(firsts) - 1
                best, share = np.full(rows, len(names) - 1), np.zeros(rows)
                if len(heads) and len(model.languages):
                    logs = np.stack([np.add.reduceat(w[codes], heads) for w in weights]).astype(np.float64)
                    shares = language_mixtures(np.exp(logs - logs.max(axis=0)), firsts)
                    some = np.diff(firsts) > 0
                    best[some] = shares.argmax(axis=0)[some]
                    share[some] = np.clip(shares.max(axis=0)[some], 0, 1)
                rest = [c.slice(part.first, rows) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(names[best].tolist(), pa.string()), pa.array(share)],
                    [*batch.schema.names[1:], "lang_pred", "score"],
                )

    return run


def predict_languages(documents: DataFrame, model: LanguageModel, *carried: str) -> DataFrame:
    """The carried columns of ``documents`` with ``lang_pred`` and ``score``, from ``text`` alone.

    ``score`` is the predicted language's share of the document, 0 to 1. A text
    that is null or has no letters, or a model that learned nothing, gives
    ``und`` with score 0. Letters of a script that no learned language has speak
    for none, so such a text gets the first language with an equal share. The
    smaller name wins a tie. Repeated rows all come back, an empty table gives an
    empty one, and a long text is one row of a batch like any other.
    """
    text = F.col("text").cast("string")
    read = documents.select(text.alias("text to read"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has letters"), *carried)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    found = read.transform(map_batches, _predict(model), f"{kept}, lang_pred string, score double")
    if not model.languages:
        return found.drop("has letters")
    strange = F.col("lang_pred") == UNKNOWN
    language = F.when(~F.col("has letters"), UNKNOWN).when(strange, model.languages[0]).otherwise(F.col("lang_pred"))
    share = F.when(~F.col("has letters"), 0.0).when(strange, 1 / len(model.languages)).otherwise(F.col("score"))
    return found.select(*[f"`{c}`" for c in carried], language.alias("lang_pred"), share.alias("score"))
