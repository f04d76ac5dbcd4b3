"""Toxic spans by a linear-chain conditional random field, summed up to document scores.

Only documents are labelled. Token labels follow from them: a token of a toxic
document is toxic when its word, or the beginning of it, is many times more
frequent in toxic documents than in clean ones. On these tokens a chain of two
states learns the weight of each word and word beginning and how states follow
each other. Forward and backward messages give each token's chance of being
toxic in its context; a logistic curve turns their sum, highest value and number
into the score of the document.

The model is fitted on a bounded sample of labelled documents. Every document is
scored from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columnar import LETTERS, TextSlice, mix, text_slices, words
from marketlens.llm.sampling import draw_limit
from marketlens.llm.storage import map_batches

SAMPLE_DOCUMENTS = 6000
SAMPLE_CHARACTERS = 20_000
BUCKETS = 1 << 18
PREFIX_BYTES = (4, 5, 6, 8)
SEGMENT_TOKENS = 128
FIT_TURNS = 40

#: How many times more frequent in toxic documents a word or beginning must be to mark its tokens.
MARK_RATIO = 10.0


class Tokens(NamedTuple):
    """Feature buckets of each token (one column per feature), first byte of each, and each row's range."""

    features: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def tokens(part: TextSlice) -> Tokens:
    """Runs of letters, each with a bucket for the word and for each of its beginnings."""
    found = words(part, LETTERS)
    features = np.zeros((len(found.hashes), 1 + len(PREFIX_BYTES)), np.int64)
    features[:, 0] = found.hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
    running = np.zeros(len(found.hashes), np.uint64)
    open_words = np.ones(len(found.hashes), bool)
    limit = np.append(part.offsets[1:], 0)[np.repeat(np.arange(len(part.offsets) - 1), np.diff(found.bounds))]
    for k in range(max(PREFIX_BYTES)):
        at = found.starts + k
        open_words &= at < limit
        value = LETTERS[part.data[np.minimum(at, len(part.data) - 1)]] if len(at) else running
        open_words &= value != 0
        running = running * np.uint64(0x9E3779B97F4A7C15) + value
        if k + 1 in PREFIX_BYTES:
            bucket = mix(running + np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1)
            features[:, 1 + PREFIX_BYTES.index(k + 1)] = np.where(open_words, bucket, 0)
    return Tokens(features, found.starts, found.bounds)


def forward_odds(weight: np.ndarray, bounds: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Odds of the toxic state at each token given the tokens up to it.

    ``weight`` holds each token's factor for the toxic state, ``follow[i, j]``
    the factor of state j after state i; chains start clean. Long rows are cut
    into segments whose transfer matrices are worked out side by side.
    """
    lengths = np.diff(bounds)
    pieces = -(-lengths // SEGMENT_TOKENS)
    row = np.repeat(np.arange(len(lengths)), pieces)
    first_piece = np.cumsum(pieces) - pieces
    nth = np.arange(len(row)) - first_piece[row]
    start = bounds[:-1][row] + nth * SEGMENT_TOKENS
    size = np.minimum(SEGMENT_TOKENS, bounds[1:][row] - start)
    order = np.argsort(-size, kind="stable")
    start, longest = start[order], int(size.max(initial=0))
    active = [int(n) for n in np.searchsorted(-size[order], -np.arange(longest), side="left")]

    carry = np.tile(np.eye(2), (len(row), 1, 1))
    for t in range(longest):
        k = active[t]
        step = (carry[:k].reshape(-1, 2) @ follow).reshape(-1, 2, 2)
        step[:, :, 1] *= weight[start[:k] + t, None]
        carry[:k] = step / step.sum(axis=(1, 2), keepdims=True)
    moved = np.empty_like(carry)
    moved[order] = carry
    entry = np.zeros((len(row), 2))
    state = np.tile([1.0, 0.0], (len(lengths), 1))
    for turn in range(int(pieces.max(initial=0))):
        rows = np.flatnonzero(pieces > turn)
        at = first_piece[rows] + turn
        entry[at] = state[rows]
        ahead = np.einsum("ri,rij->rj", state[rows], moved[at])
        state[rows] = ahead / ahead.sum(axis=1, keepdims=True)

    odds = np.zeros(len(weight))
    before = (entry[:, 1] / np.maximum(entry[:, 0], 1e-300))[order]
    for t in range(longest):
        k = active[t]
        at = start[:k] + t
        before[:k] = weight[at] * (follow[0, 1] + follow[1, 1] * before[:k]) / (follow[0, 0] + follow[1, 0] * before[:k])
        odds[at] = before[:k]
    return odds


def _both_ways(weight: np.ndarray, bounds: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds given the tokens up to each token, and given the tokens from it on."""
    turned = (bounds[-1] - bounds)[::-1]
    return forward_odds(weight, bounds, follow), forward_odds(weight[::-1], turned, follow.T)[::-1]


def marginals(weight: np.ndarray, bounds: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Chance of the toxic state at each token given its whole row."""
    ahead, back = _both_ways(weight, bounds, follow)
    odds = ahead * back / weight
    return odds / (1 + odds)


class ToxicityModel(NamedTuple):
    """Weight of each feature bucket, the bias, log factors between states, and the document curve."""

    weights: np.ndarray
    bias: float
    follow: np.ndarray
    curve: np.ndarray


def _unary(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(model.weights[features].sum(axis=1) + model.bias, -30, 30))


def _summary(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row what the document curve looks at: constant, toxic tokens, their share, the highest chance."""
    lengths = np.diff(bounds)
    total, top = np.zeros(len(lengths)), np.zeros(len(lengths))
    some = np.flatnonzero(lengths)
    if len(some):
        total[some] = np.add.reduceat(chance, bounds[some])
        top[some] = np.maximum.reduceat(chance, bounds[some])
    share = 100 * total / np.maximum(lengths, 20)
    return np.column_stack([np.ones(len(lengths)), np.log1p(total), np.log1p(share), top])


class Sample(NamedTuple):
    """Feature buckets of each different word, the word of each token, and each row's range of tokens."""

    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def _sample(column: pa.Array) -> Sample:
    """The tokens of a text column, with features once a word, as a word comes up many times."""
    factors = mix(np.arange(1, 2 + len(PREFIX_BYTES), dtype=np.uint64)) | np.uint64(1)
    keys, names, features, lengths = [], [], [], []
    for part in text_slices(column):
        found = tokens(part)
        key = (found.features.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
        name, first = np.unique(key, return_index=True)
        keys.append(key)
        names.append(name)
        features.append(found.features[first])
        lengths.append(np.diff(found.bounds))
    name, first = np.unique(np.concatenate(names), return_index=True)
    return Sample(np.concatenate(features)[first], np.searchsorted(name, np.concatenate(keys)), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]))


def _mark(sample: Sample, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic documents that stand out by word or beginning."""
    counts, rate = [], []
    for side in (False, True):
        times = np.bincount(sample.words[toxic == side], minlength=len(sample.features))
        counts.append(np.bincount(sample.features.ravel(), np.repeat(times, sample.features.shape[1]), minlength=BUCKETS))
        rate.append((counts[-1] + 0.5) / max(1, times.sum()))
    stands_out = (rate[1] > MARK_RATIO * rate[0]) & (counts[1] >= 4)
    stands_out[0] = False
    return toxic & stands_out[sample.features].any(axis=1)[sample.words]


def _fit_chain(sample: Sample, marked: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the marked tokens by adaptive gradient steps."""
    bounds = sample.bounds
    used, codes = np.unique(sample.features, return_inverse=True)
    codes = codes.reshape(sample.features.shape)
    weights, bias, follow = np.zeros(len(used)), -4.0, np.zeros((2, 2))
    past = [np.full(len(used), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    # Each row's chain begins and ends in a clean state, so a step leads into every token and one out of the last.
    first = np.zeros(len(marked), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.where(first, False, np.roll(marked, 1))
    seen = np.array([[(~before & ~marked).sum(), (~before & marked).sum()], [(before & ~marked).sum(), (before & marked).sum()]], float)
    for _ in range(FIT_TURNS):
        weight = np.exp(np.clip(weights[codes].sum(axis=1) + bias, -30, 30))[sample.words]
        factors = np.exp(follow)
        ahead, back = _both_ways(weight, bounds, factors)
        chance = ahead * back / weight
        miss = chance / (1 + chance) - marked
        prior = np.where(first, 0.0, np.roll(ahead, 1))
        total = factors[0, 0] + factors[0, 1] * back + prior * (factors[1, 0] + factors[1, 1] * back)
        into = factors * [[(1 / total).sum(), (back / total).sum()], [(prior / total).sum(), (prior * back / total).sum()]]
        per_word = np.bincount(sample.words, miss, minlength=len(codes))
        steps = [
            np.bincount(codes.ravel(), np.repeat(per_word, codes.shape[1]), minlength=len(used)) + 0.1 * weights,
            miss.sum(),
            into - seen + 0.1 * follow,
        ]
        past = [p + s * s for p, s in zip(past, steps, strict=True)]
        weights = weights - 0.5 * steps[0] / np.sqrt(past[0])
        bias = bias - 0.2 * steps[1] / np.sqrt(past[1])
        follow = follow - 0.2 * steps[2] / np.sqrt(past[2])
    table = np.zeros(BUCKETS)
    table[used] = weights
    table[0] = 0.0
    return ToxicityModel(table, float(bias), np.exp(follow), np.zeros(4))


def _fit_curve(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    curve = np.zeros(seen.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(seen @ curve, -30, 30)))
        slope = seen.T @ (chance - labels) + 0.1 * curve
        bend = (seen * (chance * (1 - chance))[:, None]).T @ seen + 0.1 * np.eye(len(curve))
        curve = curve - np.linalg.solve(bend, slope)
    return curve


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic); at most ``sample`` texts go to the driver.

    The sample is the same in every run: the labelled texts with the smallest
    hashes, each once, among texts of up to 20,000 characters. Rows with a null
    text or label are left out. Without both labels the model scores every text
    alike.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= SAMPLE_CHARACTERS)
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    hashes = texts.select("doc_id", F.xxhash64("text").alias("hash")).join(marks, "doc_id").select("hash")
    near = texts.where(F.xxhash64("text") <= draw_limit(hashes, sample)).join(marks, "doc_id").select("text", "toxic").distinct()
    drawn = near.orderBy(F.xxhash64("text"), "toxic").limit(sample).toArrow().combine_chunks()
    toxic = drawn.column("toxic").to_numpy().astype(bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    flat = ToxicityModel(np.zeros(BUCKETS), -4.0, np.ones((2, 2)), np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0]))
    if toxic.all() or not toxic.any():
        return flat
    found = _sample(drawn.column("text").chunk(0))
    if not len(found.words):
        return flat
    model = _fit_chain(found, _mark(found, np.repeat(toxic, np.diff(found.bounds))))
    chance = marginals(_unary(model, found.features)[found.words], found.bounds, model.follow)
    return model._replace(curve=_fit_curve(_summary(chance, found.bounds), toxic.astype(float)))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                n = part.last - part.first
                found = tokens(part)
                chance = marginals(_unary(model, found.features), found.bounds, model.follow)
                score = 1 / (1 + np.exp(-np.clip(_summary(chance, found.bounds) @ model.curve, -30, 30)))
                toxic = np.flatnonzero(chance >= 0.5)
                per_row = np.searchsorted(toxic, found.bounds).astype(np.int32)
                row = np.searchsorted(found.bounds, toxic, side="right") - 1
                offsets = pa.ListArray.from_arrays(pa.array(per_row), pa.array(found.starts[toxic] - part.offsets[row]))
                rest = [c.slice(part.first, n) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(score), pa.array((score >= 0.5).astype(np.int32)), offsets],
                    [*batch.schema.names[1:], "score", "predicted", "toxic_offsets"],
                )

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, *carried: str) -> DataFrame:
    """The carried columns of ``documents`` with ``score``, ``predicted`` and ``toxic_offsets``, from ``text`` alone.

    ``toxic_offsets`` holds the first UTF-8 byte of each token that is more
    likely toxic than not. A null text scores as an empty one, and repeated rows
    all come back.
    """
    read = documents.select(F.col("text").cast("string"), *carried)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    return read.transform(map_batches, _score(model), f"{kept}, score double, predicted int, toxic_offsets array<long>")
