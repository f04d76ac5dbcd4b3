"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents form one long sequence of words, cut into blocks. The
mix is a list of slots, one block each, dealt out over output shards. How many
slots of a shard go to each source is a multinomial draw, made without
replacement from what the sources are due, so the totals hold exactly. The slots
of a source run through its blocks in the order of a pseudorandom permutation;
a source that is due more than it has runs through them once more. Slots and
blocks are then joined by block number.

The number of sources is bounded by the mixing recipe, so per-source figures may
pass through the driver. Nothing that grows with documents does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columnar import text_slices, words
from marketlens.llm.running_totals import with_start
from marketlens.llm.storage import map_batches, materialize

BLOCK_WORDS = 256
SHARD_SLOTS = 1 << 15
MOST_PASSES = 2
SEED = 20


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the rest share what is left over."""
    given = [0.0] * len(sizes)
    left = [k for k in range(len(sizes)) if sizes[k] > 0 and weights[k] > 0]
    while left:
        rate = (total - sum(given)) / sum(weights[k] for k in left)
        full = [k for k in left if rate * weights[k] > most * sizes[k]]
        for k in full or left:
            given[k] = float(most * sizes[k]) if full else rate * weights[k]
        left = [k for k in left if k not in full] if full else []
    return given


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutations of 0 .. size-1, one for each key, evaluated at ``index``.

    Four rounds of a balanced Feistel network permute the next power of four;
    values beyond ``size`` are permuted again until they fall inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(words(part).bounds) for part in text_slices(batch.column(0))]
        sizes = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sizes.astype(np.int64))], [*batch.schema.names[1:], "size"])


def document_sizes(documents: DataFrame, *carried: str) -> DataFrame:
    """The carried columns of ``documents`` and ``size``, the number of words in its text (null: 0)."""
    read = documents.select(F.col("text").cast("string"), *carried)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    return read.transform(map_batches, _count_words, f"{kept}, size long")


def _text_key() -> Column:
    """A digest of id and text; rows that agree in it are copies."""
    return F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), F.col("text").cast("string")).cast("binary"))


class Mix:
    """A drawn mix: what each source is due, and which block fills each slot.

    ``recipe`` has a row for each source: its number in the mix, size, target
    and blocks. ``placed`` has a row for each document: its size and where it
    starts in its source's sequence. ``slots`` has a row for each slot: its
    output shard, source and block.
    """

    def __init__(self, recipe: DataFrame, placed: DataFrame, slots: DataFrame):
        self.recipe, self.placed, self.slots = recipe, placed, slots

    def pieces(self) -> DataFrame:
        """Which words of each document fall into each block, and how often the mix takes the block."""
        first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
        spread = self.placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        begin = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start"))
        end = F.least(F.col("size"), (F.col("block") + 1) * BLOCK_WORDS - F.col("start"))
        spread = spread.withColumn("first_word", begin.cast("long")).withColumn("end_word", end.cast("long"))
        drawn = self.slots.groupBy("number", "block").agg(F.count("*").alias("times"))
        return spread.join(drawn, ["number", "block"]).select("row", "text_key", "first_word", "end_word", "times")


def _draw(due: np.ndarray, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slots per source for one shard after another; together they use up ``due``."""
    random, left, shard = np.random.default_rng(seed), due.copy(), 0
    while left.sum():
        take = min(SHARD_SLOTS, int(left.sum()))
        counts = random.multivariate_hypergeometric(left, take, method="marginals") if take < left.sum() else left.copy()
        yield shard, counts
        left, shard = left - counts, shard + 1


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the slot numbers of each source into block numbers."""
    for batch in batches:
        shard, number, nth, blocks, key = (batch.column(c) for c in ("shard", "number", "nth", "blocks", "key"))
        size = blocks.to_numpy()
        turn, at = np.divmod(nth.to_numpy(), np.maximum(size, 1))
        keys = key.to_numpy().astype(np.uint64) + turn.astype(np.uint64) * np.uint64(0x1000003)
        yield pa.RecordBatch.from_arrays([shard, number, pa.array(permuted(at, size, keys))], ["shard", "number", "block"])


def mix_sources(documents: DataFrame, weights: Sequence[float], ratio: float, seed: int = SEED) -> Mix:
    """Draw a mix of ``ratio`` times the words of ``documents`` (doc_id, text, source).

    Sources in code-point order, null last, take ``weights`` in turn, from the
    start again when they run out. No source is taken more than twice. Reruns
    draw the same mix. Texts without words take no part; an empty table gives
    an empty mix. Repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    named = documents.select("doc_id", F.col("source").cast("string").alias("source"), "text").withColumn("text_key", _text_key())
    sized = materialize(document_sizes(named, "doc_id", "source", "text_key"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [int(r.source_size) for r in sources]
    shares = [weights[k % len(weights)] for k in range(len(sources))]
    goal = targets(sizes, shares, ratio * sum(sizes))
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    # Blocks are full but for a source's last one, so whole passes count in blocks and the rest by words.
    due = np.array([min(MOST_PASSES * n, round(want / size * n)) if size else 0 for want, size, n in zip(goal, sizes, blocks, strict=True)], np.int64)
    recipe = spark.createDataFrame(
        [(k, r.source, sizes[k], goal[k], blocks[k]) for k, r in enumerate(sources)],
        "number int, source string, source_size long, target double, blocks long",
    )

    numbered = sized.join(F.broadcast(recipe.select("number", "source")), sized.source.eqNullSafe(recipe.source)).select("number", "doc_id", "text_key", "size")
    starts = with_start(numbered, ["number", "doc_id", "text_key"], "size", "reached")
    ahead = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    placed = starts.withColumn("start", F.col("reached") - _constant(ahead, "number")).withColumn("row", F.monotonically_increasing_id())
    placed = materialize(placed.select("row", "doc_id", "text_key", "number", "size", "start"))

    draws, begun = [], np.zeros(len(sources), np.int64)
    for shard, counts in _draw(due, seed):
        draws += [(shard, k, int(begun[k]), int(counts[k]), blocks[k], seed + 7919 * k) for k in np.flatnonzero(counts).tolist()]
        begun += counts
    plan = spark.createDataFrame(draws, "shard int, number int, begun long, n long, blocks long, key long")
    nth = F.explode(F.sequence(F.col("begun"), F.col("begun") + F.col("n") - 1))
    slots = plan.select("shard", "number", "blocks", "key", nth.alias("nth")).transform(map_batches, _fill, "shard int, number int, block long")
    return Mix(recipe, placed, slots)


def _constant(values: list[int], index: str) -> Column:
    """The value for each row's source number, as a constant array."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(index) + 1)


def taken_words(mix: Mix) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; ``taken`` counts repeats."""
    taken = mix.pieces().groupBy("row").agg(F.sum((F.col("end_word") - F.col("first_word")) * F.col("times")).alias("taken"))
    found = mix.placed.join(taken, "row", "left").join(F.broadcast(mix.recipe), "number")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the taken words out of each text; neighbouring pieces stay one text."""
    for batch in batches:
        column, ranges = batch.column(0), batch.column(1).to_pylist()
        for part in text_slices(column):
            found = words(part)
            data, texts = part.data.tobytes(), []
            for k, taken in enumerate(ranges[part.first : part.last]):
                first, last = found.bounds[k], found.bounds[k + 1]
                if taken == [{"first_word": 0, "end_word": last - first}]:
                    texts.append(data[part.offsets[k] : part.offsets[k + 1]])
                    continue
                edges = np.append(found.starts[first:last], part.offsets[k + 1])
                texts.append(b"\n".join(data[edges[r["first_word"]] : edges[r["end_word"]]].rstrip() for r in taken))
            whole = pa.array(texts, pa.binary()).cast(pa.string())
            rest = [c.slice(part.first, part.last - part.first) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*rest, whole], [*batch.schema.names[2:], "taken text"])


def _joined_ranges() -> Column:
    """Merge pieces that follow each other, in order."""
    return F.expr(
        """aggregate(array_sort(pieces), cast(array() as array<struct<first_word: bigint, end_word: bigint>>), (done, piece) ->
            if(size(done) > 0 and element_at(done, -1).end_word = piece.first_word,
               concat(slice(done, 1, size(done) - 1), array(named_struct('first_word', element_at(done, -1).first_word, 'end_word', piece.end_word))),
               concat(done, array(piece))))"""
    )


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The mix as documents, with all columns of ``documents``, which the mix was drawn from.

    ``text`` holds the words that the mix takes, and ``n_chars`` counts them. A
    document whose words are taken twice comes back as two rows. Documents that
    the mix does not take are left out.
    """
    passes = mix.pieces().withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    taken = passes.groupBy("row", "turn", "text_key").agg(F.collect_list(F.struct("first_word", "end_word")).alias("pieces"))
    # Names with spaces, so that columns of the documents can have any plain name.
    taken = taken.select(F.col("text_key").alias("key of text"), _joined_ranges().alias("ranges of text"))
    rest = [c for c in documents.columns if c not in ("text", "n_chars")]
    source = documents.withColumn("key of text", _text_key()).dropDuplicates(["key of text"])
    read = source.join(taken, "key of text").select("text", "ranges of text", *rest)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[2:])
    cut = read.transform(map_batches, _cut, f"{kept}, `taken text` string")
    out = cut.withColumnRenamed("taken text", "text")
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*documents.columns)
