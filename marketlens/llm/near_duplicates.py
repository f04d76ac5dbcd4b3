"""Groups of near-duplicate documents by SuperMinHash, banding and exact verification.

1. Each text becomes its set of distinct five-word shingles. Texts with equal
   sets form a class, and only the smallest document of a class goes on.
2. SuperMinHash gives each set one value per slot. An element visits the slots
   in an order of its own, and its value in a slot is its rank there plus a
   random fraction. The slots of one element are thus correlated, which lowers
   the variance of the share of equal slots below that of plain MinHash, and a
   text is done as soon as every slot holds a value of an earlier rank.
3. Bands of slots send similar sets to the same buckets. Union-find joins the
   buckets to loose groups, which hold every pair that shares a bucket.
4. Inside each loose group the true overlaps are counted on the full sets.
   Large groups are dealt out as pairs of blocks, so a task holds at most two
   blocks. Only links that span a block's components leave a task, never all
   pairs.
5. Union-find over these links gives the final groups.

A pair at a similarity of 0.85 misses all buckets with a chance below one in a
million; more similar pairs are missed far less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columnar import mix, shingles, text_slices, words
from marketlens.llm.components import connected_components
from marketlens.llm.storage import map_batches, materialize

BANDS = 32
BAND_SLOTS = 6
SLOTS = 193
BLOCK_DOCUMENTS = 1024
LINK_PERCENT = 85

_UNSET = np.iinfo(np.uint64).max


def signatures(rows: np.ndarray, elements: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash values of ``count`` sets; ``rows`` and ``elements`` are (set, element) in set order.

    The prime number of slots makes ``first + rank * step`` a permutation of
    them for every element.
    """
    kept = np.full((count, SLOTS), _UNSET, dtype=np.uint64)
    flat = kept.reshape(-1)
    seed = mix(elements)
    first = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = ((seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        slot = (first + rank * step) % SLOTS
        fraction = mix(seed + np.uint64(rank + 1)) >> np.uint64(8)
        np.minimum.at(flat, rows * SLOTS + slot, (np.uint64(rank) << np.uint64(56)) | fraction)
        open_sets = kept.max(axis=1) >= np.uint64(rank + 1) << np.uint64(56)
        still = open_sets[rows]
        if not still.any():
            break
        if not still.all():
            rows, seed, first, step = rows[still], seed[still], first[still], step[still]
    return kept


def _bands(values: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; equal only where all slots of the band are."""
    used = values[:, : BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), used.shape[:2]).copy()
    for k in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + used[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            n = part.last - part.first
            rows, elements = shingles(words(part))
            sizes = np.bincount(rows, minlength=n)
            totals = np.zeros((2, n), np.uint64)
            np.add.at(totals[0], rows, mix(elements))
            np.add.at(totals[1], rows, mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            bands = _bands(signatures(rows, elements, n)).reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first, n),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(totals[0].view(np.int64)),
                    pa.array(totals[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), pa.array(bands)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its sorted shingle set, eight bytes a shingle."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            n = part.last - part.first
            rows, elements = shingles(words(part))
            bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int64) * 8
            packed = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(elements.tobytes())])
            rest = [batch.column(c).slice(part.first, n) for c in ("doc_id", "loose", "blocks")]
            yield pa.RecordBatch.from_arrays([*rest, packed.cast(pa.binary())], ["doc_id", "loose", "blocks", "shingles"])


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets to their components, found on exact overlaps of all pairs."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    numbers = np.cumsum(shared) - 1
    owners, codes = owners[shared[codes]], numbers[codes[shared[codes]]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((n, n), np.float32)
    width = max(256, min(4096, (1 << 22) // n))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(codes, [low, low + width])
        part = np.zeros((n, width), np.float32)
        part[owners[a:b], codes[a:b] - low] = 1
        common += part @ part.T
    links, left = [], np.ones(n, bool)
    for start in range(n):
        if not left[start]:
            continue
        left[start] = False
        edge = [start]
        while edge:
            at = edge.pop()
            overlap = common[at].astype(np.int64)
            new = np.flatnonzero((100 * overlap >= percent * (sizes[at] + sizes - overlap)) & left)
            left[new] = False
            edge.extend(new.tolist())
            links.extend((int(ids[start]), int(ids[k])) for k in new)
    return links


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def close() -> pa.RecordBatch | None:
            links = link_sets(np.array(ids), sets, percent) if len(ids) > 1 else []
            if not links:
                return None
            a, b = zip(*links, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("loose", "left", "right", "doc_id", "shingles")), strict=True)
            for loose, left, right, doc_id, packed in rows:
                if (loose, left, right) != key:
                    if found := close():
                        yield found
                    key, ids, sets = (loose, left, right), [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(packed, np.uint64))
        if found := close():
            yield found

    return run


def near_duplicate_groups(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Two documents are linked when ``100 * shared >= percent * united`` holds for
    their shingle sets; ``percent`` is 80 or more. ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` marks that document. Texts
    that are null or have no words are linked with nothing. Rows that repeat a
    doc_id are copies of one document and all come back; a null doc_id has no
    component and is kept. Other columns of the input are not read.
    """
    if percent < 80:
        raise ValueError("bands are laid out for similarities of 80 percent and more")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = materialize(documents.transform(map_batches, _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))

    some = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = some.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    heads = firsts.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    loose = connected_components(firsts.join(heads.select("bucket", "head"), "bucket").where("doc_id != head").select("doc_id", "head").distinct())

    loose = materialize(loose)
    sizes = loose.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = loose.join(sizes, "component").select(F.col("id").alias("doc_id"), F.col("component").alias("loose"), "blocks")
    sets = documents.join(members, "doc_id").transform(map_batches, _sets, "doc_id long, loose long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.withColumn("own", block).withColumn("other", other).where("own != other or blocks = 1")
    dealt = dealt.select("loose", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "doc_id", "shingles")
    keys = ["loose", "left", "right"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).transform(map_batches, _verify(percent), "a long, b long")

    # Kept first: two Python functions in one stage would take two Python workers for each task, each with memory of its own.
    groups = connected_components(materialize(links)).select(F.col("id").alias("first_id"), "component")
    placed = classes.join(groups, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component")
    )
    found = sketched.join(placed, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def without_near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of ``documents`` with one document of each near-duplicate group, with all their columns.

    The smallest doc_id of a group stays. Of rows that repeat a doc_id one
    stays, and rows without doc_id all stay.
    """
    found = near_duplicate_groups(documents, percent)
    dropped = found.where("not kept").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*documents.columns).unionByName(documents.where("doc_id is null"))
