"""A manifest of a dataset that proves each record: a hash tree over every group of records and over the groups.

The records of a group, such as a source, are the leaves of a tree in the order
of their keys. Every 16 consecutive nodes have one parent, the hash of their
digests, until one node is left, the group's *subroot*. The subroots, in the
order of their groups, are the leaves of one more tree, whose last node is the
*root*. A digest is the lower-case hex SHA-256 of text.

The tree is persistent: a record that changed makes a new version, which shares
all untouched nodes and copies only the nodes on the way from its leaf to the
root. Trees are worked on in aligned blocks of 16³ nodes. A task builds the
levels inside a block and hands on one node. The nodes of all blocks form the next,
much smaller table, and so on. On the way back each block learns what lies beside
its path further up, so its task can finish the versions of its records. A group
of any size is spread over as many tasks as it has blocks, and the driver sees
one number per partition and the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.running_totals import with_start
from marketlens.llm.storage import map_batches, materialize

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK_NODES = FANOUT**BLOCK_LEVELS

_NODE = "tree long, place long, size long, digest string"
#: ``beside`` holds, level by level, the digests left and right of a node's path to the root.
_PATH = "tree long, place long, digest string, subroot string, beside array<string>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values: each ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, level by level from its leaves; ``size`` counts the leaves of its whole tree."""
    levels = [digests]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _beside(levels: list[list[str]], place: int) -> list[str]:
    """The digests left and right of the path from a leaf of a block to its top, joined, level by level."""
    out = []
    for level in levels[:-1]:
        run = place - place % FANOUT
        out += ["".join(level[run:place]), "".join(level[place + 1 : run + FANOUT])]
        place //= FANOUT
    return out


def _copied(digest: str, beside: list[str]) -> list[str]:
    """The nodes that a version with another leaf copies: the leaf and its ancestors."""
    version = [digest]
    for left, right in zip(beside[::2], beside[1::2], strict=True):
        version.append(_hash(left + version[-1] + right))
    return version


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another; they arrive in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=lambda row: (row["tree"], row["block"])):
        yield list(block)


def _table(rows: list[dict], like: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(like.items())))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    like = {"tree": pa.int64(), "place": pa.int64(), "size": pa.int64(), "digest": pa.string()}
    for block in _blocks(batches):
        tree, place, size = (block[0][c] for c in ("tree", "block", "size"))
        top = _levels([node["digest"] for node in block], size)[-1][0]
        yield _table([{"tree": tree, "place": place, "size": -(-size // BLOCK_NODES), "digest": top}], like)


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    like = {"tree": pa.int64(), "place": pa.int64(), "digest": pa.string(), "subroot": pa.string(), "beside": pa.list_(pa.string())}
    for above, *block in _blocks(batches):
        levels = _levels([node["digest"] for node in block], block[0]["size"])
        yield _table([node | {"subroot": above["subroot"], "beside": _beside(levels, k) + above["beside"]} for k, node in enumerate(block)], like)


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    like = {"key": pa.string(), "leaf": pa.string(), "subroot": pa.string(), "proof_sha256": pa.string(), "version": pa.list_(pa.string())}
    for above, *block in _blocks(batches):
        levels = _levels([node["digest"] for node in block], block[0]["size"])
        proofs = []
        for k, node in enumerate(block):
            beside = _beside(levels, k) + above["beside"]
            copied = _copied(node["present"], beside)
            proofs.append({"key": node["key"], "leaf": node["digest"], "subroot": above["subroot"], "proof_sha256": _hash("".join(beside)), "version": copied})
        yield _table(proofs, like)


def _by_block(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Nodes dealt out by block, in order; each block is led by its row of ``above``, if given."""
    rows = nodes.withColumn("block", F.expr(f"place div {BLOCK_NODES}"))
    if above is not None:
        lead = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "beside")
        rows = rows.unionByName(lead, allowMissingColumns=True)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every third level, from the leaves up to the one node that is left of each tree."""
    stages = [nodes]
    while len(stages) == 1 or not stages[-1].where("size > 1").isEmpty():
        stages.append(materialize(_by_block(stages[-1].select("tree", "place", "size", "digest")).transform(map_batches, _fold, _NODE)))
    return stages


def _path_to(nodes: DataFrame, above: DataFrame) -> DataFrame:
    return materialize(_by_block(nodes, above).transform(map_batches, _descend, _PATH))


def prove_records(records: DataFrame, key: str, group: str, leaf: Column, present: Column | None = None) -> DataFrame:
    """The place of every record in the manifest, and the version of it that its present state makes.

    ``leaf`` is the digest of a record as the manifest has it, ``present`` that of
    its state now (by default the same); see :func:`record_digest`. The result has
    a row for each record: the key, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (hash of all digests beside its way to the root, level by
    level and from left to right), ``version`` (the nodes that its version copies,
    from the leaf to the version's root), ``folded_root`` (that root) and
    ``verified`` (whether it equals ``root``).

    Groups follow each other by UTF-8 bytes, a null group first. A null key comes
    first in its group. Records that share a key are leaves of their own, in the
    order of their digests. An empty table gives an empty result. Texts are hashed
    in place and never moved, however long.
    """
    state = records.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), (leaf if present is None else present).alias("present"), F.lit(1).alias("one")
    )
    order = ["group", "key", "digest", "present"]
    placed = with_start(materialize(state), order, "one", "row")
    groups = placed.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size"), F.lit(1).alias("one"))
    numbered = with_start(groups, ["group"], "one", "tree").withColumnRenamed("group", "of_group")
    leaves = materialize(
        placed.join(numbered, F.col("group").eqNullSafe(F.col("of_group"))).select(
            "tree", (F.col("row") - F.col("first")).alias("place"), "size", "digest", "present", F.col("key").cast("string").alias("key")
        )
    )

    stages = _climb(leaves)
    subroots = stages[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")
    tops = _climb(subroots.withColumn("size", F.lit(subroots.count())))
    top = tops[-1].first()
    paths = tops[-1].select("tree", "place", "digest", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("beside"))
    for nodes in reversed(tops[:-1]):
        paths = _path_to(nodes, paths)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", F.col("digest").alias("subroot"), "beside")
    for nodes in reversed(stages[1:-1]):
        paths = _path_to(nodes, paths)

    proofs = _by_block(leaves, paths).transform(map_batches, _prove, "key string, leaf string, subroot string, proof_sha256 string, version array<string>")
    folded = F.element_at("version", -1)
    root = F.lit(top.digest if top else None).cast("string")
    return proofs.select(
        F.col("key").cast(records.schema[key].dataType).alias(key),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof_sha256",
        "version",
        folded.alias("folded_root"),
        (folded == root).alias("verified"),
    )


def prove_documents(documents: DataFrame, text: Column | None = None) -> DataFrame:
    """:func:`prove_records` for documents by source; ``text`` is their text now, if it may have changed."""
    columns = ("doc_id", "source", "lang", "n_chars")
    return prove_records(
        documents, "doc_id", "source", record_digest(*columns, "text"), None if text is None else record_digest(*columns, text)
    )
