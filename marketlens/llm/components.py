"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize


def union_find(pairs) -> dict[int, int]:
    """Smallest reachable id of every id in the pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by stars around the smallest id."""
    for batch in batches:
        found = union_find(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        stars = [(a, b) for a, b in found.items() if a != b]
        if stars:
            high, low = zip(*stars, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every id to its smallest neighbour."""
    turned = links.select(F.col("low").alias("id"), F.col("high").alias("near"))
    own = links.select(F.col("high").alias("id"), F.col("low").alias("near"))
    if larger:
        around = own.unionByName(turned)
        least = around.groupBy("id").agg(F.min("near").alias("near_least"))
        tied = around.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.least("id", "near_least").alias("low"))
    else:
        least = own.groupBy("id").agg(F.min("near").alias("near_least"))
        tied = own.join(least, "id").select(F.col("near").alias("high"), F.col("near_least").alias("low"))
        tied = tied.unionByName(least.select(F.col("id").alias("high"), F.col("near_least").alias("low")))
    return tied.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links``, whose first two columns hold linked ids.

    ``component`` is the smallest id that can be reached. Each task first joins
    its own links by union-find; then all links are turned into stars around
    ever smaller ids until nothing changes. No task or driver holds a whole
    component, and a chain of n links takes about log(n) turns. Links with a
    null end are no links; an id linked with itself alone is left out.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).cast("long"), F.col(b).cast("long")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current = materialize(links.mapInArrow(_contract, "high long, low long"))
    state = None
    while True:
        current = materialize(_star(_star(current, larger=True), larger=False))
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        state = seen
