"""Running totals over a whole table without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize


def with_start(frame: DataFrame, order: list[str], size: str, start: str = "start") -> DataFrame:
    """``frame`` with the sum of ``size`` over all rows before each row, in the given order.

    Rows are dealt out by ranges of the order columns, whatever their
    distribution, so one value with many rows is still split if a further order
    column tells its rows apart. The driver gets one sum per partition. Null
    sizes count as 0, and rows that are equal in every order column come in any
    order.
    """
    spark = frame.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = materialize(frame.repartitionByRange(ranges, *order).sortWithinPartitions(*order))
    sums = kept.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(size).alias("total")).orderBy("part").collect()
    before, total = {}, 0
    for row in sums:
        before[row.part] = total
        total += row.total or 0

    at = frame.columns.index(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            sizes = batch.column(at).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            ends = reached + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes)], [*batch.schema.names, start])
            reached = int(ends[-1]) if len(ends) else reached

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    return kept.mapInArrow(run, f"{columns}, `{start}` long")
