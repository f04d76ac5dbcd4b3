"""Intermediate results in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``. A session without that
setting, such as a notebook on one machine, gets a new temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows that travel to Python at once. Texts are long, so Spark's default of 10,000 takes much memory.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder's path, as an URI where the setting holds one."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="marketlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other run uses; nothing is created yet."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once, and keep it where it outlives lost executors."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def map_batches(frame: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with small batches; lowers the session's batch size where it is larger.

    Python workers outlive their tasks, so each task gives back the memory that Arrow no longer uses.
    """
    spark = frame.sparkSession
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)
