"""Ingest CSV files as they land in a folder into a Parquet table.

The file source remembers which files each micro-batch took, and the Parquet
sink commits each batch in its own log, both under the checkpoint folder.  A
stopped job restarted with the same checkpoint therefore resumes exactly after
the last committed batch: no file is read twice and none is skipped, and files
that land late or out of order are taken by the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_status", StringType()),
        StructField("order_purchase_timestamp", TimestampType()),
        StructField("order_approved_at", TimestampType()),
        StructField("order_delivered_carrier_date", TimestampType()),
        StructField("order_delivered_customer_date", TimestampType()),
        StructField("order_estimated_delivery_date", TimestampType()),
    ]
)


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str = "UTC",
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Headered CSV files landing in ``folder``, parsed with a declared schema.

    A file whose header differs from the schema in names or order fails the
    stream, as its values would end up in the wrong columns.

    Spark's file source ignores a file whose modification time is older than
    ``max_file_age`` before the newest file it has seen (7 days by default).  An
    export that lands late but keeps its original timestamp would be skipped
    silently, so the default here accepts files of any age; the source then
    remembers every file it has taken, which is one small entry per file.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", time_zone)
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_file_age: str = "36500d"
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, whatever their timestamps.

    The input of the streaming KPIs; see :func:`csv_stream` for ``max_file_age``.
    """
    return spark.readStream.schema(schema).option("maxFileAge", max_file_age).parquet(folder)


def start_csv_ingest(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    schema: StructType = ORDERS_SCHEMA,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest; ``available_now`` processes what has landed and stops."""
    stream = csv_stream(spark, source_folder, schema, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time or "1 minute")
    )
    return writer.start(table_path)


def read_ingested(spark: SparkSession, table_path: str, schema: StructType = ORDERS_SCHEMA) -> DataFrame:
    """The ingested table as a stream (only committed batches are visible)."""
    return spark.readStream.schema(schema).parquet(table_path)
