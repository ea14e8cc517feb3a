"""The vital-sign message feed: reading it as a stream and publishing records to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.spec import MESSAGE_SCHEMA, WIRE_FIELDS

# Wire formats: ISO 8601 in UTC with microseconds and offset, ISO dates.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
WIRE_DATE_FORMAT = "yyyy-MM-dd"


def stream_source(spark: SparkSession, fmt: str, path_or_options: str | dict, options: dict | None = None) -> DataFrame:
    """Subscribe to the feed as a streaming DataFrame with broker record columns.

    ``fmt='kafka'`` takes broker options (``subscribe``, ``kafka.bootstrap.servers``,
    ``startingOffsets``...). File formats read recorded broker records (key, value,
    topic, partition, offset, timestamp, timestampType) from a folder or one file,
    oldest first; ``maxFilesPerTrigger`` bounds a micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.update(path_or_options if isinstance(path_or_options, dict) else {})
        return spark.readStream.format("kafka").options(**opts).load()
    path = str(path_or_options)
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**opts)
    if is_single_file(spark, path):
        # A single recorded file: stream its folder, filtered to that file name.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether the file system holds a file, not a folder, at ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and not files.getFileStatus(target).isDirectory()


def wire_json(records: DataFrame) -> DataFrame:
    """One unkeyed message per record: ``value`` is the UTF-8 JSON object of the wire
    fields, timestamps in ISO 8601 UTC, dates as YYYY-MM-DD, numbers as JSON numbers and
    null fields left out."""
    payload = F.to_json(
        F.struct(*[F.col(f) for f in WIRE_FIELDS]),
        {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "dateFormat": WIRE_DATE_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    return records.select(F.lit(None).cast("binary").alias("key"), F.encode(payload, "UTF-8").alias("value"))


def publish_json(records: DataFrame, fmt: str, target: str | None = None, options: dict | None = None,
                 checkpoint: str | None = None):
    """Publish records as wire messages to a topic (``fmt='kafka'``, with ``topic`` in
    options) or as JSON-lines text files under ``target``. Works for tables and streams;
    a stream needs ``checkpoint`` and returns its running query."""
    messages = wire_json(records)
    opts = dict(options or {})
    if fmt == "kafka":
        out = messages
    else:
        out = messages.select(F.col("value").cast("string").alias("value"))
        fmt = "text"
    if records.isStreaming:
        writer = out.writeStream.format(fmt).options(**opts).option("checkpointLocation", checkpoint)
        return writer.start(target) if target else writer.start()
    writer = out.write.format(fmt).options(**opts).mode("append")
    return writer.save(target) if target else writer.save()


def read_published_text(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written as JSON-lines text, as binary ``value`` rows."""
    return spark.read.text(folder).select(F.encode(F.col("value"), "UTF-8").alias("value"))
