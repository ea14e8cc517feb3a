"""Layer and serving sinks for the streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def layer_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
               name: str | None = None) -> StreamingQuery:
    """Append a layer to a table at ``path`` with its own checkpoint.

    The file sink records every committed micro-batch in its own log, so a batch that is
    re-run after a restart is not appended twice. ``fmt='delta'`` works where the Delta
    connector is installed.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def serving_sink(stream: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                 trigger: dict | None = None, name: str | None = None,
                 replace_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Load every micro-batch into the serving target with ``foreachBatch``.

    File targets are written per batch into ``<target>/batch_id=<id>`` with overwrite, so
    a batch retried after a failure replaces its own earlier rows instead of adding them
    again; a Delta table replaces the rows of that ``batch_id`` in one transaction. For any
    other target (a warehouse table, JDBC) the caller passes
    ``replace_batch(rows, batch_id)``, which writes rows that carry their ``batch_id``
    after deleting those already there with the same one. Without it such targets are
    appended to and a retried batch repeats its rows.
    """
    opts = dict(options or {})
    file_formats = {"parquet", "orc", "json", "csv", "avro", "text"}

    def load(batch: DataFrame, batch_id: int) -> None:
        if replace_batch is not None:
            replace_batch(batch.withColumn("batch_id", F.lit(batch_id)), batch_id)
        elif fmt in file_formats:
            batch.write.format(fmt).options(**opts).mode("overwrite").save(f"{target.rstrip('/')}/batch_id={batch_id}")
        elif fmt == "delta":
            rows = batch.withColumn("batch_id", F.lit(batch_id)).write.format(fmt).partitionBy("batch_id").options(**opts)
            rows.mode("overwrite").option("replaceWhere", f"batch_id = {batch_id}").save(target)
        else:
            batch.withColumn("batch_id", F.lit(batch_id)).write.format(fmt).options(**opts).mode("append").save()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
