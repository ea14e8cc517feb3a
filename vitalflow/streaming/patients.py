"""Tables per patient that follow the scored feed: current status and illness alerts.

Both jobs keep a log of readings, one row per patient and event time, and a result table.
Messages may come late, repeated and in any order, so each micro-batch is merged with the
logged readings it touches. A batch that is retried after a failure finds the tables as
they were before it and writes the same rows again:

- the log has one folder per batch, and a batch reads those of earlier batches only;
- the result table has two slots, and a batch reads the slot of the batch before it and
  overwrites the other. Rows carry their batch, and the latest batch is the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators.ranks import running_sum
from vitalflow.session import checkpointed
from vitalflow.spec import MEASURES, SERVING_SCHEMA
from vitalflow.streaming.tables import current_table, read_or_empty, slot, with_batch

STATUS_VALUES = tuple(f.name for f in SERVING_SCHEMA.fields if f.name not in ("patient_id", "age_group"))
READING_LOG_SCHEMA = "patient_id string, timestamp timestamp, ill int, batch_id long, day date"
ALERT_SCHEMA = "patient_id string, started_at timestamp, last_ill_at timestamp, readings long"

# The latest value known of a field and the time it was measured at.
_SINCE = "since_"
STATUS_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.StringType()), T.StructField("last_seen", T.TimestampType()), T.StructField("readings", T.LongType())]
    + [f for f in SERVING_SCHEMA.fields if f.name in STATUS_VALUES]
    + [T.StructField(_SINCE + name, T.TimestampType()) for name in STATUS_VALUES]
)


def _log_readings(rows: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Log the batch's readings; return them and the log of the batches before.

    A reading is ill if any of its messages is."""
    spark = rows.sparkSession
    before = read_or_empty(spark, f"{root}/readings", READING_LOG_SCHEMA).where(F.col("batch_id") < batch_id)
    new = rows.groupBy("patient_id", "timestamp").agg(F.max("prediction").alias("ill"))
    folder = f"{root}/readings/batch_id={batch_id}"
    new.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").mode("overwrite").parquet(folder)
    return spark.read.schema("patient_id string, timestamp timestamp, ill int, day date").parquet(folder), before


def _usable(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull())


def _latest_values(rows: DataFrame) -> list:
    """Per field, the non-null value of the latest time, the greatest of several."""
    out = []
    for name in STATUS_VALUES:
        newest = F.max(F.when(F.col(name).isNotNull(), F.struct(F.col(_SINCE + name).alias("since"), F.col(name).alias("value"))))
        out.append(newest.alias(name))
    return out


def merge_status(batch: DataFrame, root: str, batch_id: int) -> None:
    """Bring the status table up to date with one micro-batch of scored records.

    Only log partitions of the batch's own event days are read to tell new readings from
    repeated ones; their number is bounded by the calendar.
    """
    spark = batch.sparkSession
    new, before = _log_readings(batch, root, batch_id)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    unseen = new.join(before.where(F.col("day").isin(days)), ["patient_id", "timestamp"], "left_anti")
    counts = unseen.groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings"))
    values = batch.select("patient_id", F.col("timestamp").alias("last_seen"), F.lit(0).cast("long").alias("readings"), *STATUS_VALUES,
                          *[F.col("timestamp").alias(_SINCE + name) for name in STATUS_VALUES])
    previous = read_or_empty(spark, slot(root, batch_id - 1), with_batch(STATUS_SCHEMA)).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    merged = previous.unionByName(values).unionByName(counts, allowMissingColumns=True).groupBy("patient_id").agg(
        F.max("last_seen").alias("last_seen"), F.sum("readings").alias("readings"), *_latest_values(values))
    merged.select("patient_id", "last_seen", "readings", *[F.col(f"{name}.value").alias(name) for name in STATUS_VALUES],
                  *[F.col(f"{name}.since").alias(_SINCE + name) for name in STATUS_VALUES], F.lit(batch_id).cast("long").alias("batch_id"),
                  ).write.mode("overwrite").parquet(slot(root, batch_id))


def illness_alerts(readings: DataFrame) -> DataFrame:
    """One row per longest unbroken run of ill readings of a patient, in time order.

    ``readings`` has one row per patient_id and timestamp with ``ill`` 0 or 1. Ill readings
    with equally many healthy ones before them form a run."""
    steps = running_sum(readings.select("patient_id", "timestamp", "ill", (1 - F.col("ill")).alias("well")),
                        ["patient_id"], ["timestamp"], "well", "well_before")
    return steps.where("ill = 1").groupBy("patient_id", "well_before").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("last_ill_at"), F.count(F.lit(1)).alias("readings")).drop("well_before")


def merge_alerts(batch: DataFrame, root: str, batch_id: int, deliver: Callable[[DataFrame, int], None] | None = None) -> None:
    """Bring the alert table up to date with one micro-batch of scored records.

    The alerts of every patient in the batch are formed anew from all their readings, so a
    late one extends, joins or splits alerts. ``deliver(changes, batch_id)`` gets the
    alerts that differ from the table before, with ``change`` "raised" for new or altered
    ones and "withdrawn" for those that no longer start when they did. A retried batch
    delivers the same changes under the same batch id.
    """
    spark = batch.sparkSession
    new, before = _log_readings(batch, root, batch_id)
    touched = checkpointed(new.select("patient_id").distinct())
    readings = before.join(touched, "patient_id", "left_semi").select("patient_id", "timestamp", "ill").unionByName(
        new.select("patient_id", "timestamp", "ill")).groupBy("patient_id", "timestamp").agg(F.max("ill").alias("ill"))
    alerts = checkpointed(illness_alerts(readings))
    previous = read_or_empty(spark, slot(root, batch_id - 1), with_batch(ALERT_SCHEMA)).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    kept = previous.join(touched, "patient_id", "left_anti")
    kept.unionByName(alerts).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(slot(root, batch_id))
    if deliver is not None:
        old = previous.join(touched, "patient_id", "left_semi")
        raised = alerts.join(old, alerts.columns, "left_anti").withColumn("change", F.lit("raised"))
        withdrawn = old.join(alerts, ["patient_id", "started_at"], "left_anti").withColumn("change", F.lit("withdrawn"))
        deliver(raised.unionByName(withdrawn), batch_id)


def _follow(scored: DataFrame, root: str, merge: Callable[[DataFrame, str, int], None], trigger: dict | None) -> StreamingQuery:
    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, root, batch_id)
        finally:
            batch.unpersist()

    writer = _usable(scored).writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def patient_status_stream(scored: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per patient under ``root``: last seen, number of distinct readings and
    the last known value of gender, each measure and the prediction.

    ``scored`` is a stream of silver records with ``prediction``; those without patient or
    timestamp are left out. Read the table with ``patient_status``.
    """
    named = scored.select("patient_id", "timestamp", "gender", *[F.col(m.feature_name).alias(m.serving_alias) for m in MEASURES], "prediction")
    return _follow(named, root, merge_status, trigger)


def patient_status(spark: SparkSession, root: str) -> DataFrame:
    """The status table as the latest batch left it."""
    return current_table(spark, root, STATUS_SCHEMA).select("patient_id", "last_seen", "readings", *STATUS_VALUES)


def illness_alert_stream(scored: DataFrame, root: str, deliver: Callable[[DataFrame, int], None] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per illness alert under ``root`` and pass changes on to ``deliver``.

    ``scored`` is a stream of silver records with ``prediction``; those without patient or
    timestamp are left out. Read the table with ``current_alerts``.
    """
    return _follow(scored.select("patient_id", "timestamp", "prediction"), root,
                   lambda rows, folder, batch_id: merge_alerts(rows, folder, batch_id, deliver), trigger)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table as the latest batch left it."""
    return current_table(spark, root, ALERT_SCHEMA)
