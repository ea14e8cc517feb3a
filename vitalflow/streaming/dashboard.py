"""Dashboard figures that stay current while records are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.functions import day_of, wall_clock_utc
from vitalflow.streaming.tables import current_table, write_table

LABS = ("glucose", "hemoglobin", "leukocytes", "creatinine")
DASHBOARD_SCHEMA = "day date, age_group string, gender int, records long, ill_share double, " + ", ".join(f"{lab}_avg double" for lab in LABS)


def dashboard_figures(scored: DataFrame) -> DataFrame:
    """Per event day (UTC), age group and gender the number of records, the share scored ill
    and the mean labs; nulls form groups of their own. Batch or stream alike.

    ``scored`` has timestamp and the serving columns."""
    return scored.groupBy(day_of(wall_clock_utc(F.col("timestamp"))).alias("day"), "age_group", "gender").agg(
        F.count(F.lit(1)).alias("records"), F.avg(F.col("prediction").cast("double")).alias("ill_share"), *[F.avg(lab).alias(f"{lab}_avg") for lab in LABS])


def live_dashboard_stream(scored: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the figures of all records so far under ``root``, renewed by every micro-batch.

    Sums are kept in Spark's state store, one small row per day and group, without a
    watermark: however late a record comes, it corrects its own day. A retried batch starts
    from the state before it. Read the table with ``live_dashboard``."""

    def renew(figures: DataFrame, batch_id: int) -> None:
        # A shuffle, so that the sums before it are still kept by many tasks.
        write_table(figures.repartition(1), root, batch_id)

    writer = dashboard_figures(scored).writeStream.outputMode("complete").foreachBatch(renew).option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The figures as the latest batch left them."""
    return current_table(spark, root, DASHBOARD_SCHEMA)
