"""Row numbers and running sums in sort order, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed


def number_in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place (from 0) in the order of the columns ``order``.

    Rows are sorted into ranges of about equal size; each range starts where the counts
    of the ranges before it end. Rows equal in all of ``order`` may swap places.
    """
    placed = checkpointed(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn("_place", place).join(starts, "_range").withColumn(
        name, F.col("_start") + F.col("_place") - 1).drop("_range", "_place", "_start")


def running_sum(rows: DataFrame, keys: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over their group up to and including themselves.

    Groups are the rows equal in ``keys`` (never null), taken in the order of ``order``,
    which must be unique in a group. A large group is spread over several sorted ranges,
    each of which starts from the sums of those before it.
    """
    placed = checkpointed(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*keys, "_range").agg(F.sum(amount).alias("_sum")).select(
        *keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("_within", F.sum(amount).over(within)).join(starts, [*keys, "_range"]).withColumn(
        name, F.col("_start") + F.col("_within")).drop("_range", "_within", "_start")
