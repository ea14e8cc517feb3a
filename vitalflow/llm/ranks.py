"""Row numbers over whole tables and large groups, without one task per group.

Rows are dealt to buckets by a value that follows the wanted order; bucket sizes give each
bucket's first number, and only rows of one bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

ROWS_PER_BUCKET = 2000
# Beyond this many buckets their size grows instead, so that their list stays small.
MOST_BUCKETS = 1 << 16


def bucket_count(rows: int) -> int:
    """Buckets to deal ``rows`` rows to."""
    return min(MOST_BUCKETS, max(1, -(-rows // ROWS_PER_BUCKET)))


def hash_bucket(order: Column, buckets: int) -> Column:
    """Bucket 0..buckets-1 of a 64-bit hash, growing with its unsigned upper half."""
    return F.shiftrightunsigned(order, 32) * buckets / F.lit(2**32)


def number_rows(df: DataFrame, groups: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """``df`` with column ``name``: the row's place (from 0) in its group.

    ``bucket`` must not fall as the place grows. ``df`` is read twice, so it should be
    cheap or checkpointed, and its values must not change between reads. Null group
    values form a group of their own.
    """
    keyed = df.withColumn("_bucket", F.floor(bucket).cast("long"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(*[F.col(g).alias(f"_start_{g}") for g in groups], F.col("_bucket").alias("_start_bucket"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    same = F.col("_bucket") == F.col("_start_bucket")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_start_{g}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    return (
        keyed.withColumn("_place", place).join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_start_bucket", "_start", "_place", *[f"_start_{g}" for g in groups])
    )


def next_below(keys: DataFrame, key: str) -> DataFrame:
    """(key, next): for every distinct key the largest smaller one; for the smallest, the
    largest of all. Nulls are left out. Keys are sorted in ranges, and only the largest
    key of each range is compared with other ranges."""
    ranges = checkpointed(keys.select(F.col(key).alias("key")).filter("key is not null").distinct().repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy("range").orderBy("key")
    tops = ranges.groupBy("range").agg(F.max("key").alias("top"))
    before = Window.orderBy("range")
    below = tops.select("range", F.coalesce(F.lag("top").over(before), F.max("top").over(Window.partitionBy())).alias("below"))
    return ranges.withColumn("next", F.lag("key").over(inside)).join(below, "range").select(F.col("key").alias(key), F.coalesce("next", "below").alias("next"))
