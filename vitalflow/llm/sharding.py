"""Sharding by proportional stratified interleaving.

Rows of every source are put in a seeded random order and spread evenly over [0, 1) by
their fractional rank, from a seeded start of the source's own, so that the rows of many
small sources spread too. In the order of that rank any stretch holds the sources in the
proportions of the whole, so cutting it into equal parts gives shards of the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.ranks import bucket_count, hash_bucket, number_rows
from vitalflow.session import checkpointed

SEED = 29


def interleave_into_shards(rows: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Row counts of any two shards differ by at most one, and so do the shares of every
    source up to rounding. Pass narrow rows: a key, a source and what is to be returned;
    they are checkpointed once and dealt out twice. Rows that repeat a key, or have none,
    are ordered by their other columns; a null source is a source of its own. Columns
    that are already called shard or slot are replaced.
    """
    row = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])
    kept = checkpointed(rows.select(row.alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), F.col(key), row).alias("order")))
    total = kept.count()
    buckets = bucket_count(total)
    ranked = number_rows(kept, ["source"], hash_bucket(F.col("order"), buckets), [F.col("order"), F.col("row")], "rank")
    sizes = kept.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("source_rows"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source")), 12) / F.lit(float(1 << 52))
    spread = checkpointed(ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "order", ((F.col("rank") + start) / F.col("source_rows")).alias("fraction")))
    placed = number_rows(spread, [], F.col("fraction") * buckets, [F.col("fraction"), F.col("order"), F.col("row")], "place")
    shard = F.floor(F.col("place") * shards / F.lit(max(total, 1)))
    first = F.ceil(shard * max(total, 1) / F.lit(shards))
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
