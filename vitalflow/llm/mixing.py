"""Mixing sources to target weights by hash-threshold histograms.

Every document has a fixed pseudo-random hash. A source's share is the set of documents
whose hash is under the source's threshold, so a smaller budget always takes a subset of
a larger one. Word counts are summed by source and hash bucket; the bucket in which the
running sum crosses the budget is split again until the threshold lies between two hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17
# Each histogram step reads this many further bits of the 64-bit hash.
STEP_BITS = 13
# Up to so many sources their plan is sent to every task, so documents are not shuffled.
SENT_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs free of ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], total_share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target): the words that each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words. A target stops at ``max_repeats`` times its source's
    size; the excess is shared again by weight among the others until none is above.
    In closed form a target is min(limit, level x weight): with sources sorted by limit
    per weight, the level is the largest share per weight that is left before any of them.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limited = per_source.withColumn("weight", turn[place % len(weights)]).withColumn("limit", F.col("source_size") * float(max_repeats))
    every = Window.partitionBy()
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    level = limited.withColumn("left", words_left / weight_left).withColumn("level", F.max("left").over(every))
    return level.select("source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target"))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(budget_of, threshold): hashes up to the threshold hold the source's budget as
    nearly as whole documents allow. ``rows`` has source, size and a hash under 2^63."""
    state = budgets.select(F.col("source").alias("budget_of"), F.col("budget").alias("left"), F.lit(0).cast("long").alias("low"))
    by_source = Window.partitionBy("budget_of").orderBy("bucket")
    bits = 63
    while bits:
        step = min(STEP_BITS, bits)
        bits -= step
        # Only rows in the bucket that the last step chose are counted again.
        inside = rows.join(state, F.col("source").eqNullSafe(F.col("budget_of"))
                           & (F.shiftright("hash", bits + step) == F.shiftright("low", bits + step)))
        sums = inside.groupBy("budget_of", "left", F.shiftright("hash", bits).alias("bucket")).agg(F.sum("size").alias("words"))
        ran = sums.withColumn("upto", F.sum("words").over(by_source)).withColumn("before", F.col("upto") - F.col("words"))
        if bits:
            crossing = F.min(F.when(F.col("upto") >= F.col("left"), F.struct("bucket", "before")))
            chosen = ran.groupBy("budget_of", "left").agg(F.coalesce(crossing, F.max(F.struct("bucket", "before"))).alias("at"))
            state = checkpointed(chosen.select(
                "budget_of", (F.col("left") - F.col("at.before")).alias("left"), F.shiftleft("at.bucket", bits).alias("low")))
    # Of the last hashes in play, take those that bring the sum nearer to the budget.
    nearer = F.col("upto") - F.col("left") <= F.col("left") - F.col("before")
    return ran.groupBy("budget_of").agg(
        F.coalesce(F.max(F.when(nearer, F.col("bucket"))), F.min("bucket") - 1).alias("threshold"))


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(key)), 1)


def _plan(sizes: DataFrame, weights: list[int], total_share: float, max_repeats: int) -> DataFrame:
    """(planned, source_size, target, full, threshold): one row per source. Every document
    is taken ``full`` times, and once more if its hash is up to the threshold."""
    targets = source_targets(sizes, weights, total_share, max_repeats)
    full = F.when(F.col("source_size") > 0, F.least(F.lit(max_repeats), F.floor(F.col("target") / F.col("source_size")))).otherwise(0)
    plan = checkpointed(targets.withColumn("full", full.cast("int")).withColumn("budget", F.col("target") - F.col("full") * F.col("source_size")))
    cuts = _thresholds(sizes, plan)
    # At the limit nothing is left to choose.
    limited = F.when(F.col("full") < max_repeats, F.col("threshold")).otherwise(-1)
    return checkpointed(plan.withColumnRenamed("source", "planned").join(cuts, F.col("planned").eqNullSafe(F.col("budget_of")))
                        .select("planned", "source_size", "target", "full", limited.alias("threshold")))


def _with_copies(rows: DataFrame, plan: DataFrame, source: str, hashed: Column) -> DataFrame:
    plan = F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan
    return rows.join(plan, F.col(source).eqNullSafe(F.col("planned"))).withColumn("copies", F.col("full") + (hashed <= F.col("threshold")).cast("int"))


def _sizes(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return checkpointed(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _hash(key).alias("hash")))


def mix_sources(docs: DataFrame, weights: list[int], total_share: float = 1.0, max_repeats: int = 2,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, size, source_size, target, copies) for every row of ``docs``.

    ``copies`` says how often the mix takes the document: every document of a source as
    often as the whole target allows, and those under the source's hash threshold once
    more. Each source's words come within half a document of its target. Rows that repeat
    a key share its hash and are taken alike; a null key hashes like a value. Nothing is
    sorted, and only keys, sources, sizes and hashes are kept while counting.
    """
    sizes = _sizes(docs, key, text, source)
    mixed = _with_copies(sizes, _plan(sizes, weights, total_share, max_repeats), "source", F.col("hash"))
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: list[int], total_share: float = 1.0, max_repeats: int = 2,
                    key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    plan = _plan(_sizes(docs, key, text, source), weights, total_share, max_repeats).select("planned", "full", "threshold")
    kept = F.struct(*docs.columns).alias("_row"), F.col(source).alias("_source"), _hash(key).alias("_hash")
    taken = _with_copies(docs.select(*kept), plan, "_source", F.col("_hash")).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
