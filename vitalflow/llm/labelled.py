"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

HELD_OUT_REMAINDER = 2
SEED = 11


def is_held_out(key: Column) -> Column:
    """Rows kept out of all fitting: CRC-32 of the key as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of at most ``most`` labelled documents that are not held out.

    If there are more, a fixed pseudo-random choice is taken. Rows with a null key or a
    label other than 0 and 1 take no part; a repeated key counts once per document row.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & ~is_held_out(F.col(key)) & F.col(key).isNotNull())
    chosen = usable.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(F.lit(SEED), "_key"), "label").limit(most)
    # ``most`` keys and labels at most, so they can be sent to every task.
    found = docs.select(F.col(key).alias("_of"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), F.col("_of") == F.col("_key"))
    return checkpointed(found.select("text", "label"))
