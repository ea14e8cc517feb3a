"""Exact top-k inner products by an impact-ordered, score-at-a-time index.

Every dimension has a posting list of the vectors in order of their quantised component.
All vectors of one quantised component form a segment. The inner product of two vectors is
half of their squared lengths less their squared distance, so the lengths alone bound every
score from above, and each posting lowers its vector's bound by the impact of its segment:
the squared distance from the query in that dimension. A query reads the segments of all
lists from the greatest impact down. The best vectors so far, scored exactly, show what the
top k must reach; reading stops once few vectors can still reach it, and those are scored
exactly. Vectors and queries are compared after moving the middle of each block to zero and
scaling the query to the vectors' length, which changes no order and tightens the bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

# Components in a block of vectors, so that long vectors take no more memory.
BLOCK_COMPONENTS = 1 << 19
BLOCK_QUERIES = 512
# Quantised values of a component.
LEVELS = 256
# Impacts down to which segments are read before the bounds are looked at, as multiples of
# the mean squared component.
STEPS = (3.0, 1.5, 0.7, 0.0)
# Share of the vectors that costs less to score exactly than reading on.
FEW = 1 / 8
# Double-precision sums are this near to the true ones, as a share of the largest squares.
ROUNDING = 1e-9


def is_finite(vector: str) -> Column:
    """Whether a vector and all its components are present and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


class PostingBlock:
    """Posting lists of some vectors (rows of ``values``, whole numbers).

    ``postings`` holds each dimension's vectors by rising component, ``starts`` where each
    quantised component begins in it. Both are built unless they are given.
    """

    def __init__(self, values: np.ndarray, postings: np.ndarray | None = None, starts: np.ndarray | None = None):
        self.values = values
        self.n, self.dimensions = values.shape
        floats = values.astype(np.float64)
        self.middle = floats.mean(axis=0)
        moved = floats - self.middle
        self.squares = np.einsum("ij,ij->i", moved, moved)
        self.lowest = moved.min(axis=0)
        self.width = max((moved.max(axis=0) - self.lowest).max(initial=0.0) / LEVELS, 1e-300) * (1 + ROUNDING)
        self.largest = np.abs(floats).max(initial=0.0)
        if postings is None:
            levels = ((moved - self.lowest) / self.width).astype(np.uint8).T
            postings = np.argsort(levels, axis=1, kind="stable").astype(np.int32)
            counts = np.stack([np.bincount(row, minlength=LEVELS) for row in levels])
            starts = np.hstack([np.zeros((self.dimensions, 1), int), counts.cumsum(axis=1)]).astype(np.int32)
        self.postings, self.starts = postings, starts
        # The segment of every posting, numbered through all lists.
        self.segments = np.repeat(np.arange(self.dimensions * LEVELS, dtype=np.int32), np.diff(starts).ravel()).reshape(self.dimensions, self.n)

    def possible_members(self, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Places of all vectors that may be among the query's k best, and the number of
        postings read. ``own`` marks vectors that the query must not find."""
        if self.n - own.sum() <= k or not query.any():
            return np.flatnonzero(~own), 0
        scaled = query / np.linalg.norm(query.astype(np.float64)) * np.sqrt(self.squares.mean())
        edges = self.lowest[:, None] + self.width * np.arange(LEVELS + 1)
        impacts = np.maximum(np.maximum(scaled[:, None] - edges[:, 1:], edges[:, :-1] - scaled[:, None]), 0) ** 2
        bound = np.where(own, -np.inf, (scaled @ scaled + self.squares) / 2)
        slack = ROUNDING * (scaled @ scaled + self.squares.max() + self.dimensions * self.largest**2)
        lists = np.arange(self.dimensions)
        # Impacts fall from both ends of a list towards the query's own component.
        low, high = np.zeros(self.dimensions, int), np.full(self.dimensions, self.n)
        for step in STEPS:
            read = impacts >= step * self.squares.mean() / self.dimensions
            # Levels read from either end; where they meet, the whole list is read.
            first, last = read.cumprod(axis=1).sum(axis=1), read[:, ::-1].cumprod(axis=1).sum(axis=1)
            rising = np.minimum(self.starts[lists, first], high)
            falling = np.clip(self.starts[lists, LEVELS - last], rising, high)
            parts = [(i, slice(a, b)) for i, a, b in zip([*lists, *lists], [*low, *falling], [*rising, *high]) if b > a]
            if parts:
                lowered = impacts.ravel()[np.concatenate([self.segments[part] for part in parts])]
                bound -= np.bincount(np.concatenate([self.postings[part] for part in parts]), lowered, self.n) / 2
            low, high = rising, falling
            leaders = np.argpartition(bound, -k)[-k:]
            reached = ((self.values[leaders] - self.middle) @ scaled).min()
            members = np.flatnonzero(bound >= reached - slack)
            if len(members) <= max(k, FEW * self.n):
                break
        members = members[~own[members]]
        return members, int((low + self.n - high).sum())


def build_index(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per block of vectors: keys, whole components, and their posting lists.

    ``key`` is long and ``vector`` an array of longs without nulls; rows with a null key
    or vector are left out. Vectors of different lengths go to different blocks.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.size(vector).alias("dimensions")).filter("key is not null and vector is not null")
    blocks = max(1, -(-(rows.agg(F.sum("dimensions")).first()[0] or 0) // BLOCK_COMPONENTS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        block = PostingBlock(np.stack(group["vector"].to_numpy()).astype(np.int64))
        return pd.DataFrame([{
            "dimensions": block.dimensions, "block": group["block"].iloc[0], "keys": group["key"].to_numpy(np.int64).tobytes(),
            "values": block.values.tobytes(), "postings": block.postings.tobytes(), "starts": block.starts.tobytes()}])

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    return checkpointed(dealt.groupBy("dimensions", "block").applyInPandas(
        build, "dimensions int, block long, keys binary, values binary, postings binary, starts binary"))


def exact_scores(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; beyond the range of a long they stop at its ends."""
    if float(np.abs(values.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).max(initial=0)) * max(len(query), 1) < 2**62:
        return values @ query
    ends = np.iinfo(np.int64)
    return np.array([min(max(int(s), ends.min), ends.max) for s in values.astype(object) @ query.astype(object)], np.int64)


def search(index: DataFrame, queries: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """(query_id, rank, key, score): for every query the ``k`` vectors of greatest inner
    product, all if there are fewer, ties to the smaller key.

    A query finds no vector of its own key and only vectors of its length. A repeated
    query key is asked once, with the smallest of its vectors. Query blocks
    go to all index blocks; each returns k rows per query at most, which are merged.
    """
    asked = queries.select(F.col(key).alias("query_id"), F.col(vector).alias("query")).filter("query_id is not null and query is not null")
    asked = asked.groupBy("query_id").agg(F.min("query").alias("query")).withColumn("dimensions", F.size("query"))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    blocks = asked.groupBy("dimensions", F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("query_block")).agg(F.collect_list(F.struct("query_id", "query")).alias("asked"))
    sent = blocks.join(index.select("dimensions", "block"), "dimensions")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys = np.frombuffer(row.keys, np.int64)
                values = np.frombuffer(row.values, np.int64).reshape(len(keys), -1)
                shape = values.shape[1], -1
                block = PostingBlock(values, np.frombuffer(row.postings, np.int32).reshape(shape), np.frombuffer(row.starts, np.int32).reshape(shape))
                found = []
                for asked_row in row.asked:
                    query_id, query = asked_row["query_id"], np.asarray(asked_row["query"], np.int64)
                    at, _ = block.possible_members(query, keys == query_id, k)
                    scores = exact_scores(values[at], query)
                    best = np.lexsort((keys[at], ~scores))[:k]
                    found.append((np.full(len(best), query_id), keys[at][best], scores[best]))
                yield pd.DataFrame(dict(zip(("query_id", "key", "score"), map(np.concatenate, zip(*found)))))

    found = index.join(sent, ["dimensions", "block"]).select("keys", "values", "postings", "starts", "asked").mapInPandas(find, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "key", "score")
