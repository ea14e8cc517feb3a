"""The trie of all conversation prefixes, from sorted conversations.

Conversations are sorted by their turns, so those that share a prefix stand next to each
other, and the longest common prefix (LCP) of neighbours says how much they share. A table
of minima over stretches of 1, 2, 4, ... LCPs answers how far a prefix reaches: each
candidate prefix searches its left and its right end by halving steps, independent of all
others, which gives its members as an interval. Sorted rows are cut into blocks; only the
few prefixes that reach over a block's edge are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

# Turns that are searched at a time, which bounds a task's memory.
TURNS_PER_BLOCK = 1 << 17
NO_ENDS = hashlib.sha256(b"").hexdigest()
PREFIX = ["a", "b"]
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART_SCHEMA = (
    "range int, block int, a long, b long, parent_a long, parent_b long, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, is_open boolean, ends string"
)


def turn_sequences(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns): every conversation's turns in order, each as two hashes of its
    role and text and the text's length in code points.

    Null roles and texts count as empty, null turn numbers come first, and turns of equal
    number are ordered by their hashes. Rows without a conversation id are left out. Other
    columns are not read.
    """
    content = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    mark = F.struct(F.col(turn).alias("turn"), *[F.xxhash64(F.lit(seed), *content).alias(name) for seed, name in enumerate(PREFIX)],
                    F.char_length(content[1]).alias("length"))
    grouped = turns.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(mark)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"))


class Block:
    """Neighbouring conversations of the sorted table as flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        turns = batch.column("turns")
        self.ids = batch.column("conv_id").to_numpy()
        self.sizes = np.diff(turns.offsets.to_numpy()).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        marks = turns.flatten()
        self.hashes = [marks.field(name).to_numpy(zero_copy_only=False).view(np.uint64) for name in PREFIX]
        self.lengths = marks.field("length").to_numpy(zero_copy_only=False).astype(np.int64)

    def row(self, i: int) -> np.ndarray:
        return np.stack([h[self.starts[i] : self.starts[i + 1]] for h in self.hashes])


def common_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two conversations have in common from the start."""
    n = min(a.shape[1], b.shape[1])
    differ = (a[:, :n] != b[:, :n]).any(axis=0)
    return int(differ.argmax()) if differ.any() else n


def neighbour_lcps(block: Block) -> np.ndarray:
    """LCP of each row but the first with the row before it."""
    shorter = np.minimum(block.sizes[1:], block.sizes[:-1])
    first = np.cumsum(shorter) - shorter
    nth = np.arange(shorter.sum()) - np.repeat(first, shorter)
    before, here = (np.repeat(block.starts[k : k + len(shorter)], shorter) + nth for k in (0, 1))
    differ = np.logical_or(*(h[before] != h[here] for h in block.hashes))
    lcp = shorter.copy()
    np.minimum.at(lcp, np.repeat(np.arange(len(shorter)), shorter)[differ], nth[differ])
    return lcp


def interval_ends(lcp: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns with ``row``.

    ``lcp[i]`` belongs to rows i and i + 1."""
    minima = [lcp]
    while 2 << len(minima) - 1 <= len(lcp):
        step = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-step], minima[-1][step:]))
    left, right = row.copy(), row.copy()
    for k in reversed(range(len(minima) if len(lcp) else 0)):
        step, lowest = 1 << k, minima[k]
        reach = left - step
        left = np.where((reach >= 0) & (lowest[np.maximum(reach, 0)] >= depth), reach, left)
        fits = right + step <= len(lcp)
        right = np.where(fits & (lowest[np.where(fits, right, 0)] >= depth), right + step, right)
    return left, right


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefixes_of(block: Block, before: int, after: int) -> dict[str, np.ndarray | list]:
    """One entry per distinct prefix in the block, with what the block adds to it.

    ``before`` and ``after`` are the LCPs with the rows next to the block, -1 if none. A
    prefix that such a row shares is open: other blocks add to it.
    """
    n, counts = len(block.ids), block.sizes + 1
    own = neighbour_lcps(block)
    previous, following = np.concatenate([[before], own]), np.concatenate([own, [after]])
    row = np.repeat(np.arange(n), counts)
    first = np.cumsum(counts) - counts
    depth = np.arange(len(row)) - first[row]
    left, right = interval_ends(own, row, depth)
    node = first[left] + depth

    turn = np.maximum(block.starts[row] + depth - 1, 0)  # the prefix's last turn; the root has none
    rooted = depth > 0

    def of_turns(values: np.ndarray) -> np.ndarray:
        return np.where(rooted, values[turn] if len(values) else 0, np.zeros(1, values.dtype))

    prefix = []
    for values in block.hashes:
        total = np.cumsum(np.where(rooted, _mixed(of_turns(values) + depth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0)), dtype=np.uint64)
        prefix.append((total - total[first][row]).view(np.int64))
    length = of_turns(block.lengths)

    def summed(values: np.ndarray, at: np.ndarray = node) -> np.ndarray:
        return np.bincount(at, values, len(node)).astype(np.int64)  # exact: far below 2**53

    def from_here_on(values: np.ndarray) -> np.ndarray:
        """Sum from each depth to the end of its row."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[(first + counts)[row]] - total[:-1]

    new = depth > previous[row]  # a prefix counts once, where it first appears
    leaf = following < block.sizes  # nothing after the last copy extends it
    smallest = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(smallest, node, block.ids[row])
    children = new & rooted
    whole = depth == block.sizes[row]
    ends = summed(whole)
    is_open = (left == 0) & (before >= depth) | (right == n - 1) & (after >= depth)
    saved = summed(from_here_on(length) - from_here_on(np.where(new, length, 0)))
    leaves, n_children = summed(leaf[row]), np.bincount(node[np.flatnonzero(children) - 1], minlength=len(node))

    at = np.flatnonzero(left == row)
    up = node[np.maximum(at - 1, 0)]
    with_parent = rooted[at]
    known = with_parent & ~is_open[up]
    hashed = [NO_ENDS] * len(at)
    for i in np.flatnonzero((ends[at] > 0) | is_open[at]):
        ids = ",".join(map(str, block.ids[left[at[i]] : left[at[i]] + ends[at[i]]].tolist()))
        hashed[i] = ids if is_open[at[i]] else hashlib.sha256(ids.encode()).hexdigest()
    return {
        **{name: values[at] for name, values in zip(PREFIX, prefix)},
        **{f"parent_{name}": pa.array(values[up], mask=~with_parent) for name, values in zip(PREFIX, prefix)},
        "depth": depth[at], "conv_id": smallest[at], "parent_conv_id": pa.array(smallest[up], mask=~known),
        "n_convs": (right - left + 1)[at], "n_children": n_children[at], "n_leaves": leaves[at], "saved_tokens": saved[at],
        "is_open": is_open[at], "ends": hashed,
    }


def _blocks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut where they hold too many turns."""
    for batch in batches:
        ends = batch.column("turns").offsets.to_numpy()[1:].astype(np.int64) + np.arange(len(batch))
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else int(batch.column("turns").offsets[0].as_py())
            stop = max(start + 1, int(np.searchsorted(ends, before + most_turns, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's parts of the member list, which come sorted; only the
    running hash is held."""
    def parts():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in (*PREFIX, "ends")))

    for (a, b), lists in groupby(parts(), key=lambda part: part[:2]):
        digest, between = hashlib.sha256(), b""
        for *_, ids in lists:
            digest.update(between + ids.encode())
            between = b","
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "ends_sha256": digest.hexdigest()}])


def prefix_trie(sequences: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    ``sequences`` is what ``turn_sequences`` returns, each conv_id once. A node's members
    are the conversations that start with its prefix. Columns: conv_id (smallest member),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes below it, itself included), saved_tokens (code points of last texts, times the
    members beyond the first, summed over the node and all below it) and ends_sha256 (of
    the ascending, comma-joined ids of members that end here). No conversation, no node.

    One conversation's hashes (20 bytes a turn) are held by one task; a prefix shared by
    any number of conversations is not.
    """
    ordered = checkpointed(
        sequences.select("conv_id", "turns").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").withColumn("range", F.spark_partition_id()))
    edges = ordered.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    last = F.lag("last").over(Window.orderBy("range"))
    same = F.zip_with("first", "previous", lambda x, y: x.eqNullSafe(y))
    shared = F.when(F.col("previous").isNull(), -1).when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size("first"))
    # Two numbers for each range, however many conversations it has.
    lcps = edges.withColumn("previous", last).select("range", shared.cast("int").alias("lcp")).orderBy("range").collect()
    before = {r["range"]: r["lcp"] for r in lcps}
    after = {r["range"]: following["lcp"] for r, following in zip(lcps, lcps[1:])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number, lcp, place = None, 0, -1, None

        def found(block: Block, following: int) -> pa.RecordBatch:
            columns = prefixes_of(block, lcp, following)
            n = len(columns["depth"])
            return pa.RecordBatch.from_pydict({"range": pa.array(np.full(n, place, np.int32)), "block": pa.array(np.full(n, number, np.int32)), **columns})

        for batch in _blocks(batches, turns_per_block):
            block = Block(batch)
            if waiting is None:
                place = batch.column("range")[0].as_py()
                lcp = before[place]
            else:
                following = common_turns(waiting.row(-1 + len(waiting.ids)), block.row(0))
                yield found(waiting, following)
                number, lcp = number + 1, following
            waiting = block
        if waiting is not None:
            yield found(waiting, after.get(place, -1))

    parts = checkpointed(ordered.mapInArrow(nodes, PART_SCHEMA))
    reaching = parts.filter("is_open")
    merged = checkpointed(reaching.groupBy(*PREFIX).agg(
        *[F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS],
        F.min(F.struct("range", "block")).alias("place")))
    ends = reaching.filter("ends != ''").select("range", "block", *PREFIX, "ends").repartition(*PREFIX).sortWithinPartitions(*PREFIX, "range", "block")
    hashed = ends.mapInArrow(_hash_in_order, "a long, b long, ends_sha256 string")
    columns = ["range", "block", "parent_a", "parent_b", "depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256"]
    whole = merged.join(hashed, PREFIX, "left").withColumns({
        "range": F.col("place.range"), "block": F.col("place.block"), "parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))})
    every = parts.filter("not is_open").withColumnRenamed("ends", "ends_sha256").select(columns).unionByName(whole.select(columns))
    # The parent of a prefix may be open. Its result is looked up per block, so the children
    # of a prefix that most conversations share are spread like the blocks.
    parents = reaching.select("range", "block", *PREFIX).join(merged.select(*PREFIX, F.col("conv_id").alias("open_parent")), PREFIX).select(
        "range", "block", F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), "open_parent")
    return every.join(parents, ["range", "block", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), *SUMS, "ends_sha256")
