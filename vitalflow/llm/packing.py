"""Packing tokenized documents into fixed-length sequences with little padding.

How many pieces there are of each length decides how they fit together, so packing is
planned on the length histogram alone, which has one row per length however large the
corpus is. A configuration is a set of lengths that fits one sequence. A linear program
asks for the fewest configurations that hold all pieces; multiplicative weights solve it,
with a knapsack by dynamic programming as the search for the next configuration. Whole
copies of the configurations are kept, best fit places the few pieces left over, and
Spark then gives every piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.bin_plan import plan_bins
from vitalflow.llm.ranks import bucket_count, hash_bucket, number_rows
from vitalflow.llm.text_words import bounded_slices, word_encoder
from vitalflow.session import checkpointed

SEED = 7


def cut_starts(n_ids: int, capacity: int) -> range | list[int]:
    """Where the pieces of a document begin: only the first may be under ``capacity``."""
    first = (n_ids - 1) % capacity + 1
    return [0, *range(first, n_ids, capacity)]


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text",
                    with_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32) and, if asked for, ``ids`` of every piece.

    A document is the ids of its whole text and then ``end_id``; null is an empty text.
    Documents of up to ``capacity`` ids are one piece. ``ids_crc32`` is the CRC-32 of the
    ids as little-endian unsigned 32-bit numbers.
    """
    rows = docs.select(F.col(key), F.col(text))
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in (whole[part] for whole in batches for part in bounded_slices(whole.column(1))):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            flat, edges = encoder.encode_texts(batch.column(1))
            for i, (begin, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                doc = np.append(flat[begin:end], np.array(end_id, "<u4"))
                starts = cut_starts(len(doc), capacity)
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(doc)])):
                    row.append(i)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(doc[a:b]))
                    if with_ids:
                        ids.append(doc[a:b].astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])], schema_names)

    kind = dict(rows.dtypes)[key]
    schema_names = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return rows.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' if with_ids else ''}")


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = SEED) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in nearly the fewest sequences.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; every row gets a place of
    its own, repeated rows too, and other columns return as they are. Pass narrow rows:
    they are checkpointed and dealt out by length. Offsets leave no gap. Columns that are
    already called sequence_id or offset are replaced.
    """
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    kept = checkpointed(pieces.select(row.alias("row"), "length", F.xxhash64(F.lit(seed), row).alias("order")))
    # One row per length at most, so this and the plan are bounded by the capacity.
    histogram = kept.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    places, taken, sequences = [], defaultdict(int), 0
    for bins in plan_bins(counts, capacity):
        offset = 0
        for length, each in bins.contents:
            first = taken[length]
            taken[length] += bins.count * each
            places.append((length, first, taken[length], each, sequences, offset))
            offset += length * each
        sequences += bins.count
    layout = kept.sparkSession.createDataFrame(places, "of_length long, first long, until long, each long, first_sequence long, base long")
    ranked = number_rows(kept, ["length"], hash_bucket(F.col("order"), bucket_count(int(counts.sum()))), ["order", "row"], "rank")
    here = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(layout), here).select(
        "row.*", (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset"))
