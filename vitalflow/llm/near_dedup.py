"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most r bits have a common value within half of r from
both. Every distinct fingerprint therefore sends out all values within half the radius;
fingerprints that meet on a value are checked and linked, and connected components of the
links are the groups. A meeting links to one hub instead of forming all pairs, so a group
of m fingerprints yields a number of links in proportion to m.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.components import connected_components
from vitalflow.session import checkpointed

BITS = 64
HASH_SEED = 42
# Shingle hashes that vote at a time, which bounds memory for very long texts.
VOTES_PER_STEP = 1 << 16


def simhash_text(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased and words are runs free of ASCII white space. A text of fewer
    words is one shingle; one without words, like null, has fingerprint zero. A bit is
    set if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, VOTES_PER_STEP):
        part = words[start : start + VOTES_PER_STEP + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Column form of ``simhash_text``: the fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash_text(t, shingle_words) for t in texts], "<u8").view("<i8"))

    return fingerprint(text)


def _ball(radius: int) -> list[tuple[int, int]]:
    """(distance, signed 64-bit mask) of every change of at most ``radius`` bits."""
    masks = [(k, sum(1 << i for i in bits)) for k in range(radius + 1) for bits in combinations(range(BITS), k)]
    return [(k, m - (1 << BITS) if m >> (BITS - 1) else m) for k, m in masks]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b), a > b, that connect all distinct fingerprints (column ``fp``) within
    ``max_bits`` bits, directly or through others that are as near.

    At a shared value v the fingerprints within floor(r/2) of v are near everything there
    within ceil(r/2); the smallest of them is the hub that all others link to.
    """
    inner = max_bits // 2
    even = 2 * inner == max_bits
    masks = F.array(*[F.struct(F.lit(far).alias("far"), F.lit(mask).alias("mask")) for far, mask in _ball(max_bits - inner)])
    sent = fingerprints.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("m.mask")).alias("value"), *([] if even else [F.col("m.far").alias("far")]))
    hub = F.col("fp") if even else F.when(F.col("far") <= inner, F.col("fp"))
    met = sent.select("fp", F.min(hub).over(Window.partitionBy("value")).alias("hub")).filter("fp != hub")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_bits
    return met.filter(near).select(F.greatest("fp", "hub").alias("a"), F.least("fp", "hub").alias("b")).distinct()


def _rooted(docs: DataFrame, shingle_words: int, max_bits: int, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(id, content, fp) of every row and (fp, first, root) of every distinct fingerprint:
    its smallest id and the fingerprint that names its group."""
    marked = checkpointed(docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), simhash(F.col(text), shingle_words).alias("fp")))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(near_links(distinct, max_bits))
    return marked, distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest key reachable over links, the row's own included.
    Null and empty texts share fingerprint zero and are linked like any other. Rows with
    equal texts share a group, also if they repeat a key or have none; a group in which
    no row has a key gets a null component_id. Other columns of ``docs`` are not read.
    """
    marked, rooted = _rooted(docs, shingle_words, max_bits, key, text)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def _free_name(name: str, taken: list[str]) -> str:
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, one of the smallest key.

    A row without a key is kept only if no row of its group has one. Of rows that repeat
    both key and text any one is kept. All columns are returned as they were, whatever
    their names.
    """
    marked, rooted = _rooted(docs, shingle_words, max_bits, key, text)
    least = marked.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("keyless"), "id", "content")).alias("row"))
    kept = least.join(rooted, "fp").groupBy("root").agg(F.min("row").alias("row")).select("row.id", "row.content")
    repeated = marked.groupBy("id", "content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    id_name, content_name = (_free_name(n, docs.columns) for n in ("kept_id", "kept_content"))
    same_row = F.col(f"`{key}`").eqNullSafe(F.col(id_name)) & (F.xxhash64(text) == F.col(content_name))

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.join(some.select(F.col("id").alias(id_name), F.col("content").alias(content_name)), same_row, "left_semi")

    same = kept["id"].eqNullSafe(repeated["id"]) & (kept["content"] == repeated["content"])
    several = checkpointed(kept.join(repeated, same, "left_semi"))
    if several.isEmpty():
        return rows_of(kept)
    one_each = rows_of(several).groupBy(key, F.xxhash64(text).alias(content_name)).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row"))
    return rows_of(kept.join(repeated, same, "left_anti")).unionByName(one_each.select("row.*"))
