"""SimHash fingerprints of documents and search within a Hamming radius, in SQL functions.

The terms of a text are its pairs of neighbouring words, weighted by their length: every
term's hash votes with its weight for or against each bit. The share of bits in which two
fingerprints differ estimates the angle between their weighted terms. To find all
fingerprints within a radius of r bits, the bits are cut into r + 2 blocks: at least two
blocks must agree, so one table per pair of blocks, keyed by both, holds every match.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A fingerprint is this many 64-bit words.
WORDS = 2
BITS = 64 * WORDS
SEEDS = (1, 2)
# Each vote counter is half a long, so one addition counts two bits.
LANES = 0x0000000100000001
# Blocks in the key of each search table: more make candidates rarer and tables more.
KEY_BLOCKS = 2
# A fingerprint that many documents share is looked up in this many tasks.
SALTS = 16


def terms(text: Column) -> Column:
    """Pairs of neighbouring words of the lower-cased text, repeats included; the words
    themselves if there are fewer than two. Null counts as empty."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Z}]+"), lambda w: w != "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(words) > 1, pairs).otherwise(words)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys..., f0, f1): the fingerprint of every key's text as two longs.

    A bit is set if the terms for it outweigh those against. A text without words, like
    null, has no votes and fingerprint zero. Rows with equal keys vote together. Votes
    are summed where the text is read, so only one row per key is shuffled.
    """
    voted = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("term")).select(
        *keys, F.coalesce(F.char_length("term"), F.lit(0)).cast("long").alias("weight"),
        *[F.xxhash64(F.lit(seed), "term").alias(f"h{w}") for w, seed in enumerate(SEEDS)])
    votes = [
        F.sum(F.shiftrightunsigned(f"h{w}", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"v{w}_{i}") for w in range(WORDS) for i in range(32)
    ]
    summed = voted.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def word(w: int) -> Column:
        bits = None
        for i in range(32):
            both = F.col(f"v{w}_{i}")
            low = F.when(both.bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            high = F.when(F.shiftrightunsigned(both, 32) * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0).cast("long"))
            pair = low.bitwiseOR(high)
            bits = pair if bits is None else bits.bitwiseOR(pair)
        return bits

    return summed.select(*keys, *[word(w).alias(f"f{w}") for w in range(WORDS)])


def as_hex(*words: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(w), 16, "0") for w in words]))


def differing_bits(a: list[Column], b: list[Column]) -> Column:
    total = F.lit(0)
    for x, y in zip(a, b):
        total = total + F.bit_count(x.bitwiseXOR(y))
    return total


def likeness(a: list[Column], b: list[Column]) -> Column:
    """Estimated cosine of two texts' weighted terms: 1 for equal, 0 for unrelated."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * (math.pi / BITS)))


def _table_masks(radius: int) -> list[tuple[int, int]]:
    """For each table the bits of its key in both words of a fingerprint, as signed longs."""
    blocks = radius + KEY_BLOCKS
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = [sum(chosen) for chosen in combinations(spans, KEY_BLOCKS)]
    signed = lambda word: word - (1 << 64) if word >> 63 else word
    return [(signed(k & ((1 << 64) - 1)), signed(k >> 64)) for k in keys]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """(query_f0, query_f1, f0, f1, bits) of every distinct fingerprint in ``prints``
    within ``radius`` bits of a distinct one in ``queries``, itself included.

    ``radius`` is under 16, so that a key has at least 14 bits; a small one has long keys
    and few candidates. Copies share a fingerprint and are looked up once.
    """
    masks = _table_masks(radius)

    def tables(df: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.col("f0").bitwiseAND(F.lit(a)).alias("k0"), F.col("f1").bitwiseAND(F.lit(b)).alias("k1")) for i, (a, b) in enumerate(masks)]
        return df.select("f0", "f1").distinct().select("f0", "f1", F.explode(F.array(*keys)).alias("key")).select("f0", "f1", "key.*")

    asked = tables(queries).withColumnsRenamed({"f0": "query_f0", "f1": "query_f1"})
    apart = [F.col(f).bitwiseXOR(F.col(f"query_{f}")) for f in ("f0", "f1")]
    # A pair that meets in several tables is taken from the first.
    first = F.coalesce(*[F.when((apart[0].bitwiseAND(F.lit(a)) == 0) & (apart[1].bitwiseAND(F.lit(b)) == 0), F.lit(i)) for i, (a, b) in enumerate(masks)])
    bits = F.bit_count(apart[0]) + F.bit_count(apart[1])
    found = asked.join(tables(prints), ["table", "k0", "k1"]).where((bits <= radius) & (first == F.col("table")))
    return found.select("query_f0", "query_f1", "f0", "f1", bits.alias("bits"))


def near_counts(queries: DataFrame, prints: DataFrame, radius: int, key: str = "doc_id") -> DataFrame:
    """(key, n_near): for every row of ``queries`` the rows of ``prints`` within ``radius``
    bits of its fingerprint, those of the same fingerprint included."""
    copies = prints.groupBy("f0", "f1").agg(F.count(F.lit(1)).alias("n"))
    near = within_radius(queries, copies, radius).join(copies, ["f0", "f1"]).groupBy("query_f0", "query_f1").agg(F.sum("n").alias("n_near"))
    salted = near.select(F.col("query_f0").alias("f0"), F.col("query_f1").alias("f1"), "n_near", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    asked = queries.select(key, "f0", "f1", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int").alias("salt"))
    return asked.join(salted, ["f0", "f1", "salt"]).select(key, "n_near")
