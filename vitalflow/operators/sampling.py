"""Exact stratified splitting and SMOTE oversampling as distributed DataFrame plans.

Both need "the first q rows of a class in a seeded hash order". A window over a class
would put a whole class in one task, so rows are first counted per (class, hash-prefix
bucket); those few counts give each bucket its offset within the class, rows of buckets
wholly inside or outside the quota are decided at once, and only the one bucket per
class that straddles the cut is ranked.

SMOTE needs nearest same-class neighbours of the rows that synthetic rows start from.
Those rows are drawn first, so only their neighbours are searched. Identical vectors (the
default fill makes many) are collapsed, with their multiplicity and their few smallest
ids. Candidates beside a vector along a few projections give a radius that holds its true
neighbours; each vector is then compared with those in cells within that radius. The
approximate variant instead refines the candidates with the candidates' own candidates.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalflow.operators.ranks import number_in_order
from vitalflow.session import checkpointed

HASH_BUCKET_BITS = 12
ID_SALTS = 64


# ---------------------------------------------------------------------------------------
# Exact quotas in hash order


def seeded_hash(seed: int, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def mark_first_in_hash_order(
    rows: DataFrame,
    group_col: str,
    id_col: str,
    quotas: DataFrame,
    seed: int,
    flag: str,
    bucket_bits: int = HASH_BUCKET_BITS,
) -> DataFrame:
    """Add boolean ``flag``: true for the ``quota`` rows of each group that come first in
    the order (xxhash64(seed, id), id). ``quotas`` has columns (group_col, quota).

    The result depends only on the seed and the ids, not on partitioning or row order.
    """
    h = seeded_hash(seed, F.col(id_col))
    # The keyed rows feed the bucket counts and both halves of the result; a checkpoint
    # computes the input once and cuts its lineage.
    keyed = checkpointed(rows.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits)))
    # A few thousand counts per class, whatever the number of rows.
    counts = defaultdict(dict)
    for group, bucket, n in keyed.groupBy(group_col, "_b").agg(F.count(F.lit(1))).collect():
        counts[group][bucket] = n
    wanted = dict(quotas.select(group_col, "quota").collect())
    cuts = [(group, *_quota_end(buckets, wanted.get(group) or 0)) for group, buckets in counts.items()]
    schema = StructType([rows.schema[group_col], StructField("_cut", LongType()), StructField("_left", LongType())])
    placed = keyed.join(F.broadcast(rows.sparkSession.createDataFrame(cuts, schema)), group_col)
    straddles = (F.col("_b") == F.col("_cut")) & (F.col("_left") > 0)
    settled = placed.where(~straddles).withColumn(flag, F.col("_b") < F.col("_cut"))
    rank = Window.partitionBy(group_col).orderBy("_h", id_col)
    straddling = placed.where(straddles).withColumn(flag, F.row_number().over(rank) <= F.col("_left"))
    out_cols = rows.columns + [flag]
    return settled.select(*out_cols).unionByName(straddling.select(*out_cols))


def _quota_end(buckets: dict[int, int], quota: int) -> tuple[int, int]:
    """The bucket that a class's quota ends in and how many of its rows still belong to it."""
    for bucket in sorted(buckets):
        if buckets[bucket] > quota:
            return bucket, quota
        quota -= buckets[bucket]
    return max(buckets) + 1, 0


def largest_remainder_quotas(class_counts: DataFrame, label: str, fraction: float) -> DataFrame:
    """Test quota per class: ceil(fraction * n) rows in total, shared in proportion to class
    sizes by floors first, then the largest remainders (ties to the larger class, then the
    smaller label). Exact integer arithmetic over the tiny class-count table."""
    frac = Fraction(fraction).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    everything = Window.partitionBy()
    with_total = class_counts.withColumn("_n", F.sum("n").over(everything))
    with_target = with_total.withColumn("_t", F.expr(f"CAST((_n * {num} + {den} - 1) DIV {den} AS BIGINT)"))
    shares = with_target.withColumn("_floor", F.expr("(_t * n) DIV _n")).withColumn("_rem", F.expr("(_t * n) % _n"))
    left = shares.withColumn("_left", F.col("_t") - F.sum("_floor").over(everything))
    order = Window.partitionBy().orderBy(F.desc("_rem"), F.desc("n"), F.asc(label))
    ranked = left.withColumn("_rank", F.row_number().over(order))
    return ranked.select(
        label, (F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0)).cast("long").alias("quota")
    )


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction * n) test rows, shared between classes by
    largest remainder; within a class the rows first in seeded hash order of the id."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    quotas = largest_remainder_quotas(counts, label, test_fraction)
    return mark_first_in_hash_order(df, label, id_col, quotas, seed, "is_test")


# ---------------------------------------------------------------------------------------
# SMOTE


def _dot(features: Column, weights: list[float]) -> Column:
    return reduce(lambda total, i: total + F.get(features, F.lit(i)) * F.lit(float(weights[i])), range(len(weights)), F.lit(0.0))


def _distance(a: Column, b: Column, dims: int) -> Column:
    """Spark compiles the terms when they stand one by one, but not a function over arrays."""
    gaps = [F.get(a, F.lit(i)) - F.get(b, F.lit(i)) for i in range(dims)]
    return F.sqrt(reduce(lambda total, gap: total + gap * gap, gaps, F.lit(0.0)))


def distinct_vectors(rows: DataFrame, label: str, id_col: str, features: str, k: int, salts: int = ID_SALTS) -> DataFrame:
    """Collapse identical (label, features) rows: multiplicity ``c`` and the ``k`` smallest ids.

    The ids come from a window over (vector, salt) so a vector shared by many rows is
    ranked by many tasks; at most ``salts * k`` ids per vector reach the final merge.
    """
    keys = [label, features]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    salted = rows.select(*keys, id_col).withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)))
    first = Window.partitionBy(*keys, "_salt").orderBy(id_col)
    few = salted.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k)
    ids = few.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(id_col)), 1, k).alias("ids"))
    return counts.join(ids, keys, "inner")


@dataclass
class NeighbourSearch:
    """How neighbours of distinct vectors are found.

    Both modes start from candidates taken along a few projections (the vectors next to
    each one in projection order). Exact mode then turns the k-th candidate distance into
    a radius that provably holds every true neighbour and compares each vector with those
    in cells along the principal projections that lie within that radius. Approximate mode instead
    refines the candidates once with the candidates' own candidates.
    """

    exact: bool = True
    projections: int | None = None  # projections (leading principal ones first)
    window: int | None = None  # vectors taken on each side in projection order
    rounds: int = 2  # approximate mode: refinement rounds

    def side_window(self) -> int:
        """8 suffices to bound the radius in exact mode; approximate mode needs a wider
        window for its candidates to hold nearly all true neighbours."""
        if self.window is not None:
            return self.window
        return 8 if self.exact else 32

    def projection_count(self) -> int:
        """4 projections bound the radius in exact mode. In approximate mode 8 projections,
        a window of 32 and two refinement rounds put about 99% of neighbour entries within
        the true k-th neighbour distance on the training tables."""
        if self.projections is not None:
            return self.projections
        return 4 if self.exact else 8


def _first_entries(pairs: DataFrame, k: int) -> DataFrame:
    """(_probe, _v, dist, rank): one neighbour entry for each id of the vectors paired with a
    probe, the first ``need`` (at most ``k``) by (distance, id)."""
    order = Window.partitionBy("_probe").orderBy("dist", "nid")
    entries = pairs.select("_probe", "need", "_v", "dist", F.explode("ids").alias("nid"))
    return entries.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= k) & (F.col("rank") <= F.col("need"))).drop("need", "nid")


PRINCIPAL = 3


def _moments(vectors: DataFrame, features: str) -> tuple[np.ndarray, float]:
    """The covariance of the vectors and the diagonal of the box around them, from sums that
    tasks take of their own rows."""
    origin = np.array(vectors.select(features).first()[0], float)
    dims = len(origin)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch[features]).astype(float) - origin
                yield pd.DataFrame([(len(x), x.sum(axis=0), (x.T @ x).ravel(), x.min(axis=0), x.max(axis=0))], columns=["n", "sums", "products", "low", "high"])

    sums = "n long, sums array<double>, products array<double>, low array<double>, high array<double>"
    places = F.posexplode(F.arrays_zip("sums", "low", "high")).alias("i", "x")
    parts = checkpointed(vectors.select(features).mapInPandas(summed, sums))
    ends = parts.select("n", places).groupBy("i").agg(F.sum("n").alias("n"), F.sum("x.sums").alias("sum"), F.min("x.low").alias("low"), F.max("x.high").alias("high")).toPandas().sort_values("i")
    products = parts.select(F.posexplode("products").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).toPandas().sort_values("i")["x"].to_numpy()
    n, mean = ends["n"].iloc[0], (ends["sum"] / ends["n"]).to_numpy()
    return products.reshape(dims, dims) / n - np.outer(mean, mean), float(np.linalg.norm(ends["high"] - ends["low"]))


def _directions(covariance: np.ndarray, count: int, seed: int) -> list[list[float]]:
    """Unit directions: the leading principal components (``PRINCIPAL`` at most, orthogonal),
    then seeded random ones."""
    dims = len(covariance)
    leading = max(1, min(PRINCIPAL, dims, count))
    directions = np.linalg.eigh(covariance)[1][:, ::-1][:, :leading].T.tolist()
    rng = random.Random(seed)
    while len(directions) < count:
        direction = [rng.gauss(0.0, 1.0) for _ in range(dims)]
        norm = math.sqrt(sum(x * x for x in direction)) or 1.0
        directions.append([x / norm for x in direction])
    return directions


def _beside(vectors: DataFrame, label: str, features: str, directions: list[list[float]], window: int, probes: DataFrame) -> DataFrame:
    """(_probe, need, _v, dist, ids): probes and the vectors within ``window`` positions of
    them along any of the directions, within the class. One sort places the vectors along
    all directions."""
    lines = F.array(*[F.struct(F.lit(i).alias("_line"), _dot(F.col(features), d).alias("_p")) for i, d in enumerate(directions)])
    projected = vectors.select(label, features, "_v", "ids", F.inline(lines))
    placed = checkpointed(number_in_order(projected, ["_line", label, "_p", "_v"], "_pos").drop("_p"))
    offsets = F.array(*[F.lit(o) for o in range(-window, window + 1) if o != 0])
    asked = placed.drop("ids").join(probes.select("_v", "need"), "_v").select(
        "_line", label, F.col("_v").alias("_probe"), "need", F.col(features).alias("_pf"), F.explode(F.transform(offsets, lambda o: F.col("_pos") + o)).alias("_pos"))
    pairs = asked.join(placed, ["_line", label, "_pos"])
    return pairs.select("_probe", "need", "_v", _distance(F.col("_pf"), F.col(features), len(directions[0])).alias("dist"), "ids").dropDuplicates(["_probe", "_v"])


# Distances and projections are rounded differently; comparisons allow for this share.
ROUNDING = 1e-9


def _pairs_within_radius(vectors: DataFrame, radius: DataFrame, directions: list[list[float]], width: float,
                         label: str, features: str) -> DataFrame:
    """(_probe, need, _v, dist, ids) of every other vector within each probe's radius.

    ``directions`` are orthogonal, so the distance along them never exceeds the full one.
    Vectors are grouped in cells of ``width`` along all of them. A probe meets the occupied
    cells of the buckets that its radius spans along the first direction, keeps those whose
    box lies within the radius, and is compared with the vectors of these cells alone.
    """
    places = [f"_p{i}" for i in range(len(directions))]

    def projections(vector: str) -> list[Column]:
        return [_dot(F.col(vector), d).alias(p) for d, p in zip(directions, places)]

    def bucket(c: Column) -> Column:
        return F.floor(c / F.lit(width)).cast("long")

    placed = vectors.select(label, features, "_v", "ids", *projections(features)).withColumn("_bk", bucket(F.col("_p0"))).withColumn(
        "_cell", F.array(*[bucket(F.col(p)) for p in places]))
    sides = [side for p in places for side in (F.min(p).alias(f"{p}_lo"), F.max(p).alias(f"{p}_hi"))]
    cells = placed.groupBy(label, "_bk", "_cell").agg(*sides)
    probes = radius.select("*", *projections("_pf")).withColumn(
        "_bk", F.explode(F.sequence(bucket(F.col("_p0") - F.col("_r")), bucket(F.col("_p0") + F.col("_r")))))
    gaps = [F.greatest(F.lit(0.0), F.col(f"{p}_lo") - F.col(p), F.col(p) - F.col(f"{p}_hi")) for p in places]
    near = probes.join(cells, [label, "_bk"], "inner").where(sum((g * g for g in gaps), F.lit(0.0)) <= F.col("_r") * F.col("_r"))
    dist = _distance(F.col("_pf"), F.col(features), len(directions[0]))
    pairs = near.select(label, "_cell", "_probe", "_pf", "need", "_r").join(placed.select(label, "_cell", features, "_v", "ids"), [label, "_cell"], "inner")
    return pairs.where((F.col("_v") != F.col("_probe")) & (dist <= F.col("_r"))).select("_probe", "need", "_v", dist.alias("dist"), "ids")


def _exact_entries(vectors: DataFrame, probes: DataFrame, directions: list[list[float]], diagonal: float, window: int, k: int,
                   label: str, features: str) -> DataFrame:
    """Exact neighbour entries (label, _pf, rank, nf) from a radius bound per probe.

    The distance of a probe's ``need``-th candidate bounds its true ``need``-th neighbour
    distance; with too few candidates the diagonal of the box around all vectors does.
    """
    first = _first_entries(_beside(vectors, label, features, directions, window, probes), k)
    diagonal = max(diagonal, 1e-9)
    asked = probes.select(label, F.col(features).alias("_pf"), "need", F.col("_v").alias("_probe"))
    bound = first.groupBy("_probe").agg(F.max("rank").alias("_got"), F.max("dist").alias("_r"))
    radius = checkpointed(
        asked.join(bound, "_probe", "left")
        .withColumn("_r", F.when(F.col("_got") == F.col("need"), F.col("_r")).otherwise(F.lit(diagonal)) + F.lit(ROUNDING * diagonal))
        .drop("_got")
    )
    typical = radius.agg(F.percentile_approx("_r", 0.5)).first()[0] or diagonal
    width = max(float(typical) / 2, diagonal / 1_000_000.0, 1e-9)
    orthogonal = directions[: min(PRINCIPAL, len(directions[0]))]
    found = _first_entries(_pairs_within_radius(vectors, radius, orthogonal, width, label, features), k)
    return found.join(vectors.select("_v", F.col(features).alias("nf")), "_v").join(asked, "_probe").select(label, "_pf", "rank", "nf")


def _nearest_in_orders(orders: list[DataFrame], asked: DataFrame, label: str, features: str, window: int, k: int, dims: int) -> DataFrame:
    """(_v, _near, dist): the ``k`` nearest of the vectors within ``window`` positions of each
    asked vector ``_v`` along any of the orders. Pairs are met block by block and leave the
    join as two numbers and a distance."""
    parts = []
    for order in orders:
        placed = order.withColumn("_block", F.floor(F.col("_pos") / window))
        mine = placed.join(asked.select("_v"), "_v", "left_semi").select(
            label, "_v", F.col(features).alias("_pf"), F.col("_pos").alias("_at"), F.explode(F.sequence(F.col("_block") - 1, F.col("_block") + 1)).alias("_block"))
        others = placed.select(label, "_block", "_pos", F.col("_v").alias("_near"), features)
        pairs = mine.join(others, [label, "_block"]).where((F.abs(F.col("_pos") - F.col("_at")) <= window) & (F.col("_near") != F.col("_v")))
        parts.append(pairs.select("_v", "_near", _distance(F.col("_pf"), F.col(features), dims).alias("dist")))
    return _nearest(reduce(DataFrame.unionByName, parts), k)


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest different vectors of each."""
    order = Window.partitionBy("_v").orderBy("dist", "_near")
    return pairs.groupBy("_v", "_near").agg(F.min("dist").alias("dist")).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def _refined_entries(vectors: DataFrame, probes: DataFrame, label: str, features: str,
                     directions: list[list[float]], window: int, rounds: int, k: int) -> DataFrame:
    """Approximate entries: projection candidates of every probe, refined ``rounds`` times
    with the projection candidates of its nearest ones (at most k * k more each round). Only
    probes and the vectors near them are looked up."""
    known = checkpointed(number_in_order(vectors.select(label, features, "ids"), [label, features], "_v"))
    orders, dims = [], len(directions[0])
    for direction in directions:
        projected = known.select(label, features, "_v", _dot(F.col(features), direction).alias("_p"))
        orders.append(checkpointed(number_in_order(projected, [label, "_p", "_v"], "_pos").drop("_p")))
    asked = checkpointed(known.join(probes.select(label, features, "need"), [label, features]).select("_v", "need"))
    near = checkpointed(_nearest_in_orders(orders, asked, label, features, window, k, dims))
    mine, theirs = known.select("_v", F.col(features).alias("_pf")), known.select(F.col("_v").alias("_near"), features)
    for _ in range(rounds):
        middle = near.select(F.col("_near").alias("_v")).distinct()
        second = _nearest_in_orders(orders, middle, label, features, window, k, dims).select(F.col("_v").alias("_mid"), "_near")
        via = near.select("_v", F.col("_near").alias("_mid")).join(second, "_mid").where(F.col("_v") != F.col("_near")).select("_v", "_near").distinct()
        further = via.join(mine, "_v").join(theirs, "_near").select("_v", "_near", _distance(F.col("_pf"), F.col(features), dims).alias("dist"))
        near = checkpointed(_nearest(near.unionByName(further), k))
    pairs = near.join(asked, "_v").join(known.select(F.col("_v").alias("_near"), "ids"), "_near")
    found = _first_entries(pairs.select(F.col("_v").alias("_probe"), "need", F.col("_near").alias("_v"), "dist", "ids"), k)
    return found.join(theirs.select(F.col("_near").alias("_v"), F.col(features).alias("nf")), "_v").join(
        known.select(F.col("_v").alias("_probe"), label, F.col(features).alias("_pf")), "_probe").select(label, "_pf", "rank", "nf")


def smote(
    train: DataFrame,
    id_col: str = "Id",
    label: str = "label",
    features: str = "features",
    k: int = 5,
    seed: int = 42,
    search: NeighbourSearch | None = None,
) -> DataFrame:
    """Balance classes by adding synthetic rows x + u (y - x) of each smaller class.

    x is a row of the class, y one of its k nearest other rows of the same class
    (Euclidean, ties by id; fewer when the class is small, x itself when alone) and
    0 <= u < 1. The deficit is spread evenly over the class, the remainder going to the
    rows first in seeded hash order; the neighbour index and u are drawn from a hash of
    (seed, id, copy). Output: every input row with ``synthetic`` false, plus the new
    rows with a null id and ``synthetic`` true.
    """
    search = search or NeighbourSearch()
    # The input and the collapsed vectors feed several branches below; checkpointing them
    # keeps each branch's plan from repeating the
    # whole upstream lineage.
    rows = checkpointed(train.select(id_col, label, features))
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("m"))
    plan = counts.withColumn("_max", F.max("m").over(Window.partitionBy()))
    plan = plan.select(label, "m", (F.col("_max") - F.col("m")).alias("deficit")).where(F.col("deficit") > 0)
    plan = checkpointed(plan.withColumn("k_total", F.least(F.lit(k), F.col("m") - 1)))
    originals = rows.withColumn("synthetic", F.lit(False))
    if plan.isEmpty():
        return originals

    minority = rows.join(plan.select(label), label, "left_semi")
    vectors = checkpointed(distinct_vectors(minority, label, id_col, features, k).join(plan.select(label, "k_total"), label, "inner")
                           .withColumn("_v", F.monotonically_increasing_id()))
    quota = plan.select(label, (F.col("deficit") % F.col("m")).alias("quota"))
    marked = mark_first_in_hash_order(minority, label, id_col, quota, seed + 1, "_extra")
    copies = marked.join(plan, label, "inner").withColumn(
        "_n", (F.floor(F.col("deficit") / F.col("m")) + F.when(F.col("_extra"), 1).otherwise(0)).cast("int")
    ).where(F.col("_n") > 0)
    # Only the few copies of a rare vector can draw another one. They are met by their id, so
    # rows that share a common vector stay spread over the tasks.
    rare = vectors.where(F.col("c") <= k).select(label, features, "c", F.explode(F.array_distinct("ids")).alias(id_col))
    copied = copies.join(rare, [label, features, id_col], "left").select(
        id_col, label, features, "k_total", F.coalesce("c", F.lit(k + 1)).alias("c"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_j"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("_j"), F.lit(1)), F.greatest(F.col("k_total"), F.lit(1)))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("_j"), F.lit(2)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    # The first picks are the vector's own other copies, for which y = x; ``_away`` counts
    # from the first neighbour that is another vector.
    drawn = checkpointed(copied.withColumn("_away", pick.cast("long") - (F.col("c") - 1)).withColumn("_u", u))

    # Only vectors that a draw leaves are searched.
    leaves = (F.col("k_total") > 0) & (F.col("_away") >= 0)
    leaving = drawn.where(leaves).select(label, features).distinct()
    probes = checkpointed(vectors.join(leaving, [label, features], "left_semi").withColumn("need", F.col("k_total") - (F.col("c") - 1)))
    if probes.isEmpty():
        away = drawn.withColumn("_y", F.col(features))
    else:
        covariance, diagonal = _moments(vectors, features)
        directions = _directions(covariance, search.projection_count(), seed)
        if search.exact:
            found = _exact_entries(vectors, probes, directions, diagonal, search.side_window(), k, label, features)
        else:
            found = _refined_entries(vectors, probes, label, features, directions, search.side_window(), search.rounds, k)
        # At most k entries per vector. Should an approximate search find fewer than
        # needed, the draw falls on one of those found, so no synthetic row is lost.
        near = found.groupBy(label, F.col("_pf").alias(features)).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "nf"))), lambda e: e["nf"]).alias("_near"))
        chosen = F.get("_near", (F.col("_away") % F.size("_near")).cast("int"))
        moved = drawn.where(leaves).join(near, [label, features], "left").withColumn("_y", F.coalesce(chosen, F.col(features))).drop("_near")
        away = moved.unionByName(drawn.where(~leaves).withColumn("_y", F.col(features)))
    synthetic = away.select(
        F.lit(None).cast("string").alias(id_col),
        label,
        F.zip_with(F.col(features), F.col("_y"), lambda a, b: a + F.col("_u") * (b - a)).alias(features),
        F.lit(True).alias("synthetic"),
    )
    return originals.unionByName(synthetic)
