"""Unusual records by an isolation forest.

A tree cuts a small sample of the records at random until every record stands alone.
Records unlike the others are alone after few cuts, so a short path through many trees
marks them. Trees are grown in parallel from samples that Spark draws over all records; the
saved detector is a small table that scores batches and streams alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators.sampling import seeded_hash
from vitalflow.session import checkpointed

TREES = 100
SAMPLE = 256
MAX_DEPTH = 12
# Cuts may fall outside the sample's range by this share of it, so that values beyond all
# sampled ones are cut off early.
MARGIN = 0.25
DETECTOR_SCHEMA = "tree int, inputs array<int>, cuts array<double>, children array<int>"
_STEPS = 1 << 40


def expected_depth(n: int) -> float:
    """Mean number of random cuts after which one of ``n`` records stands alone."""
    return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n if n > 1 else 0.0


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> dict[str, list]:
    """A tree as lists over its nodes. A cut node has the input it looks at, the value and
    its first child (the second follows it); a leaf has input -1 and its depth as value."""
    inputs, cuts, children = [], [], []
    waiting = [(points, 0)]
    for rows, depth in waiting:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        differing = np.flatnonzero(high > low)
        if len(differing) and depth < MAX_DEPTH:
            i = int(rng.choice(differing))
            margin = MARGIN * (high[i] - low[i])
            cut = float(rng.uniform(low[i] - margin, high[i] + margin))
            inputs.append(i), cuts.append(cut), children.append(len(waiting))
            upper = rows[:, i] >= cut
            waiting += [(rows[~upper], depth + 1), (rows[upper], depth + 1)]
        else:
            inputs.append(-1), cuts.append(depth + expected_depth(len(rows))), children.append(-1)
    return {"inputs": inputs, "cuts": cuts, "children": children}


def fit_detector(rows: DataFrame, keys: Sequence[str], features: str = "features", seed: int = 42) -> DataFrame:
    """One row per tree, grown from about ``SAMPLE`` records each.

    ``keys`` tell records apart: their seeded hash decides which trees a record is drawn
    for, so the same records give the same detector in any order. Vectors that are null or
    hold a null or a value that is not finite are not learned from.
    """
    finite = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(features).alias("point")).where(F.col("point").isNotNull() & finite)
    names = [F.coalesce(F.col(f"k{i}").cast("string"), F.lit("")) for i in range(len(keys))]

    def share(*parts: Column) -> Column:
        return F.pmod(seeded_hash(seed, F.concat_ws("\x1f", *parts)), F.lit(_STEPS)) / _STEPS

    # First a bounded part of all records, then each tree's sample from that part.
    part = checkpointed(usable.where(share(*names) < TREES * SAMPLE / max(usable.count(), 1)))
    trees = part.select("point", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), *[n.alias(f"k{i}") for i, n in enumerate(names)])
    drawn = trees.where(share(F.col("tree").cast("string"), *[F.col(f"k{i}") for i in range(len(keys))]) < SAMPLE / max(part.count(), 1))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        points, tree = np.stack(group["point"].to_numpy()), int(group["tree"].iloc[0])
        return pd.DataFrame([{"tree": tree, **grow_tree(points[np.lexsort(points.T)], np.random.default_rng([seed, tree]))}])

    return drawn.select("tree", "point").groupBy("tree").applyInPandas(grow, DETECTOR_SCHEMA)


def save_detector(detector: DataFrame, path: str) -> str:
    """Save to a new folder; an existing one is an error."""
    detector.repartition(1).write.parquet(path)
    return path


def load_detector(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DETECTOR_SCHEMA).parquet(path)


def anomaly_score(features: Column, detector: DataFrame) -> Column:
    """How unusual each vector is, from 0 to 1, for batch or streaming rows.

    Equal vectors have equal scores. A null vector has none, and a component that is null
    or no number counts as a low value. A detector without trees gives 0.5.
    """
    # At most TREES rows of a few thousand numbers.
    trees = [tuple(map(np.array, (r["inputs"], r["cuts"], r["children"]))) for r in detector.orderBy("tree").collect()]
    usual = expected_depth(SAMPLE)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            known = vectors.notna().to_numpy()
            out = np.full(len(vectors), np.nan)
            if known.any():
                points = np.array([list(v) for v in vectors[known]], float)
                rows, depth = np.arange(len(points)), np.zeros(len(points))
                for inputs, cuts, children in trees:
                    node = np.zeros(len(points), np.int64)
                    for _ in range(MAX_DEPTH):
                        upper = points[rows, inputs[node]] >= cuts[node]
                        node = np.where(inputs[node] < 0, node, children[node] + upper)
                    depth += cuts[node]
                out[known] = 2.0 ** -(depth / len(trees) / usual) if trees else 0.5
            yield pd.Series(out).astype(object).where(known, None)

    return score(features)
