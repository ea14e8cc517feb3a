"""The forest grown in pieces."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vitalflow.operators import forest as FO


def test_wide_nodes_are_cut_before_tasks_grow_the_rest(spark, monkeypatch):
    """No task grows a tree from all rows once these are many; made-up rows of two inputs."""
    monkeypatch.setattr(FO, "ROWS_HELD", 150)
    rng = np.random.default_rng(5)
    points = rng.uniform(0, 1, (1000, 2))
    rows = spark.createDataFrame([(i, float(x + y > 1), float(x), float(y)) for i, (x, y) in enumerate(points)], "n long, label double, x double, y double")
    model = FO.grow_forest(rows, "n", "label", ["x", "y"], num_trees=5, max_depth=20, seed=1)
    pieces = {r["tree"]: r["count"] for r in model.trees(spark).where(F.col("root") != FO.TOP).groupBy("tree").count().collect()}
    assert len(pieces) == 5 and min(pieces.values()) > 3
    scored = model.transform(rows)
    assert scored.where("prediction = label").count() > 950
    assert model.importances(spark)[0] > 0.2


def test_trees_end_in_pure_leaves():
    ranges = np.arange(32, dtype=np.uint8).reshape(-1, 1)
    label = (np.arange(32) % 3 == 0).astype(np.uint8)
    tree = FO.grow(ranges, label, np.ones(32, np.uint8), 30, np.random.default_rng(1))
    leaf = FO.leaves(ranges, tree["inputs"], tree["cuts"], tree["children"])
    assert (tree["cuts"][leaf] == label).all()


def test_depth_limits_the_levels():
    ranges = np.arange(32, dtype=np.uint8).reshape(-1, 1)
    tree = FO.grow(ranges, (np.arange(32) % 2).astype(np.uint8), np.ones(32, np.uint8), 2, np.random.default_rng(1))
    assert len(tree["inputs"]) <= 7


def test_rows_walk_to_the_leaf_that_the_cuts_name():
    """All rows at once end where each ends when it follows the nodes alone; made-up rows."""
    rng = np.random.default_rng(3)
    ranges = rng.integers(0, 32, (2000, 3)).astype(np.uint8)
    label = (rng.random(2000) < 0.5).astype(np.uint8)
    tree = FO.grow(ranges, label, np.ones(2000, np.uint8), 30, rng)
    nodes = FO.steps(tree["inputs"], tree["cuts"], tree["children"])
    assert len(nodes) == len(tree["inputs"])
    for row, leaf in zip(ranges, FO.walk(ranges, nodes)):
        node = 0
        while tree["inputs"][node] >= 0:
            node = tree["children"][node] + (row[tree["inputs"][node]] > tree["cuts"][node])
        assert node == leaf
