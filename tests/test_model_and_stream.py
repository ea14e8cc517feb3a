"""Forest training, persistence, and the streaming layers against batch results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalflow.operators import feed as FD
from vitalflow.operators import model as MD
from vitalflow.plans import scoring as SC
from vitalflow.plans import training as TR
from vitalflow.session import new_work_dir
from vitalflow.sources.feed import stream_source
from vitalflow.sources.tables import table_path
from vitalflow.streaming.medallion import Layout, read_layer, run_medallion


@pytest.fixture(scope="module")
def learnable(spark):
    """Made-up training rows whose label follows glucose >= 126 or temperature >= 38.5."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        glucose = float(rng.uniform(60, 190))
        temp = float(rng.uniform(36, 39))
        label = 1.0 if glucose >= 126 or temp >= 38.5 else 0.0
        rest = [float(x) for x in rng.uniform(0, 1, 8)]
        band = [0.0] * 6
        band[i % 6] = 1.0
        features = band + [float(i % 2), 25.0, temp, 80.0, 120.0, 1.0, 30.0, glucose] + rest[:3]
        rows.append((f"r{i:04d}", label, features))
    return spark.createDataFrame(rows, "Id string, label double, features array<double>")


def test_forest_learns_and_reloads(spark, learnable):
    train = learnable.where(F.col("Id") < "r0450")
    test = learnable.where(F.col("Id") >= "r0450")
    model = MD.fit_forest(MD.array_to_inputs(train), "label", 42, num_trees=30, max_depth=8)
    scored = MD.predict(model, MD.array_to_inputs(test))
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    assert acc > majority
    path = new_work_dir(spark, "model-test")
    MD.save_model(model, path)
    again = MD.predict(MD.load_model(path, spark.newSession()), MD.array_to_inputs(test))
    assert sorted(scored.select("Id", "prediction").collect()) == sorted(again.select("Id", "prediction").collect())


def test_model_fills_gaps_itself(spark, learnable):
    model = MD.fit_forest(MD.array_to_inputs(learnable), "label", 42, num_trees=5, max_depth=4)
    silver = SC.silver_table_job(spark, spark.conf.get("vitalflow.test.small_dir"))
    scored = MD.predict(model, silver)
    assert scored.where(F.col("prediction").isNull()).count() == 0


@pytest.fixture(autouse=True)
def _small_dir_conf(spark, small_dir):
    spark.conf.set("vitalflow.test.small_dir", small_dir)


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir, learnable):
    model = MD.fit_forest(MD.array_to_inputs(learnable), "label", 42, num_trees=5, max_depth=4)
    model_path = new_work_dir(spark, "model-stream")
    MD.save_model(model, model_path)
    root = new_work_dir(spark, "stream-test")
    as_of = dt.date(2024, 2, 1)
    source = stream_source(spark, "parquet", table_path(small_dir, "feed_messages"))
    layout = run_medallion(spark, source, model_path, root, as_of)
    silver_batch = SC.silver_table_job(spark, small_dir, as_of)
    silver_stream = read_layer(spark, layout, "silver")
    assert Counter(silver_stream.collect()) == Counter(silver_batch.collect())
    serving = read_layer(spark, layout, "serving")
    expected = FD.serving_projection(MD.predict(model, silver_batch))
    assert Counter(serving.collect()) == Counter(expected.collect())
    # A restart on the same checkpoints finds nothing new and adds no rows to any layer.
    source = stream_source(spark, "parquet", table_path(small_dir, "feed_messages"))
    run_medallion(spark, source, model_path, root, as_of)
    for layer in ("bronze", "silver", "gold", "serving"):
        assert read_layer(spark, Layout(root), layer).count() == silver_batch.count()


def test_retried_serving_batch_replaces_its_rows(spark):
    """A batch run again after its commit was lost overwrites its own rows."""
    from vitalflow.sources.sinks import serving_sink

    root = new_work_dir(spark, "serving-retry")
    spark.range(5).withColumnRenamed("id", "x").write.parquet(f"{root}/input")
    schema = spark.read.parquet(f"{root}/input").schema

    def drain():
        stream = spark.readStream.schema(schema).parquet(f"{root}/input")
        query = serving_sink(stream, f"{root}/serving", f"{root}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        query.stop()

    drain()
    assert spark.read.parquet(f"{root}/serving").count() == 5
    # Lose the commit of batch 0, as a failure between the load and the commit would.
    commits = f"{root}/checkpoint/commits".replace("file:", "")
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    drain()
    assert spark.read.parquet(f"{root}/serving").count() == 5


def test_training_job_report(spark, small_dir):
    run = TR.training_run(spark, small_dir)
    report = {r["class"]: r for r in run.report.collect()}
    assert set(report) == {"0", "1", "macro avg", "weighted avg", "accuracy"}
    n_test = run.split.where("is_test").count()
    assert report["accuracy"]["support"] == n_test == report["macro avg"]["support"]
    counts = {r["label"]: r["count"] for r in run.balanced.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    assert 0.0 <= report["accuracy"]["precision"] <= 1.0


def test_feed_in_several_files_streams_whole_and_restarts_part_way(spark, small_dir):
    """A folder of part files is streamed file by file; a run stopped after the first file
    goes on where it stopped."""
    from vitalflow.sources.tables import read_table
    from vitalflow.streaming.medallion import LAYERS

    root = new_work_dir(spark, "folder-feed")
    folder = f"{root}/feed_messages.parquet"
    messages = read_table(spark, small_dir, "feed_messages")
    total = messages.count()
    messages.repartition(5, "offset").write.parquet(folder)
    first = f"{root}/first"
    query = (FD.decode_json(stream_source(spark, "parquet", folder, {"maxFilesPerTrigger": 1})).writeStream.format("parquet")
             .option("checkpointLocation", f"{Layout(first).checkpoint('bronze')}").trigger(processingTime="1 hour").start(Layout(first).table("bronze")))
    while not query.lastProgress:
        query.awaitTermination(0.1)
    query.stop()
    assert 0 < read_layer(spark, Layout(first), "bronze").count() < total
    layout = run_medallion(spark, stream_source(spark, "parquet", folder), None, first, dt.date(2024, 2, 1), layers=LAYERS[:2])
    assert Counter(read_layer(spark, layout, "silver").collect()) == Counter(SC.silver_table_job(spark, small_dir, dt.date(2024, 2, 1)).collect())


def test_warehouse_target_replaces_a_retried_batch(spark):
    """``replace_batch`` gets the rows with their batch id, so a retry replaces them."""
    from vitalflow.sources.sinks import serving_sink

    root, table = new_work_dir(spark, "warehouse"), {}
    spark.range(4).write.parquet(f"{root}/input")
    for attempt in ("a", "b"):
        stream = spark.readStream.schema("id long").parquet(f"{root}/input")
        serving_sink(stream, "", f"{root}/{attempt}", fmt="warehouse", trigger={"availableNow": True},
                     replace_batch=lambda rows, batch: table.__setitem__(batch, rows.collect())).awaitTermination()
    assert [len(rows) for rows in table.values()] == [4] and all(r["batch_id"] == 0 for r in table[0])


def test_scoring_job_loads_a_retried_batch_once(spark, small_dir):
    """A serving batch whose commit is lost is loaded again and replaces itself in a
    warehouse, for which a dictionary stands in."""
    from vitalflow.plans.training import training_run

    table, loads = {}, []

    def replace_batch(rows, batch_id):
        loads.append(batch_id)
        table[batch_id] = rows.collect()

    root = new_work_dir(spark, "retried")
    messages = stream_source(spark, "parquet", f"{small_dir}/feed_messages.parquet")
    model = training_run(spark, small_dir).model_path
    layout = run_medallion(spark, messages, model, root, dt.date(2024, 2, 1), replace_batch=replace_batch)
    commit = f"{layout.checkpoint('serving')}/commits/0".replace("file:", "")
    os.remove(commit)
    os.remove(commit.replace("/0", "/.0.crc"))
    run_medallion(spark, messages, model, root, dt.date(2024, 2, 1), replace_batch=replace_batch)
    rows = [r for batch in table.values() for r in batch]
    assert loads.count(0) == 2 and len(rows) == read_layer(spark, layout, "gold").count()


def test_equal_training_rows_are_numbered_in_many_tasks(spark):
    from vitalflow.operators.ranks import number_in_order

    rows = spark.range(0, 40_000, numPartitions=8).selectExpr("1.0 as label", "id % 2 as x").withColumn("_row", F.monotonically_increasing_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few
    try:
        tasks = number_in_order(rows, ["label", "x", "_row"], "n").withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(t["count"] for t in tasks) < 10_000


def test_forest_ignores_the_shuffle_setting(spark, learnable):
    before, models = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        models.append(MD.fit_forest(MD.array_to_inputs(learnable), "label", 42, num_trees=3, max_depth=4).stages[-1].toDebugString.split("\n", 1)[1])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert models[0] == models[1]
