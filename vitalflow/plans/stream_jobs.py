"""Streaming jobs over a folder of tables: train the model, then stream the
recorded feed through all layers from its earliest message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.plans.settings import SNAPSHOT_AS_OF
from vitalflow.plans.training import training_run
from vitalflow.session import new_work_dir
from vitalflow.sources.feed import stream_source
from vitalflow.sources.tables import table_path
from vitalflow.streaming.medallion import LAYERS, read_layer, run_medallion


def medallion_stream_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The serving table after the whole feed has streamed through a fresh run."""
    run = training_run(spark, tables_dir)
    source = stream_source(spark, "parquet", table_path(tables_dir, "feed_messages"))
    layout = run_medallion(spark, source, run.model_path, new_work_dir(spark, "medallion"), as_of)
    return read_layer(spark, layout, "serving")


def serving_load_stream_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The serving table loaded batch by batch from the gold stream (one row per message)."""
    return medallion_stream_job(spark, tables_dir, as_of)


def _layer(spark: SparkSession, tables_dir: str, layers: tuple[str, ...]) -> DataFrame:
    """The last of the first few layers; a model is fitted only if one of them scores."""
    model = training_run(spark, tables_dir).model_path if "gold" in layers else None
    source = stream_source(spark, "parquet", table_path(tables_dir, "feed_messages"))
    layout = run_medallion(spark, source, model, new_work_dir(spark, "medallion"), SNAPSHOT_AS_OF, layers=layers)
    return read_layer(spark, layout, layers[-1])


def bronze_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table a fresh run of the scoring job leaves behind."""
    return _layer(spark, tables_dir, LAYERS[:1])


def silver_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table a fresh run of the scoring job leaves behind."""
    return _layer(spark, tables_dir, LAYERS[:2])


def gold_scoring_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table a fresh run of the scoring job leaves behind."""
    return _layer(spark, tables_dir, LAYERS[:3])
