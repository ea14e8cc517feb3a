"""The scoring job as four chained streaming queries, one checkpoint each.

bronze:  broker records -> the 14 wire fields as text (decoded JSON)
silver:  bronze -> typed fields, age at the processing date, open-top band, indicators
gold:    silver -> silver + prediction of the saved model
serving: gold -> 14-column serving rows, loaded per micro-batch, idempotent per batch

Each layer is a table under ``root`` that the next query reads as a file stream, so a
stop at any point (also mid-batch) resumes from the stored offsets of every layer, and
the file sinks' commit logs keep a re-run batch from being appended twice. Late,
repeated and malformed messages flow through like any other: no layer filters, keys or
holds state, so none needs a watermark.

Run as a job::

    python -m vitalflow.streaming.medallion --source-format kafka \\
        --option kafka.bootstrap.servers=host:9092 --option subscribe=vitals_feed \\
        --model <folder> --root <folder> [--as-of YYYY-MM-DD] [--available-now]
"""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators import feed as FD
from vitalflow.operators import model as MD
from vitalflow.operators.cohort import as_of_column
from vitalflow.sources.feed import stream_source
from vitalflow.sources.sinks import layer_sink, serving_sink
from vitalflow.spec import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA


@dataclass(frozen=True)
class Layout:
    """Table and checkpoint folders of the four layers under one root."""

    root: str

    def table(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{layer}"


LAYERS = ("bronze", "silver", "gold", "serving")
ReplaceBatch = Callable[[DataFrame, int], None]


def bronze_stream(messages: DataFrame) -> DataFrame:
    return FD.decode_json(messages)


def silver_stream(bronze: DataFrame, as_of) -> DataFrame:
    return FD.silver_table(bronze, as_of_column(as_of))


def gold_stream(silver: DataFrame, model) -> DataFrame:
    return FD.conform_schema(MD.predict(model, silver), GOLD_SCHEMA)


def _layer_input(spark: SparkSession, layout: Layout, layer: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(layout.table(layer))


def start_layer(spark: SparkSession, layer: str, layout: Layout, source: DataFrame | None = None, model=None,
                as_of=None, trigger: dict | None = None, max_files: int | None = None,
                serving_format: str = "parquet", serving_options: dict | None = None, replace_batch: ReplaceBatch | None = None) -> StreamingQuery:
    """Start one layer's query; bronze needs ``source``, gold needs ``model``. Serving rows
    go to a table under the root, or wherever ``replace_batch`` writes them."""
    if layer == "bronze":
        return layer_sink(bronze_stream(source), layout.table("bronze"), layout.checkpoint("bronze"), trigger=trigger)
    if layer == "silver":
        bronze = _layer_input(spark, layout, "bronze", BRONZE_SCHEMA, max_files)
        return layer_sink(silver_stream(bronze, as_of), layout.table("silver"), layout.checkpoint("silver"), trigger=trigger)
    if layer == "gold":
        silver = _layer_input(spark, layout, "silver", SILVER_SCHEMA, max_files)
        return layer_sink(gold_stream(silver, model), layout.table("gold"), layout.checkpoint("gold"), trigger=trigger)
    gold = _layer_input(spark, layout, "gold", GOLD_SCHEMA, max_files)
    return serving_sink(FD.serving_projection(gold), layout.table("serving"), layout.checkpoint("serving"),
                        fmt=serving_format, options=serving_options, trigger=trigger, replace_batch=replace_batch)


def ensure_layer_tables(spark: SparkSession, layout: Layout) -> None:
    """Create empty layer tables so downstream file streams can start before data arrives."""
    for layer in ("bronze", "silver", "gold"):
        path = layout.table(layer)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            fs.mkdirs(jvm_path)


def run_medallion(spark: SparkSession, source: DataFrame, model_path: str | None, root: str, as_of=None,
                  available_now: bool = True, serving_format: str = "parquet",
                  serving_options: dict | None = None, layers: Sequence[str] = LAYERS, replace_batch: ReplaceBatch | None = None) -> Layout:
    """Run the four layers, or the first few; only gold needs the model. With ``available_now`` each layer drains everything available
    in order and stops (a bounded run); otherwise all four run continuously until stopped.

    ``replace_batch(rows, batch_id)`` loads serving rows into a target that is no file
    table, such as a warehouse: it deletes what the target holds of that batch and writes
    the rows, so that a batch retried after a failure is there once."""
    layout = Layout(root)
    model = MD.load_model(model_path, spark) if "gold" in layers else None
    ensure_layer_tables(spark, layout)
    if available_now:
        for layer in layers:
            query = start_layer(spark, layer, layout, source, model, as_of, {"availableNow": True},
                                serving_format=serving_format, serving_options=serving_options, replace_batch=replace_batch)
            query.awaitTermination()
        return layout
    queries: list[StreamingQuery] = []
    try:
        for layer in layers:
            queries.append(start_layer(spark, layer, layout, source, model, as_of, serving_format=serving_format,
                                       serving_options=serving_options, replace_batch=replace_batch))
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            q.stop()
    return layout


def read_layer(spark: SparkSession, layout: Layout, layer: str) -> DataFrame:
    """A layer table as a batch DataFrame (the serving table without its batch column)."""
    df = spark.read.parquet(layout.table(layer))
    return df.drop("batch_id") if layer == "serving" else df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score the vital-sign feed through bronze, silver, gold and serving.")
    parser.add_argument("--source-format", default="kafka")
    parser.add_argument("--source-path", default=None, help="folder or file of recorded messages (file formats)")
    parser.add_argument("--option", action="append", default=[], help="source option key=value")
    parser.add_argument("--model", required=True)
    parser.add_argument("--root", required=True, help="folder of the layer tables and checkpoints")
    parser.add_argument("--as-of", default=None, help="processing date; default today")
    parser.add_argument("--serving-format", default="parquet")
    parser.add_argument("--serving-option", action="append", default=[], help="serving target option key=value")
    parser.add_argument("--serving-writer", default=None, metavar="MODULE:FUNCTION",
                        help="function of (rows, batch_id) that replaces a batch in a warehouse")
    parser.add_argument("--available-now", action="store_true", help="drain what is available and stop")
    args = parser.parse_args(argv)
    from vitalflow.session import build_session

    spark = build_session("vitalflow-scoring")
    options = dict(kv.split("=", 1) for kv in args.option)
    if args.source_format == "kafka":
        source = stream_source(spark, "kafka", options)
    else:
        source = stream_source(spark, args.source_format, args.source_path, options)
    run_medallion(spark, source, args.model, args.root, args.as_of, available_now=args.available_now,
                  serving_format=args.serving_format, serving_options=dict(kv.split("=", 1) for kv in args.serving_option),
                  replace_batch=pkgutil.resolve_name(args.serving_writer) if args.serving_writer else None)


if __name__ == "__main__":
    main()
