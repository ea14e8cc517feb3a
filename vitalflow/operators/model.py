"""Model input, random-forest training, scoring and persistence.

The saved model is a ``PipelineModel`` that carries its own input specification: a first
stage fills gaps (age indicators and gender with 0, measures with their healthy
defaults) and orders the 17 inputs as in training, then comes the forest.
Scoring therefore needs no settings beyond the model path, and batch and streaming
scoring run the same stages, on whole batches of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import band_bounded, feed_gender_from_training, indicator_columns
from vitalflow.operators.forest import grow_forest
from vitalflow.operators.ranks import number_in_order
from vitalflow.session import checkpointed
from vitalflow.spec import LAYER_INDICATORS, MEASURES, PLAIN_INDICATORS, Measure

PREDICTION = "prediction"
_INPUT_PREFIX = "_model_in_"
_PRED = "_model_prediction"

# The forest as the training job defines it: 100 trees, Gini impurity, sqrt(p) features
# per split, bootstrap samples, grown until leaves are pure or at this depth.
NUM_TREES = 100
MAX_DEPTH = 30
# Partitions of the training rows; a large cluster passes a multiple of its cores.
FOREST_PARTITIONS = 16


def model_input_columns(measures: Sequence[Measure] = MEASURES) -> list[str]:
    """Names of the model's 17 inputs, in order."""
    return list(LAYER_INDICATORS) + ["gender"] + [m.feature_name for m in measures]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def input_stage(measures: Sequence[Measure] = MEASURES) -> SQLTransformer:
    """Fill and order the model inputs; the statement is saved with the model."""
    fills = [0.0] * (len(LAYER_INDICATORS) + 1) + [float(m.default_value) for m in measures]
    parts = [
        f"CAST(coalesce(CAST({_quoted(name)} AS DOUBLE), {fill!r}) AS DOUBLE) AS {_INPUT_PREFIX}{i}"
        for i, (name, fill) in enumerate(zip(model_input_columns(measures), fills))
    ]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def training_feature_array(training: DataFrame, measures: Sequence[Measure] = MEASURES) -> Column:
    """The 17 training inputs of a training-table row as an array: six bounded age-band
    indicators, gender recoded to 1 = male (null -> 0), the ten measures as they stand."""
    band = band_bounded(F.col("age"))
    indicators = [c.cast("double") for c in indicator_columns(band, PLAIN_INDICATORS)]
    measures_cols = [F.col(_quoted(m.feature_name)).cast("double") for m in measures]
    return F.array(*indicators, feed_gender_from_training(F.col("gender")), *measures_cols)


def masked_feature_array(training: DataFrame, measures: Sequence[Measure] = MEASURES) -> Column:
    """The original training mode: age-band indicators, gender 0 and every measure at its
    default, on every row."""
    band = band_bounded(F.col("age"))
    indicators = [c.cast("double") for c in indicator_columns(band, PLAIN_INDICATORS)]
    return F.array(*indicators, F.lit(0.0), *[F.lit(float(m.default_value)) for m in measures])


def array_to_inputs(df: DataFrame, features: str = "features", measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Spread a 17-value feature array into the model's named input columns."""
    names = model_input_columns(measures)
    return df.select("*", *[F.col(features)[i].alias(name) for i, name in enumerate(names)])


def fit_forest(
    rows: DataFrame,
    label: str = "label",
    seed: int = 42,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    measures: Sequence[Measure] = MEASURES,
    partitions: int = FOREST_PARTITIONS,
) -> PipelineModel:
    """Fit the forest on rows holding the named model inputs and a label of 0 or 1.

    Rows are numbered in sort order and dealt out in turn to ``partitions`` partitions,
    so equal rows spread over all of them. What a tree draws follows from the rows' numbers,
    so the model depends only on the data and the seed.
    """
    # The last column only tells equal rows apart, so that they are numbered in many tasks.
    names = model_input_columns(measures)
    inputs = [_quoted(c) for c in [label, *names]]
    numbered = number_in_order(rows.select(*inputs, F.monotonically_increasing_id().alias("_row")), [*inputs, "_row"], "_number").drop("_row")
    dealt = checkpointed(numbered.repartitionById(partitions, (F.col("_number") % partitions).cast("int")))
    filling = input_stage(measures)
    forest = grow_forest(filling.transform(dealt), "_number", label, [f"{_INPUT_PREFIX}{i}" for i in range(len(names))], num_trees, max_depth, seed)
    return PipelineModel([filling, forest.setPredictionCol(_PRED)])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append an int ``prediction`` (0 healthy, 1 ill) to batch or streaming rows."""
    scored = model.transform(df)
    temp = [c for c in scored.columns if c.startswith(_INPUT_PREFIX)] + [_PRED]
    return scored.withColumn(PREDICTION, F.col(_PRED).cast("int")).drop(*temp)


def save_model(model: PipelineModel, path: str) -> str:
    """Save to a new folder; an existing folder is an error, never replaced."""
    model.write().save(path)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def feature_importances(model: PipelineModel, spark: SparkSession, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """One row per model input: its position, name and the forest's importance."""
    weights = model.stages[-1].importances(spark)
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(model_input_columns(measures), weights))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
