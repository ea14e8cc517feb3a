"""The training job: training table -> features -> exact stratified split -> SMOTE ->
random forest -> hold-out evaluation, with the model saved with its input specification.

Run as a job::

    python -m vitalflow.plans.training --tables <folder> --model <folder> [--seed 42] [--masked]

``--tables`` is a folder of the clinical tables; the fitted model is written to ``--model``.
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import band_bounded, indicator_columns
from vitalflow.operators import metrics as MT
from vitalflow.operators import model as MD
from vitalflow.operators import sampling as SM
from vitalflow.operators.measures import load_measures
from vitalflow.plans.cohort import prepare_training_table_job
from vitalflow.plans.settings import NEIGHBOURS, SEED, SNAPSHOT_AS_OF, TEST_FRACTION
from vitalflow.session import checkpointed, new_work_dir
from vitalflow.sources.tables import read_table
from vitalflow.spec import PLAIN_INDICATORS

log = logging.getLogger(__name__)


@dataclass
class TrainingRun:
    """Everything one training run produces. DataFrames are lazy or checkpointed."""

    training: DataFrame
    features: DataFrame
    split: DataFrame
    balanced: DataFrame
    model: PipelineModel
    model_path: str
    predictions: DataFrame
    label_counts: DataFrame
    resampled_counts: DataFrame
    confusion: DataFrame
    report: DataFrame


def training_age_features(training: DataFrame) -> DataFrame:
    """Id, age, the bounded age band and its six indicators."""
    band = band_bounded(F.col("age"))
    return training.select("Id", "age", band.alias("age_group"), *indicator_columns(band, PLAIN_INDICATORS))


def assemble_training_features(training: DataFrame, masked: bool = False, measures=None) -> DataFrame:
    """Id, label (is_ill as double) and the 17-value feature array in model order."""
    kwargs = {"measures": measures} if measures else {}
    array = MD.masked_feature_array(training, **kwargs) if masked else MD.training_feature_array(training, **kwargs)
    return training.select("Id", F.col("is_ill").cast("double").alias("label"), array.alias("features"))


def cohort_band_profile(training: DataFrame) -> DataFrame:
    """Rows and mean glucose / creatinine per (age band, class) of the training table."""
    band = band_bounded(F.col("age")).alias("age_group")
    return training.groupBy(band, "is_ill").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("glucose").alias("mean_glucose"),
        F.avg("creatinine").alias("mean_creatinine"),
    )


def report_with_accuracy(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """The classification report plus an 'accuracy' row (accuracy in each score column)."""
    report = MT.classification_report(scored, label, prediction)
    acc = MT.accuracy(scored, label, prediction).select(
        F.lit("accuracy").alias("class"),
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("recall"),
        F.col("accuracy").alias("f1"),
        F.col("rows").alias("support"),
    )
    return report.unionByName(acc)


def train_and_evaluate(
    training: DataFrame,
    model_path: str,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    k: int = NEIGHBOURS,
    masked: bool = False,
    measures=None,
    exact_neighbours: bool = True,
    partitions: int = MD.FOREST_PARTITIONS,
) -> TrainingRun:
    """The whole training job. ``masked`` reproduces the original mode in which gender and
    every measure are constants; it is off by default. The forest is fitted on
    ``partitions`` partitions: a large cluster passes a multiple of its cores. The same
    number gives the same model on any cluster."""
    training = checkpointed(training)
    features = assemble_training_features(training, masked, measures)
    split = checkpointed(SM.stratified_split(training.select("Id", "is_ill"), "Id", "is_ill", test_fraction, seed))
    parts = features.join(split.select("Id", "is_test"), "Id", "inner")
    train = parts.where(~F.col("is_test")).drop("is_test")
    test = parts.where(F.col("is_test")).drop("is_test")
    balanced = checkpointed(SM.smote(train, "Id", "label", "features", k, seed, SM.NeighbourSearch(exact=exact_neighbours)))
    model = MD.fit_forest(MD.array_to_inputs(balanced), "label", seed, partitions=partitions)
    MD.save_model(model, model_path)
    scored = MD.predict(model, MD.array_to_inputs(test))
    predictions = checkpointed(scored.select("Id", F.col("label").cast("int").alias("is_ill"), "prediction"))
    return TrainingRun(
        training=training,
        features=features,
        split=split,
        balanced=balanced,
        model=model,
        model_path=model_path,
        predictions=predictions,
        label_counts=MT.label_distribution(training, "is_ill"),
        resampled_counts=MT.label_distribution(balanced, "label"),
        confusion=MT.confusion_matrix(predictions, "is_ill", "prediction"),
        report=report_with_accuracy(predictions, "is_ill", "prediction"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables. Each fits its own run, on the tables as they are then.


def training_run(spark: SparkSession, tables_dir: str, seed: int = SEED, masked: bool = False,
                 as_of=SNAPSHOT_AS_OF) -> TrainingRun:
    """Prepare the training table, then train and evaluate a model in a new folder."""
    measures = load_measures(read_table(spark, tables_dir, "measures"))
    training = prepare_training_table_job(spark, tables_dir, as_of, measures)
    return train_and_evaluate(training, new_work_dir(spark, "model"), seed=seed, masked=masked, measures=measures)


def training_age_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_age_features(prepare_training_table_job(spark, tables_dir))


def assemble_training_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = load_measures(read_table(spark, tables_dir, "measures"))
    return assemble_training_features(prepare_training_table_job(spark, tables_dir), measures=measures)


def cohort_band_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_band_profile(prepare_training_table_job(spark, tables_dir))


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.label_distribution(prepare_training_table_job(spark, tables_dir), "is_ill")


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = prepare_training_table_job(spark, tables_dir).select("Id", "is_ill")
    return SM.stratified_split(training, "Id", "is_ill", TEST_FRACTION, SEED)


def split_label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = stratified_split_job(spark, tables_dir)
    part = F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("part")
    return split.groupBy(part, "is_ill").agg(F.count(F.lit(1)).alias("rows"))


def train_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured train rows of the split. The training table is built once and
    checkpointed, and both the features and the split are derived from it."""
    measures = load_measures(read_table(spark, tables_dir, "measures"))
    training = checkpointed(prepare_training_table_job(spark, tables_dir, measures=measures))
    features = assemble_training_features(training, measures=measures)
    split = SM.stratified_split(training.select("Id", "is_ill"), "Id", "is_ill", TEST_FRACTION, SEED)
    return features.join(split.where(~F.col("is_test")).select("Id"), "Id", "inner")


def smote_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.smote(train_part(spark, tables_dir), "Id", "label", "features", NEIGHBOURS, SEED)


def smote_balance_approximate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.smote(train_part(spark, tables_dir), "Id", "label", "features", NEIGHBOURS, SEED,
                    SM.NeighbourSearch(exact=False))


def resampled_label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    balanced = smote_balance_job(spark, tables_dir)
    return balanced.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("synthetic")).alias("original")
    )


def train_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest, summarised as one importance per model input."""
    return MD.feature_importances(training_run(spark, tables_dir).model, spark)


def score_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_run(spark, tables_dir).predictions


def train_and_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_run(spark, tables_dir).report


def train_and_evaluate_masked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = training_run(spark, tables_dir, masked=True)
    bands = training_age_features(run.training).select("Id", "age_group")
    return run.predictions.join(bands, "Id", "inner").select("Id", "is_ill", "age_group", "prediction")


def persist_and_reload_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the test rows with the fitted model and with the copy loaded from its folder
    in a new session; the two predictions agree row by row."""
    run = training_run(spark, tables_dir)
    fresh = spark.newSession()
    reloaded = MD.load_model(run.model_path, fresh)
    test = run.features.join(run.split.where(F.col("is_test")).select("Id"), "Id", "inner")
    inputs = MD.array_to_inputs(test)
    before = MD.predict(run.model, inputs).select("Id", F.col("prediction").alias("prediction_before"))
    after = MD.predict(reloaded, inputs).select("Id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "Id", "inner")


def mask_training_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, label and the masked model input (age indicators, gender 0, default measures)."""
    measures = load_measures(read_table(spark, tables_dir, "measures"))
    return assemble_training_features(prepare_training_table_job(spark, tables_dir), masked=True, measures=measures)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Train and evaluate the illness model.")
    parser.add_argument("--tables", required=True, help="folder of patients, conditions, observations, measures")
    parser.add_argument("--model", required=True, help="folder to write the fitted model to")
    parser.add_argument("--seed", type=int, default=SEED)
    parser.add_argument("--as-of", default=None, help="processing date (YYYY-MM-DD); default today")
    parser.add_argument("--masked", action="store_true", help="train on constant gender and measures")
    parser.add_argument("--neighbours", choices=["exact", "approximate"], default="exact", help="search for SMOTE neighbours")
    parser.add_argument("--partitions", type=int, default=MD.FOREST_PARTITIONS, help="partitions to fit the forest on, such as twice the cluster's cores")
    args = parser.parse_args(argv)
    from vitalflow.session import build_session

    spark = build_session("vitalflow-training")
    measures = load_measures(read_table(spark, args.tables, "measures"))
    training = prepare_training_table_job(spark, args.tables, args.as_of)
    run = train_and_evaluate(training, args.model, seed=args.seed, masked=args.masked, measures=measures,
                             exact_neighbours=args.neighbours == "exact", partitions=args.partitions)
    print("Class counts before the split:")
    run.label_counts.show()
    print("Class counts after resampling (training part):")
    run.resampled_counts.show()
    print("Confusion matrix of the test part:")
    run.confusion.orderBy("label", "prediction").show()
    print("Hold-out scores:")
    run.report.show(truncate=False)
    print(f"Model saved to {args.model}")


if __name__ == "__main__":
    main()
