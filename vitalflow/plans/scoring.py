"""Feed jobs in batch form: the message table decoded, typed, banded and checked.

These are the same operators the streaming job runs per micro-batch; here they read the
recorded messages as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import age_at_scoring, band_open, calendar_age, indicator_columns
from vitalflow.operators import feed as FD
from vitalflow.operators.cohort import as_of_column
from vitalflow.operators.measures import load_measures
from vitalflow.plans.settings import SNAPSHOT_AS_OF
from vitalflow.spec import PLAIN_INDICATORS
from vitalflow.sources.tables import read_table

IDENTITY = ("partition", "offset")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def decode_feed_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze record of every message: the 14 wire fields as text."""
    return FD.decode_json(_messages(spark, tables_dir))


def cast_silver_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 wire fields of every message with their silver types."""
    return FD.cast_silver(FD.decode_json(_messages(spark, tables_dir)))


def silver_table_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The 22-column silver record of every message."""
    return FD.silver_table(FD.decode_json(_messages(spark, tables_dir)), as_of_column(as_of))


def age_at_scoring_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    typed = cast_silver_types_job(spark, tables_dir)
    return typed.select("patient_id", "birthday", age_at_scoring(F.col("birthday"), as_of_column(as_of)).alias("age"))


def scoring_age_bands_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    ages = age_at_scoring_job(spark, tables_dir, as_of).withColumn("age_group", band_open(F.col("age")))
    return ages.select("patient_id", "age", "age_group", *indicator_columns(F.col("age_group"), PLAIN_INDICATORS))


def calendar_age_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    typed = FD.cast_silver(FD.decode_json(_messages(spark, tables_dir), keep=IDENTITY), keep=IDENTITY)
    return typed.select(*IDENTITY, "patient_id", "birthday",
                        calendar_age(F.col("birthday"), as_of_column(as_of)).alias("calendar_age"))


def validate_feed_records_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    typed = FD.cast_silver(FD.decode_json(_messages(spark, tables_dir), keep=IDENTITY), keep=IDENTITY)
    checked = FD.validate_records(typed, as_of_column(as_of))
    return checked.select(*IDENTITY, "patient_id", "birthday", "calendar_age", "reject_reason")


def feed_field_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.field_quality(_messages(spark, tables_dir))


def scoring_features_job(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """patient_id and the 17-value model input of every silver record, gaps filled with defaults."""
    measures = load_measures(read_table(spark, tables_dir, "measures"))
    silver = silver_table_job(spark, tables_dir, as_of)
    return silver.select("patient_id", FD.model_feature_array(silver, F.col("gender"), measures).alias("features"))
