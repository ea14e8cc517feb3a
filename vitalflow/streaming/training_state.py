"""The training table kept up to date from new observation files alone.

What the table needs of the observations is one mergeable row per patient. That state is
stored between runs; a run reads only the files that came since the last one, which the
stream's checkpoint knows, and merges them in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalflow.operators import cohort as C
from vitalflow.spec import MEASURES, OBSERVATIONS_SCHEMA, Measure
from vitalflow.streaming.tables import current_table, table_before, write_table


def _state_schema(spark: SparkSession, measures: Sequence[Measure]):
    return C.observation_state(spark.createDataFrame([], OBSERVATIONS_SCHEMA), measures).schema


def add_new_observations(spark: SparkSession, folder: str, root: str, measures: Sequence[Measure] = MEASURES) -> int:
    """Merge the files that are new in ``folder`` into the state under ``root``; returns how
    many rows were read. Files must not change once they are there. A run that failed
    part-way is finished by the next one, with no row counted twice."""
    schema = _state_schema(spark, measures)

    def merge(rows: DataFrame, batch_id: int) -> None:
        states = table_before(spark, root, schema, batch_id).unionByName(C.observation_state(rows, measures))
        write_table(C.merge_states(states, measures), root, batch_id)

    stream = spark.readStream.schema(OBSERVATIONS_SCHEMA).parquet(folder)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(p.numInputRows for p in query.recentProgress)


def current_training_table(patients: DataFrame, conditions: DataFrame, root: str, as_of=None, min_valid: int = C.MIN_VALID_FEATURES,
                           measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The training table from the state, equal to one made from all observations."""
    spark = patients.sparkSession
    summary = C.summary_of_state(current_table(spark, root, _state_schema(spark, measures)), measures)
    return C.complete_and_fill(C.features_of_summary(patients, conditions, summary, as_of, measures), min_valid, measures)
