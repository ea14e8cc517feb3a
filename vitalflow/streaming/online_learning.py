"""An illness model that keeps learning from a stream of labelled patients.

Every micro-batch is predicted with the model so far and then learned from. The model is a
least-squares classifier kept as sums over all rows it has seen, so an update reads only
the new rows and the saved sums. Older rows count less with every batch, which lets the
model follow data that drifts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.spec import LAYER_INDICATORS, MEASURES, Measure
from vitalflow.streaming.tables import read_or_empty

# What is left of older rows' weight after a batch.
KEPT = 0.9
# Weight of the pull towards zero, in rows.
SHRINKAGE = 10.0
# Terms are whole numbers of this many steps, so their sums do not depend on row order.
STEPS = 256
FARTHEST = 4.0
MODEL_SCHEMA = "rows long, products array<double>, answers array<double>"


def model_terms(features: Column, measures: Sequence[Measure] = MEASURES) -> Column:
    """The terms of a 17-value model input as whole numbers: one, the indicators and gender,
    and for every measure its deviation from the healthy default, in size and squared too.
    Measures that are missing or no number count as the default, other inputs as zero."""

    def bounded(value: Column) -> Column:
        return F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))))

    first = len(LAYER_INDICATORS) + 1
    plain = F.array(F.lit(1.0), *[bounded(F.get(features, F.lit(i))) for i in range(first)])
    apart = F.array(*[bounded((F.get(features, F.lit(first + i)) / float(m.default_value) - 1) * FARTHEST) for i, m in enumerate(measures)])
    terms = F.concat(plain, apart, F.transform(apart, F.abs), F.transform(apart, lambda d: d * d))
    return F.transform(terms, lambda t: F.round(t * STEPS).cast("long"))


def term_sums(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and the sums of products of their ``terms`` with each other and with
    the answer (1 for label 1, else -1). Each task adds up its own rows first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                terms = np.stack(batch["terms"].to_numpy()).astype(np.int64)
                answers = np.where(batch["label"].to_numpy() == 1, 1, -1)
                total = total + np.concatenate([[len(batch)], (terms.T @ terms).ravel(), answers @ terms])
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "part": total})

    added = rows.select("terms", "label").mapInPandas(add, "at int, part long").groupBy("at").agg(F.sum("part").alias("total"))
    # One number for each pair of terms, however many rows there are.
    sums = np.array([r["total"] for r in added.orderBy("at").collect()], float)
    if not len(sums):
        return 0, np.zeros(0), np.zeros(0)
    size = int(len(sums) ** 0.5)
    return int(sums[0]), sums[1 : 1 + size * size], sums[1 + size * size :]


def weights_of(products: np.ndarray, answers: np.ndarray) -> list[float]:
    size = len(answers)
    return np.linalg.solve(products.reshape(size, size) + SHRINKAGE * STEPS**2 * np.eye(size), answers).tolist()


def learn_online(labelled: DataFrame, root: str, trigger: dict | None = None, measures: Sequence[Measure] = MEASURES) -> StreamingQuery:
    """Predict and then learn every micro-batch of ``labelled``, a stream with the columns
    ``label`` (0 or 1) and ``features``; others are passed on.

    Under ``root`` every batch leaves its predictions and the model after it. A batch starts
    from the model of the batch before, so one that is retried after a failure replaces its
    own results and learns nothing twice, and a restarted stream goes on with the last saved
    model. Rows without a label are predicted but not learned from. Nothing is drawn at
    random.
    """
    spark = labelled.sparkSession

    def step(rows: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, f"{root}/models/batch_id={batch_id - 1}", MODEL_SCHEMA).first()
        known = before is not None and before["rows"] > 0
        products, answers = (np.array(before["products"]), np.array(before["answers"])) if known else (0.0, 0.0)
        seen = before["rows"] if known else 0
        termed = rows.withColumn("terms", model_terms(F.col("features"), measures))
        prediction = F.lit(None).cast("int")
        if known:
            weights = F.array(*[F.lit(w) for w in weights_of(products, answers)])
            score = F.aggregate(F.zip_with("terms", weights, lambda t, w: t * w), F.lit(0.0), lambda a, x: a + x)
            prediction = (score >= 0).cast("int")
        predicted = termed.select(*rows.columns, F.lit(seen).cast("long").alias("learned_rows"), prediction.alias("prediction"))
        predicted.drop("features").write.mode("overwrite").parquet(f"{root}/predictions/batch_id={batch_id}")
        new, new_products, new_answers = term_sums(termed.where(F.col("label").isin(0, 1)))
        if new:
            products, answers = KEPT * products + new_products, KEPT * answers + new_answers
        state = (seen + new, np.ravel(products).tolist(), np.ravel(answers).tolist())
        spark.createDataFrame([state], MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/models/batch_id={batch_id}")

    writer = labelled.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def online_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All rows so far with the prediction made before they were learned from (null for the
    first batch) and the number of rows the model had learned from by then."""
    return spark.read.parquet(f"{root}/predictions").drop("batch_id")
