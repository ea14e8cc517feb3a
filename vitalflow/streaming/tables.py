"""Result tables that every micro-batch rewrites.

A table has two slots under its root. A batch reads the slot of the batch before it and
overwrites the other, so a batch that is retried finds the table as it was and writes the
same rows again. Rows carry their batch, and those of the latest batch are the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, empty before its first batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return spark.read.schema(schema).parquet(path) if files.exists(folder) else spark.createDataFrame([], schema)


def slot(root: str, batch_id: int) -> str:
    return f"{root}/table/slot={batch_id % 2}"


def with_batch(schema) -> T.StructType:
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return T.StructType([*fields.fields, T.StructField("batch_id", T.LongType())])


def table_before(spark: SparkSession, root: str, schema, batch_id: int) -> DataFrame:
    """The table as the batch before ``batch_id`` left it."""
    rows = read_or_empty(spark, slot(root, batch_id - 1), with_batch(schema))
    return rows.where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def write_table(rows: DataFrame, root: str, batch_id: int) -> None:
    """Make ``rows`` the table of ``batch_id``."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(slot(root, batch_id))


def current_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """The result table as the latest batch left it."""
    rows = read_or_empty(spark, f"{root}/table", with_batch(schema))
    latest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(latest)).select(*[f.name for f in with_batch(schema).fields[:-1]])
