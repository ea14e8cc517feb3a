"""Gender codes. The training table codes male as 0; the feed and the model code male as 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def training_gender_code(gender: Column) -> Column:
    """'M' -> 0, 'F' -> 1, anything else (including other case) -> null."""
    return F.when(gender == F.lit("M"), F.lit(0)).when(gender == F.lit("F"), F.lit(1)).cast("int")


def feed_gender_from_training(code: Column) -> Column:
    """Training code (0 male, 1 female) -> model code (1 male, 0 female); null -> 0.0."""
    return F.when(code == 0, F.lit(1.0)).when(code == 1, F.lit(0.0)).otherwise(F.lit(0.0))
