"""Finding the patient that a mistyped id means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed


def plain_id(text: Column) -> Column:
    """An id without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def _segments(text: Column, size: Column, parts: int, shift: int) -> Column:
    """The parts of a text as (size, part, text), cut as a text of ``size`` characters is;
    up to ``shift`` places away, since earlier edits move them."""
    edge = [F.floor(size * i / parts).cast("int") for i in range(parts + 1)]
    keys = [F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring(text, edge[i] + 1 + by, edge[i + 1] - edge[i]).alias("text"))
            for i in range(parts) for by in range(-shift, shift + 1)]
    starts = [edge[i] + by for i in range(parts) for by in range(-shift, shift + 1)]
    return F.array_distinct(F.array_compact(F.array(*[F.when(start >= 0, key) for key, start in zip(keys, starts)])))


def link_ids(ids: DataFrame, patients: DataFrame, max_distance: int = 2) -> DataFrame:
    """(source_id, Id, distance) for every row of ``ids`` (source_id, distinct).

    ``Id`` is the one patient at the smallest edit distance, up to ``max_distance``; both
    are null if none is that near or several are equally near. White space around ids and
    upper case do not count. Ids are cut into one part more than edits are allowed, so at
    least one part of the right patient's id is unharmed, at most that many places away:
    patients are looked up by their parts, and no two tables are compared row by row.
    Ids should differ in all their parts, as random ones do.
    """
    parts = max_distance + 1
    known = patients.select("Id", plain_id(F.col("Id")).alias("known")).where("known is not null").distinct()
    asked = checkpointed(ids.select("source_id", plain_id(F.col("source_id")).alias("asked")))
    size = F.char_length("known")
    table = known.select("Id", "known", F.explode(_segments(F.col("known"), size, parts, 0)).alias("key"))
    near_sizes = F.explode(F.sequence(F.greatest(F.char_length("asked") - max_distance, F.lit(0)), F.char_length("asked") + max_distance))
    probes = asked.withColumn("size", near_sizes).select("source_id", "asked", F.explode(_segments(F.col("asked"), F.col("size"), parts, max_distance)).alias("key"))
    pairs = probes.join(table, "key").select("source_id", "asked", "Id", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "known", max_distance)).where("distance >= 0")
    nearest = near.groupBy("source_id", "distance").agg(F.min("Id").alias("Id"), F.count(F.lit(1)).alias("n"))
    best = nearest.withColumn("_place", F.row_number().over(Window.partitionBy("source_id").orderBy("distance"))).where("_place = 1 and n = 1")
    return asked.select("source_id").join(best.select("source_id", "Id", "distance"), "source_id", "left")


def unknown_ids(patients: DataFrame, *tables: DataFrame) -> DataFrame:
    """(source_id): every distinct PATIENT of the tables that is no patient's Id."""
    found = None
    for table in tables:
        one = table.select(F.col("PATIENT").alias("source_id")).where("source_id is not null").distinct()
        found = one if found is None else found.unionByName(one)
    return found.distinct().join(patients.select("Id"), F.col("source_id") == F.col("Id"), "left_anti")
