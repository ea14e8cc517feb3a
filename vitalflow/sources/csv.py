"""Headed CSV exports: read with a declared schema, written so they read back unchanged.

Fields are quoted, with doubled quotes inside; leading and trailing spaces and line breaks
are kept; timestamps are ISO 8601 in UTC with 'Z'. Files are written in parallel, each of
at most ``ROWS_PER_FILE`` rows, since one task reads a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_FILE = 250_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, options: dict | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read headed CSV. With a schema, types are declared and never inferred; without one
    every column is read as text.

    Quoted values may hold line breaks, for which a file is read by one task. For huge
    single files without such values, ``line_breaks=False`` reads each file in parallel.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(line_breaks).lower(), **(options or {})})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write headed CSV that ``csv_scan`` reads back value for value. An existing target
    is an error unless the caller asks for another ``mode``."""
    write_opts = {**CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "quoteAll": "true",
                  "maxRecordsPerFile": ROWS_PER_FILE, **(options or {})}
    df.write.mode(mode).options(**write_opts).csv(path)
