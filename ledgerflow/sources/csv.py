"""Reading headered CSV exports of raw transactions.

Every column is read as a string with a declared schema (no inference, so
a large export is scanned once), quoted fields may span lines, and an empty
field comes back as '' rather than null, exactly as a CSV reader hands rows
to the publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.schemas import RAW_FIELDS


def scan_csv_export(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """All-string rows of a headered CSV export; empty fields as ''."""
    cols = columns or RAW_FIELDS
    schema = StructType([StructField(c, StringType()) for c in cols])
    df = (spark.read.schema(schema)
               .option("header", "true").option("multiLine", "true")
               .option("escape", '"').option("emptyValue", "")
               .option("ignoreLeadingWhiteSpace", "false")
               .option("ignoreTrailingWhiteSpace", "false")
               .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
