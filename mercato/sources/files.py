"""CSV and JSON edges: histories and reports in CSV, landed API payloads in JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import path_exists

#: Texts may hold quotes, line breaks and blanks at their ends; all survive.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: A text may span lines, so a CSV file is read by one task; this keeps files small.
ROWS_PER_FILE = 1_000_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             columns: list[str] | None = None, missing_ok: bool = True) -> DataFrame:
    """Read a header CSV with a declared schema; a missing history reads as empty.

    CSV does not tell an empty text from a missing one: both are null.
    """
    if missing_ok and not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.select(*columns) if columns else df


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV cannot hold nested values: arrays, maps and structs are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        elif isinstance(field.dataType, T.NullType):
            cols.append(F.col(f"`{field.name}`").cast("string").alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def csv_overwrite(df: DataFrame, path: str) -> None:
    """Full refresh of a dimension or report, with a header."""
    (_csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def csv_append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add one batch to a CSV history, in a folder per value of ``partition_by``."""
    (_csv_ready(df).write.mode("append").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*partition_by).csv(path))


def payload_scan(spark: SparkSession, path: str, schema: T.StructType,
                 corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Landed API payloads (JSON lines) with a declared schema.

    Records that do not parse keep their raw text in ``corrupt_column``.
    """
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(full)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column)
            .json(path))


def sheet_scan(spark: SparkSession, path: str, id_columns: list[str],
               schema: T.StructType | None = None) -> DataFrame:
    """An exported stock sheet: id columns as they are, every other column a quantity.

    Cells that are not numbers become null instead of failing the read.  Without a
    ``schema`` the columns are those of the header, all text.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    raw = (reader.schema(schema) if schema else reader).csv(path)
    cols = [F.col(f"`{c}`") if c in id_columns
            else F.col(f"`{c}`").try_cast("decimal(18,4)").alias(c)
            for c in raw.columns]
    return raw.select(*cols)
