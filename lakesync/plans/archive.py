"""An archive of a table in monthly folders and in formats that other tools read: CSV, JSON lines and ORC.

The files hold every value exactly: NULL and empty text stay apart, white space, quotes and line ends
stay inside their field, and instants keep their microseconds and name their offset. Text formats are
compressed with gzip, as they repeat column names and values in every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.functions.text import nested_to_json
from lakesync.session import utc, work_dir
from lakesync.sources.tables import read

INSTANT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# A quote inside a field is doubled. A NULL is an empty field, and empty text is a quoted one.
CSV = {**INSTANT, "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "quoteAll": "false",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
GZIP = {"compression": "gzip"}
WRITE_OPTIONS = {"csv": {**CSV, **GZIP}, "json": {**INSTANT, **GZIP, "ignoreNullFields": "false"}, "orc": {}}
# Spark's reader gives an empty field this value, to tell it from empty text; no text may equal it.
NO_VALUE = "\ue000no value\ue000"
READ_OPTIONS = {"csv": {**CSV, "nullValue": NO_VALUE, "emptyValue": "", "multiLine": "true", "enforceSchema": "false"}, "json": INSTANT, "orc": {}}
ROWS_PER_FILE = 1_000_000  # a compressed file is read by one task


def archived_columns(df: DataFrame, file_format: str) -> DataFrame:
    """The columns as a format can hold them: CSV has objects as JSON text."""
    if file_format != "csv":
        return df
    nested = {f.name: nested_to_json(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, StructType)}
    return df.withColumns(nested) if nested else df


def archive_by_month(df: DataFrame, time_col: str, path: str, file_format: str) -> None:
    """Write a table into folders ``month=<first day>``, in UTC; rows without a time have a folder of their own.

    Only the months in ``df`` are replaced, so a month can be archived again.
    """
    dated = archived_columns(df, file_format).withColumn("month", F.trunc(F.to_date(F.col(f"`{time_col}`")), "month"))
    (dated.hint("rebalance", "month").write.format(file_format).options(**WRITE_OPTIONS[file_format]).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("month").save(path))


def read_archive(spark: SparkSession, path: str, file_format: str, schema: StructType) -> DataFrame:
    """An archive with the columns of the table it was made from, and ``month``."""
    fields = [StructField(f.name, StringType()) if file_format == "csv" and isinstance(f.dataType, StructType) else f for f in schema.fields]
    whole = StructType([*fields, *StructType.fromDDL("month date").fields])
    return spark.read.format(file_format).options(**READ_OPTIONS[file_format]).schema(whole).load(path)


def archive_monthly_formats_report(spark: SparkSession, root: str) -> DataFrame:
    """The contact history, archived in every format and read back."""
    utc(spark)
    contacts, out, result = read(spark, root, "contact_src"), work_dir(spark, "archive"), None
    for file_format in WRITE_OPTIONS:
        archive_by_month(contacts, "LastModifiedDate", f"{out}/{file_format}", file_format)
        rows = read_archive(spark, f"{out}/{file_format}", file_format, contacts.schema).select(
            F.lit(file_format).alias("file_format"), "month", "Id", "FirstName", "Email", "MailingStreet", "LastModifiedDate")
        result = rows if result is None else result.union(rows)
    return result
