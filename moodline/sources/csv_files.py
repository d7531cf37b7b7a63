"""CSV folders: the exported post file and appended reply exports.

Writers quote fields holding commas, quotes or line breaks, double inner
quotes, trim nothing and put one header line in each written file. Readers
take a declared schema and keep quoted multi-line fields whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.timefmt import parse_wire

_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# An empty field is null and a quoted empty field is an empty text. The reader
# tells them apart only if its mark for null is not an empty text itself.
_WRITE = {"nullValue": "", "emptyValue": '""'}
_READ = {"nullValue": "\0"}


def append_csv(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to a CSV folder; each new file starts with a header."""
    rows.write.mode("append").options(**_CSV_OPTIONS, **_WRITE).csv(folder)


def read_csv_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of a CSV folder written by ``append_csv``, headers skipped."""
    return spark.read.options(**_CSV_OPTIONS, **_READ).schema(schema).csv(folder)


def drop_header_lines(rows: DataFrame) -> DataFrame:
    """Remove the header lines an appended CSV file repeats: rows whose every
    field equals its own column name."""
    is_header = None
    for c in rows.columns:
        cond = F.col(c).eqNullSafe(F.lit(c))
        is_header = cond if is_header is None else (is_header & cond)
    return rows.where(~is_header)


def read_export_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an appended CSV export with its header, dropping repeated header
    lines; every column stays text, verbatim."""
    return drop_header_lines(spark.read.options(**_CSV_OPTIONS, **_READ).schema(schema).csv(path))


def export_time(posted: str) -> Column:
    """A time as the export writes it, ``yyyy-MM-dd HH:mm:ss`` in UTC or with milliseconds and ``Z``; else null."""
    plain = parse_wire(F.concat(posted, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX",
                       r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}Z\z")
    return F.coalesce(plain, F.when(F.col(posted).rlike(r"Z\z"), parse_wire(posted)))


def export_number(text: str) -> Column:
    """A whole number written as digits, or as thousands like ``1.2K``; null for all else and beyond 64 bits."""
    form = r"^([0-9]+)(?:\.([0-9]{1,3}))?K\z"
    thousands = F.concat(F.regexp_extract(text, form, 1), F.rpad(F.regexp_extract(text, form, 2), 3, "0"))
    return F.when(F.col(text).rlike(form), thousands).when(F.col(text).rlike(r"^[0-9]+\z"), F.col(text)).try_cast("bigint")


def typed_export(rows: DataFrame) -> DataFrame:
    """Exported posts, one row per ``post_id``, with times and numbers in place of text.

    ``rows`` are all text, without header lines. A field that cannot be read
    becomes null and changes nothing else.
    """
    return rows.dropDuplicates(["post_id"]).select(
        "post_id", "user_name", export_time("posted").alias("posted"), "text",
        export_number("likes").alias("likes"), export_number("reposts").alias("reposts"))


def load_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The exported CSV files of ``folder`` as a typed table."""
    return typed_export(read_export_csv(spark, folder, schema))
