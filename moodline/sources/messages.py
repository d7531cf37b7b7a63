"""Decode raw post messages into typed posts and quarantined rejects.

A message value must be valid UTF-8 holding one JSON object whose ``id`` is
a non-empty string, whose ``text`` is a string and whose ``created_at`` is a
string ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by ``Z``, ``+HH`` or ``+HHMM``
naming a real instant. ``tags`` is kept when it is a string; ``withheld``
keeps the JSON text of any non-null value; unknown fields are ignored.

The value is parsed once into a VARIANT, so a JSON type can be told apart
from its text (the number 1 is not the string "1"). Every message lands in
exactly one of the two outputs: decoded posts or rejects with a reason.
The same functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.timefmt import parse_wire

REASONS = ("bad_json", "missing_id", "missing_text", "bad_created_at")
TEXT_FIELDS = ("id", "text", "tags", "created_at")
DECODED = (*TEXT_FIELDS, "withheld", "reason")


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _computed(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with computed ``columns`` that later filters use instead of computing them again."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_decoded(messages: DataFrame) -> DataFrame:
    """Messages (Kafka columns) plus typed post fields and a reject reason.

    ``reason`` is null for accepted messages, else the first failing check
    in the order bad_json, missing_id, missing_text, bad_created_at. Messages
    that have these columns already are returned as they are.
    """
    if set(DECODED) <= set(messages.columns):
        return messages
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    s = F.col("value").cast("string")
    # The parser ignores what follows a value, so the text stands in an array
    # before its own hash: text after the object breaks or lengthens the array, or
    # would have to name that hash.
    mark = F.xxhash64("value").cast("string")
    v = F.try_parse_json(F.concat(F.lit("["), s, F.lit(","), mark, F.lit("]")))
    parsed = _computed(messages, v.alias("_v"), s.alias("_s"))
    alone = (F.coalesce(F.try_variant_get("_v", "$[1]", "string") == mark, F.lit(False))
             & F.try_variant_get("_v", "$[2]", "variant").isNull())
    parsed = parsed.select(
        *messages.columns,
        (F.col("value").isNotNull() & F.coalesce(F.is_valid_utf8("_s"), F.lit(False))
         & alone & F.col("_s").rlike(r"^[ \t\n\r]*\{")).alias("_object"),
        *[F.try_variant_get("_v", f"$[0].{n}", "variant").alias(f"_{n}") for n in DECODED[:-1]])
    # Each field, its type and its time are columns, so the checks below do not work them out again.
    fields = parsed.select(
        *messages.columns, "_object", "_withheld",
        *[_is_string(F.col(f"_{n}")).alias(f"_{n}_is_string") for n in TEXT_FIELDS],
        *[F.try_variant_get(f"_{n}", "$", "string").alias(f"_{n}") for n in TEXT_FIELDS])
    fields = fields.select("*", parse_wire("_created_at").alias("_time"))
    reason = (F.when(~F.col("_object"), "bad_json")
              .when(~F.coalesce(F.col("_id_is_string") & (F.col("_id") != ""), F.lit(False)), "missing_id")
              .when(~F.col("_text_is_string"), "missing_text")
              .when(~F.col("_created_at_is_string") | F.col("_time").isNull(), "bad_created_at"))
    withheld = F.col("_withheld")
    return _computed(
        fields,
        F.col("_id").alias("id"),
        F.col("_text").alias("text"),
        F.when(F.col("_tags_is_string"), F.col("_tags")).alias("tags"),
        F.col("_time").alias("created_at"),
        F.when(withheld.isNotNull() & ~F.is_variant_null(withheld), F.to_json(withheld)).alias("withheld"),
        reason.alias("reason")).select(*messages.columns, *DECODED)


def decoded_for_reuse(messages: DataFrame) -> DataFrame:
    """``with_decoded`` to be cached: ``decode_messages`` and ``quarantine_rejects``
    take their rows from it without decoding again. Only rejects keep their raw
    value, so it is no larger than the messages."""
    return with_decoded(messages).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted posts with their source position, repeats included."""
    d = with_decoded(messages)
    return d.where(F.col("reason").isNull()).select(
        "id", "text", "tags", "created_at", "withheld", "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"))


def quarantine_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with their raw value and reason."""
    d = with_decoded(messages)
    return d.where(F.col("reason").isNotNull()).select(
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("ingest_ts"),
        F.col("value").alias("raw_value"), "reason")


def split_decoded(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) from one decoding pass; cache the input when both
    outputs are written."""
    return decode_messages(messages), quarantine_rejects(messages)
