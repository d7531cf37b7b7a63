"""Declared schemas for every table the jobs read or write."""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BinaryType())


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Messages in the column layout of Spark's Kafka source.
MESSAGES = struct(("key", B), ("value", B), ("topic", S), ("partition", I),
                  ("offset", L), ("timestamp", TS))

# The JSON fields of a post message, all typed after decoding.
POST_FIELDS = ("id", "text", "tags", "created_at", "withheld")

# Decoded posts with their position in the log.
DECODED = struct(("id", S), ("text", S), ("tags", S), ("created_at", TS),
                 ("withheld", S), ("topic", S), ("kafka_partition", I),
                 ("kafka_offset", L), ("ingest_ts", TS))

REJECTS = struct(("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                 ("ingest_ts", TS), ("raw_value", B), ("reason", S))

# Archive rows; the last three columns are the folder layout.
ARCHIVE_PARTITIONS = ("topic", "kafka_partition", "day_of_week")
ARCHIVE = struct(("id", S), ("text", S), ("tags", S), ("created_at", TS),
                 ("from_offset", L), ("until_offset", L), ("kafka_offset", L),
                 ("topic", S), ("kafka_partition", I), ("day_of_week", I))
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE.fields)

POSTS = struct(("id", S), ("text", S), ("tags", S), ("created_at", TS))

REPLY_SEARCH = struct(("id", S), ("screen_name", S), ("text", S), ("to_account", S),
                      ("in_reply_to_id", S), ("created_at", TS))
REPLY_TARGETS = struct(("target_id", S), ("account", S), ("added_at", TS))

EXPORT_COLUMNS = ("post_id", "user_name", "posted", "text", "likes", "reposts")
EXPORT = struct(*[(c, S) for c in EXPORT_COLUMNS])

TRAINING = struct(("sample_id", L), ("text", S), ("label", I))
SENTIMENT_WORDS = struct(("word", S), ("polarity", I), ("subjectivity", I))
WORD_LINES = struct(("list_name", S), ("line_no", I), ("word", S))

# Result-score rows of the stream job.
RESULT_SCORES = struct(("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                       ("tag_pos", I), ("id", S), ("tag", S), ("text", S),
                       ("created_at", TS), ("negative_score", D),
                       ("positive_score", D), ("result", I), ("row_id", S))

TABLES = {
    "feed_messages": MESSAGES,
    "post_archive": ARCHIVE,
    "post_store": POSTS,
    "reply_search": REPLY_SEARCH,
    "reply_targets": REPLY_TARGETS,
    "post_export": EXPORT,
    "training_posts": TRAINING,
    "sentiment_words": SENTIMENT_WORDS,
    "word_lines": WORD_LINES,
}
