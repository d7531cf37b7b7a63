"""moodline: sentiment analytics for short social posts on Spark.

The package reads posts from message logs, databases and files, archives them
with their source offsets, drops repeated deliveries, cleans and scores their
text, and counts negative, positive and neutral posts per tag, in batch and in
Structured Streaming.

Layout:

* ``sources``   readers and writers: message decoding, the partitioned archive,
                JDBC post tables, CSV exports, result sinks.
* ``functions`` column expressions: text cleaning, tag splitting, timestamps,
                lexicon scoring.
* ``operators`` DataFrame -> DataFrame steps: lexicon loading, dedup, counts,
                replies, audits, sketches, the trained classifier.
* ``plans``     whole jobs over a folder of tables, one function per report.
* ``streaming`` the streaming jobs: raw archive, stateful dedup, scoring and
                result sinks.
"""

__version__ = "0.1.0"
