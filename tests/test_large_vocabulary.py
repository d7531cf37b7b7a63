"""Scoring with joined word tables gives the rows that constants give."""

import pytest

from compare import diff, rows_of_spark
from moodline.operators import lexicon
from moodline.plans import export, feed, replies, store


@pytest.mark.parametrize("query", [
    store.strip_stop_words, store.post_polarity, store.post_subjectivity, store.store_sentiment_scoring,
    store.lexicon_hit_counts, export.analyze_export_table, export.first_sentence_class,
    replies.reply_sentiment_distribution, feed.batch_tag_sentiment_counts], ids=lambda q: q.__name__)
def test_joined_words_equal_constants(spark, data_dir, monkeypatch, query):
    base = f"{data_dir}/sf0.001"
    want = rows_of_spark(query(spark, base))
    monkeypatch.setattr(lexicon, "INLINE_LIMIT", 3)
    assert diff(rows_of_spark(query(spark, base)), want) == ""
