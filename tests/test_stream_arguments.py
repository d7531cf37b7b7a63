"""The stream job's state, start offsets, writers and scorer."""

import datetime as dt
import json
import random
import shutil

import pytest

from moodline.operators.dedup import idle_gap_dedup
from moodline.plans.common import vocab
from moodline.sources import archive as A

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ARRIVALS = "id string, ingest_ts timestamp, topic string, kafka_partition int, kafka_offset long"


def test_hot_id_leaves_one_row_per_hour_to_compare(spark):
    rows = [("hot", T0 + dt.timedelta(seconds=30 * i), "t", 0, i) for i in range(600)]
    kept = idle_gap_dedup(spark.createDataFrame(rows, ARRIVALS))
    assert [r.kafka_offset for r in kept.collect()] == [0]
