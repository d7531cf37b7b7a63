"""Prepare a corpus for training: from documents to token ids.

Each stage gets what the one before it kept. Poor texts go, one document of
each group of near copies stays, documents that hold benchmark passages go,
personal data is masked, and the rest becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.llm.byte_bpe import tokenize_documents
from moodline.llm.decontamination import drop_leaking_documents
from moodline.llm.personal_data import mask_personal_data
from moodline.llm.quality_cascade import drop_poor_documents
from moodline.llm.simhash import keep_one_of_each_group
from moodline.llm.tables import corpus_table, stored

STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaking_documents),
    ("personal data", mask_personal_data),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
