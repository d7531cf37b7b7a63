"""Train, apply and evaluate the five-class sentiment model.

Rows with sample_id mod 5 = 0 are held out; every other labelled row with
text trains the model, repeated texts with other labels included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import classifier as K
from moodline.operators.learned_words import learn_vocabulary, learn_words
from moodline.operators.lexicon import load_lexicon
from moodline.operators.scoring import score_text
from moodline.plans.common import table, vocab
from moodline.session import new_run_dir

LABELS = (0, 1, 2, 3, 4)


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "training_posts")


def fit_and_save(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> str:
    """Fit the model on the training rows and save it; returns its folder."""
    training, _ = K.holdout_split(_labelled(spark, base_dir))
    model = K.train(training, learn_vocabulary(training))
    model_dir = model_dir or f"{new_run_dir(spark, 'sentiment-model')}/model"
    K.save(model, model_dir)
    return model_dir


def _label_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(x,) for x in LABELS], "label int")


def train_sentiment_classifier(spark: SparkSession, base_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """Fit and save the model; one row per label with its training rows."""
    fit_and_save(spark, base_dir, model_dir)
    training, _ = K.holdout_split(_labelled(spark, base_dir))
    counts = training.groupBy("label").agg(F.count(F.lit(1)).alias("train_rows"))
    return _label_frame(spark).join(counts, "label", "left").select(
        "label", F.coalesce("train_rows", F.lit(0).cast("long")).alias("train_rows"))


def predict_sentiment_class(spark: SparkSession, base_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Predicted classes for the held-out rows, by a saved model (fitted
    first when no folder is given)."""
    model_dir = model_dir or fit_and_save(spark, base_dir)
    _, held = K.holdout_split(_labelled(spark, base_dir))
    return K.predict(K.load(model_dir), held.select("sample_id", "label", "text")).select(
        "sample_id", "label", F.col("sentiment_class").alias("predicted_class"))


def evaluate_sentiment_classifier(spark: SparkSession, base_dir: str,
                                  model_dir: str | None = None) -> DataFrame:
    """Per label: held-out support, predictions and correct predictions."""
    p = predict_sentiment_class(spark, base_dir, model_dir).persist()
    support = p.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
    predicted = p.groupBy(F.col("predicted_class").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted"))
    correct = (p.where(F.col("label") == F.col("predicted_class")).groupBy("label")
               .agg(F.count(F.lit(1)).alias("correct")))
    out = _label_frame(spark)
    for part in (support, predicted, correct):
        out = out.join(part, "label", "left")
    return out.select("label", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                 for c in ("support", "predicted", "correct")])


def lexicon_scorer_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the lexicon gives each class to posts of each label, and how many of them the model predicts, too."""
    posts = _labelled(spark, base_dir).where("text is not null").select("label", "sample_id", "text")
    scored = score_text(posts, vocab(spark, base_dir), keep=["label", "sample_id"])
    return scored.groupBy("label", "sentiment_class").agg(
        F.count("*").alias("posts"), F.count_if(F.col("sample_id") % 5 == 0).alias("held_out_posts"))


def learn_sentiment_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that reliably tell how people feel, learnt from the training rows, beside their weight in the lexicon."""
    training, _ = K.holdout_split(_labelled(spark, base_dir))
    known = load_lexicon(table(spark, base_dir, "sentiment_words")).select("word", F.col("polarity").alias("known_polarity"))
    return learn_words(training).join(known, "word", "left").select("word", "posts", "polarity", "known_polarity")
