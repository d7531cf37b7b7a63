"""A trained five-class sentiment model, used in place of the lexicon bands.

The lexicon scorer's fixed bands fit the labelled data poorly, so the model
learns the mapping: an MLlib pipeline turns text (cleaned as posts are
cleaned) into features of its weighted words and fits multinomial logistic
regression. The words can be a lexicon's or learnt from the posts themselves.

Features per post, from one left-to-right fold over its tokens in the JVM:
polarity, subjectivity, token count, summed positive and negative weights,
positive and negative hit counts, negated hits and intensified hits.

The feature step carries its vocabulary as a parameter, so the whole fitted
pipeline is saved and reloaded as one model and scores batch and streaming
rows identically. Training and prediction are distributed Spark jobs.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasInputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.scoring import _lookup, _member
from moodline.functions.text import normalize_text, polarity_tokens
from moodline.operators.lexicon import Vocabulary

FEATURES = ("p", "s", "len", "pos_sum", "neg_sum", "pos_hits", "neg_hits", "negated", "intensified")


def vocabulary_to_json(v: Vocabulary) -> str:
    return json.dumps({"negator": sorted(v.negator), "intensifier": sorted(v.intensifier),
                       "polarity": v.polarity, "subjectivity": v.subjectivity}, sort_keys=True)


def vocabulary_from_json(text: str) -> Vocabulary:
    d = json.loads(text)
    return Vocabulary(negator=frozenset(d["negator"]), intensifier=frozenset(d["intensifier"]),
                      polarity={k: int(x) for k, x in d["polarity"].items()},
                      subjectivity={k: int(x) for k, x in d["subjectivity"].items()})


def _weight_fold(tokens, v: Vocabulary):
    names = ("ps", "ns", "ph", "nh", "neg", "int")
    init = F.struct(*[F.lit(0).cast("long").alias(n) for n in names],
                    F.lit(None).cast("string").alias("p1"), F.lit(None).cast("string").alias("p2"))

    def one(c):
        return F.when(c, 1).otherwise(0)

    def step(acc, x):
        p = x["p"]
        neg1, int1 = _member(acc["p1"], v.negator), _member(acc["p1"], v.intensifier)
        negated = neg1 | (int1 & _member(acc["p2"], v.negator))
        w = (F.when(p.isNull(), F.lit(0).cast("long")).when(negated, p * -5)
             .when(int1, p * 13).otherwise(p * 10))
        return F.struct((acc["ps"] + F.greatest(w, F.lit(0))).alias("ps"),
                        (acc["ns"] + F.least(w, F.lit(0))).alias("ns"),
                        (acc["ph"] + one(w > 0)).alias("ph"), (acc["nh"] + one(w < 0)).alias("nh"),
                        (acc["neg"] + one(p.isNotNull() & negated)).alias("neg"),
                        (acc["int"] + one(p.isNotNull() & int1)).alias("int"),
                        x["t"].alias("p1"), acc["p1"].alias("p2"))

    return F.aggregate(_lookup(tokens, v.polarity), init, step)


class LexiconFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the lexicon feature columns ``_f_<name>`` for the input text."""

    vocabJson = Param(Params._dummy(), "vocabJson", "vocabulary as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "text", vocabJson: str = "{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        v = vocabulary_from_json(self.getOrDefault(self.vocabJson))
        clean = normalize_text(self.getInputCol())
        staged = df.withColumn("_f_clean", F.coalesce(clean, F.lit("")))
        staged = staged.withColumn("_f_tok", polarity_tokens(F.col("_f_clean")))
        staged = staged.withColumn("_f_fold", _weight_fold(F.col("_f_tok"), v))
        cols = {
            "p": S.polarity(F.col("_f_clean"), v), "s": S.subjectivity(F.col("_f_clean"), v),
            "len": F.size("_f_tok"), "pos_sum": F.col("_f_fold.ps"), "neg_sum": F.col("_f_fold.ns"),
            "pos_hits": F.col("_f_fold.ph"), "neg_hits": F.col("_f_fold.nh"),
            "negated": F.col("_f_fold.neg"), "intensified": F.col("_f_fold.int"),
        }
        out = staged.select("*", *[c.cast("double").alias(f"_f_{n}") for n, c in cols.items()])
        return out.drop("_f_clean", "_f_tok", "_f_fold")


def sentiment_pipeline(v: Vocabulary, reg_param: float = 0.0, max_iter: int = 100) -> Pipeline:
    """The untrained pipeline; input column ``text``, label ``label``."""
    return Pipeline(stages=[
        LexiconFeatures(inputCol="text", vocabJson=vocabulary_to_json(v)),
        VectorAssembler(inputCols=[f"_f_{n}" for n in FEATURES], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", family="multinomial",
                           regParam=reg_param, maxIter=max_iter, predictionCol="_prediction",
                           probabilityCol="_probability", rawPredictionCol="_raw"),
    ])


def holdout_split(labelled: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) rows with text: held out when sample_id mod
    ``folds`` is 0. Deterministic, so reruns split the same way."""
    rows = labelled.where(F.col("text").isNotNull())
    held = (F.col("sample_id") % folds) == 0
    return rows.where(~held), rows.where(held)


def train(labelled: DataFrame, v: Vocabulary, **params) -> PipelineModel:
    """Fit the pipeline on rows (text, label)."""
    return sentiment_pipeline(v, **params).fit(
        labelled.select("text", F.col("label").cast("double")))


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "text",
            out_col: str = "sentiment_class") -> DataFrame:
    """``rows`` plus the predicted class 0..4 (model columns dropped)."""
    staged = rows.withColumnRenamed(text_col, "text") if text_col != "text" else rows
    scored = model.transform(staged)
    out = scored.select(*staged.columns, F.col("_prediction").cast("int").alias(out_col))
    return out.withColumnRenamed("text", text_col) if text_col != "text" else out


def save(model: PipelineModel, path: str) -> None:
    """Save a fitted model to a new folder."""
    model.save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
