"""Document quality by co-training two classifiers that see different things.

One classifier sees the text: how its words are shaped and punctuated, and how
much they repeat, not which words they are. The other sees the page's metadata: source, language and
length. Each round, both are fitted on the labelled documents and on what the
other was sure of among all unlabelled ones. Their calibrated views are then
combined to score every document.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.llm.common import saved, stored

# At most so many documents are used with their labels; all others take part as unlabelled ones.
LABELLED = 20_000

# Rounds of exchanging labels, and how sure a classifier must be of a label to pass it on.
EXCHANGES, SURE = 2, 0.95

# Word shapes are hashed into so many features, metadata values into so many.
SHAPES, METADATA = 1 << 10, 1 << 8

# Documents scored lower than this are of poor quality.
GOOD = 0.5


def word_shapes(text: Column) -> Column:
    """Words with runs of capitals written A, of other letters a, of digits 0; punctuation stays.

    Words of letters in the usual case, and lines, are what good text is made of.
    """
    shaped = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{Lu}{2,}", "AA")
    shaped = F.regexp_replace(shaped, r"\p{Lu}", "A")
    shaped = F.regexp_replace(shaped, r"[\p{L}&&[^A]]+", "a")
    return F.split(F.regexp_replace(shaped, r"\p{N}+", "0"), r"\s+")


def variety(parts: Column) -> Column:
    """The share of distinct values among a text's parts; low where they are repeated."""
    return F.size(F.array_distinct(parts)) / F.greatest(F.size(parts), F.lit(1))


def views(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The features of both views, ``text_view`` and ``page_view``, for every row. Nulls count as values of their own.

    ``document`` holds the row's ``carried`` columns, and ``doc_id`` its id.
    """
    length = F.log1p(F.char_length(F.coalesce("text", F.lit(""))).cast("double"))
    text = F.coalesce("text", F.lit(""))
    prepared = docs.select(
        F.struct(*carried).alias("document"),
        "doc_id",
        variety(F.split(text, r"\s+")).alias("word_variety"),
        variety(F.split(text, "\n")).alias("line_variety"),
        word_shapes(F.col("text")).alias("shapes"),
        length.alias("length"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.floor(length * 2).cast("string").alias("length_class"),
    )
    stages = [
        HashingTF(numFeatures=SHAPES, inputCol="shapes", outputCol="counts"),
        Normalizer(p=1.0, inputCol="counts", outputCol="shares"),
        VectorAssembler(inputCols=["shares", "length", "word_variety", "line_variety"], outputCol="text_view"),
        FeatureHasher(numFeatures=METADATA, inputCols=["source", "lang", "length_class"], outputCol="page_view"),
    ]
    return PipelineModel(stages).transform(prepared).select("document", "doc_id", "text_view", "page_view")


def _fitted(rows: DataFrame, features: str, target: str) -> LogisticRegressionModel:
    """A classifier fitted on the rows that have a target. Rows alike in features and target are fitted as one."""
    known = rows.where(F.col(target).isNotNull()).select(features, target, "weight")
    if features != "text_view":
        known = known.groupBy(features, target).agg(F.sum("weight").alias("weight"))
    return LogisticRegression(featuresCol=features, labelCol=target, weightCol="weight", regParam=1e-4, maxIter=25).fit(known)


def _with_log_odds(rows: DataFrame, model: LogisticRegressionModel, features: str, name: str) -> DataFrame:
    """Add the model's log-odds of good quality as column ``name``."""
    model = model.copy().setFeaturesCol(features).setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn(name, vector_to_array("raw")[1]).drop("raw")


def _both_log_odds(rows: DataFrame, text: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
    rows = _with_log_odds(rows, text, "text_view", "text_odds")
    rows = _with_log_odds(rows, page, "page_view", "page_odds")
    return VectorAssembler(inputCols=["text_odds", "page_odds"], outputCol="both").transform(rows)


def _passed_on(log_odds: str) -> Column:
    """The label that a classifier is sure enough of to pass on, or null."""
    bound = math.log(SURE / (1 - SURE))
    return F.when(F.col(log_odds) >= bound, 1.0).when(F.col(log_odds) <= -bound, 0.0)


def _of_both_qualities(rows: DataFrame) -> bool:
    return rows.agg(F.count_distinct("label")).first()[0] == 2


class QualityModel:
    """Both classifiers and the calibration that combines them."""

    def __init__(self, text: LogisticRegressionModel, page: LogisticRegressionModel, combined: LogisticRegressionModel):
        self.text, self.page, self.combined = text, page, combined

    def score(self, rows: DataFrame) -> DataFrame:
        """``document``, ``score`` (probability of good quality) and both log-odds for every row of :func:`views`."""
        rows = _with_log_odds(_both_log_odds(rows, self.text, self.page), self.combined, "both", "odds")
        return rows.select("document", (1 / (1 + F.exp(-F.col("odds")))).alias("score"), "text_odds", "page_odds")


def fit_quality(rows: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on rows of :func:`views`; None unless there are labelled documents of both qualities.

    A fifth of the labelled documents is held back from both classifiers and
    calibrates their combination. All unlabelled documents together weigh no
    more than the labelled ones, so a large corpus doesn't drown its labels. Of
    different labels for one document the poorer counts.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    known = known.join(rows.select("doc_id"), "doc_id", "left_semi")
    known = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    if not _of_both_qualities(known):
        return None
    held = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(5)) == 0
    if not (_of_both_qualities(known.where(held)) and _of_both_qualities(known.where(~held))):
        held = F.lit(False)
    rows = rows.join(F.broadcast(known.withColumn("held", held)), "doc_id", "left").withColumn("weight", F.lit(1.0))
    labelled = rows.where("label is not null")
    train, held_back = labelled.where("not held"), labelled.where("held")
    sizes = rows.agg(F.count_if(F.expr("not held")), F.count_if(F.expr("label is null"))).first()
    others = rows.where("label is null").withColumn("weight", F.lit(min(1.0, sizes[0] / max(sizes[1], 1))))
    text, page = _fitted(train, "text_view", "label"), _fitted(train, "page_view", "label")
    for _ in range(EXCHANGES):
        rated = _both_log_odds(train.union(others), text, page).withColumns(
            {
                "text_target": F.coalesce("label", _passed_on("page_odds")),
                "page_target": F.coalesce("label", _passed_on("text_odds")),
            }
        )
        text, page = _fitted(rated, "text_view", "text_target"), _fitted(rated, "page_view", "page_target")
    calibration = labelled if held_back.isEmpty() else held_back
    return QualityModel(text, page, _fitted(_both_log_odds(calibration, text, page), "both", "label"))


def _scored(docs: DataFrame, labels: DataFrame, carried: list[str]) -> DataFrame:
    """``document`` (the ``carried`` columns), ``score``, both log-odds and ``kept`` for every row."""
    rows = stored(views(docs, carried))
    model = fit_quality(rows, labels)
    if model is None:
        unknown = F.lit(None).cast("double")
        scored = rows.select("document", *[unknown.alias(c) for c in ("score", "text_odds", "page_odds")])
    else:
        scored = model.score(rows)
    return scored.withColumn("kept", F.coalesce(F.col("score") >= GOOD, F.lit(True)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (probability of good quality), ``kept``, and both views' log-odds.

    Takes documents (``doc_id``, ``text``, ``source``, ``lang``) and labels
    (``doc_id``, ``quality`` 0 or 1). Null and empty texts are scored like any
    other, and so are rows that repeat a ``doc_id`` or have none. Unless there
    are labels of both qualities, nothing tells them apart: scores are null and
    every document is kept.
    """
    return _scored(docs, labels, ["doc_id"]).select("document.doc_id", "score", "text_odds", "page_odds", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that :func:`score_quality` keeps, with all their columns. Each row is judged by itself."""
    return _scored(docs, labels, docs.columns).where("kept").select("document.*")
