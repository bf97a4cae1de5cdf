"""Predicting a pin's category from its text with a Spark ML pipeline.

Title, description and tags are tokenised into words, hashed into term-frequency
vectors and weighted by IDF; a multinomial logistic regression (L-BFGS, gradients
aggregated across the cluster) learns per-category word weights. Training and scoring
are deterministic.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ("title", "description", "tag_list")
FEATURES = 1 << 16


def with_text(df: DataFrame) -> DataFrame:
    """A ``text`` column joining title, description and tags (NULL parts skipped)."""
    return df.withColumn("text", F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS]))


def category_pipeline(label: str = "category") -> Pipeline:
    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=15, regParam=0.001)
    return Pipeline(stages=[indexer, tokens, tf, idf, lr])


def train(labelled: DataFrame, label: str = "category") -> PipelineModel:
    return category_pipeline(label).fit(with_text(labelled))


def predict(model: PipelineModel, rows: DataFrame, name: str = "predicted") -> DataFrame:
    """Rows scored by ``model`` with the predicted category text in ``name``."""
    labels = model.stages[0].labels
    scored = model.transform(with_text(rows).withColumn(model.stages[0].getInputCol(), F.lit(None).cast("string")))
    back = IndexToString(inputCol="prediction", outputCol=name, labels=labels)
    return back.transform(scored)
