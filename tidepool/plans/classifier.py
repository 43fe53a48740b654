"""Learn a pin's category from its text and fill in missing categories.

A Spark ML pipeline: the title and tag list are tokenised (words of both, plus
each whole tag as one token), hashed into term counts, weighted by inverse
document frequency and fed to a multinomial naive Bayes model, which trains
in one aggregation pass. The words of the description are features of their own
with a lower weight, because most of its prose is unrelated to the category; they
decide where a pin has neither title nor tags. Training and
scoring are distributed Spark jobs; only the fitted model (a weight matrix
of fixed size) lives on the driver.

Rows with ``id_index % 5 = 0`` are held out for evaluation and never used to
train.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IDF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schema import KEY
from tidepool.session import fresh_dir
from tidepool.sources.tables import read_table

log = logging.getLogger(__name__)

DESCRIPTION_WEIGHT = 0.05


def _words(c: str) -> F.Column:
    return F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{N}]+")


def _text(df: DataFrame) -> DataFrame:
    """Add ``tokens``, the words of the title and tags and every whole tag, and
    ``prose``, the words of the description."""
    tags = F.transform(
        F.split(F.lower(F.coalesce(F.col("tag_list"), F.lit(""))), ","),
        lambda t: F.concat(F.lit("tag:"), F.trim(t)),
    )
    tokens = F.concat(_words("title"), _words("tag_list"), tags)
    return df.withColumn("tokens", F.filter(tokens, lambda t: (t != "") & (t != "tag:"))).withColumn(
        "prose", F.filter(_words("description"), lambda t: t != "")
    )


def is_held_out(key) -> F.Column:
    """Rows kept out of training for evaluation: ``id_index % 5 = 0``."""
    return F.pmod(key, F.lit(5)) == 0


@dataclass
class CategoryModel:
    """A fitted category model and its held-out accuracy."""

    model: PipelineModel
    held_out_accuracy: float | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """id_index and predicted_category of every row."""
        return self.model.transform(_text(rows)).select(KEY, F.col("predicted").alias("predicted_category"))


def train(served: DataFrame, features: int = 1 << 14, smoothing: float = 0.5) -> CategoryModel:
    """Fit on labelled rows outside the held-out fifth; report accuracy on the
    held-out labelled rows (exact, case-sensitive category match).

    The label index is fitted apart from the scoring pipeline, so scoring rows
    without a category is not affected by it. The hashed feature space is of
    fixed width, so the model does not grow with the data."""
    labelled = _text(served.where(F.col("category").isNotNull()))
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(labelled.where(~is_held_out(F.col(KEY))))
    training = indexer.transform(labelled.where(~is_held_out(F.col(KEY)))).persist()
    held_out = labelled.where(is_held_out(F.col(KEY)))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="weighted"),
            HashingTF(inputCol="prose", outputCol="prose_tf", numFeatures=features),
            IDF(inputCol="prose_tf", outputCol="prose_idf"),
            ElementwiseProduct(inputCol="prose_idf", outputCol="prose_weighted", scalingVec=Vectors.dense([DESCRIPTION_WEIGHT] * features)),
            VectorAssembler(inputCols=["weighted", "prose_weighted"], outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    )
    try:
        model = pipeline.fit(training)
    finally:
        training.unpersist()
    scored = model.transform(held_out).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("predicted") == F.col("category"), 1)).alias("hit")
    ).first()
    accuracy = scored["hit"] / scored["n"] if scored["n"] else None
    return CategoryModel(model, accuracy)


def fill_missing(served: DataFrame) -> tuple[DataFrame, float | None]:
    """Predictions for every served row without a category, and the model's
    held-out accuracy."""
    cm = train(served)
    return cm.predict(served.where(F.col("category").isNull())), cm.held_out_accuracy


def run_fill(spark: SparkSession, served: DataFrame, out_path: str) -> float | None:
    """Train, write the predictions for rows without a category to
    ``out_path/predictions`` and the held-out accuracy to ``out_path/report``
    (JSON). Returns the accuracy."""
    predictions, accuracy = fill_missing(served)
    predictions.write.mode("errorifexists").parquet(f"{out_path}/predictions")
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").coalesce(1).write.json(f"{out_path}/report")
    log.info("category model held-out accuracy: %s", accuracy)
    return accuracy


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fill in missing categories of served_pins; predictions and the
    accuracy report go to a fresh folder under the checkpoint root."""
    served = read_table(spark, root, "served_pins").withColumn(KEY, F.col(KEY).cast("int"))
    out = fresh_dir(spark, "category-fill")
    run_fill(spark, served, out)
    return spark.read.parquet(f"{out}/predictions")
