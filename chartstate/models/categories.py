"""Predict a video's category from its text, to impute categories missing from the source."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    col,
    concat,
    flatten,
    lit,
    when,
)

from chartstate.functions.text import normalise_tags, words
from chartstate.models.scoring import ScoringResult, save_and_reload
from chartstate.operators.messages import get_latest_messages
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize

logger = logging.getLogger(__name__)


def _build_examples(messages: DataFrame) -> DataFrame:
    """Return each video's split, category and terms from its latest valid message.

    Words are deduplicated within each field so that a long description cannot dominate. Relative
    to description words, title words have double weight and tags have triple weight.
    """
    split = (
        when(col("categoryId").isNull(), "unlabelled")
        .when((col("id") != "") & (F.ascii("id") % 4 == 0), "test")
        .otherwise("train")
    )
    description = array_distinct(words("description"))
    title = array_distinct(words("title"))
    terms = concat(
        description,
        flatten(array_repeat(title, 2)),
        flatten(array_repeat(normalise_tags(col("tags")), 3)),
    )
    return get_latest_messages(
        messages, ["title", "description", "tags", "categoryId"]
    ).select(
        "id",
        split.alias("split"),
        col("categoryId").alias("category_id"),
        terms.alias("terms"),
    )


def _fit_classifier(train_df: DataFrame, num_features: int) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    # Complement naive Bayes is robust to class imbalance.
    estimator = NaiveBayes(modelType="complement", smoothing=0.5)
    classifier = estimator.fit(indexer.transform(hashing_tf.transform(train_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_id", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def classify_categories(
    messages: DataFrame, model_location: Location, num_features: int = 2**16
) -> ScoringResult:
    """Predict every video's category with naive Bayes over its title, description and tags.

    About a quarter of the labelled videos, chosen by the first character of their id, form the
    test set, and the metric is test accuracy. Predictions are null if the training set is empty.
    """
    examples = materialize(_build_examples(messages))
    train_df = examples.filter(col("split") == "train")
    if train_df.isEmpty():
        scored = examples.withColumn("predicted_id", lit(None).cast("string"))
    else:
        scored = save_and_reload(
            _fit_classifier(train_df, num_features), model_location
        ).transform(examples)

    is_correct = (col("predicted_id") == col("category_id")).cast("int")
    accuracy = scored.filter(col("split") == "test").agg(avg(is_correct)).first()[0]
    metrics = {"test_accuracy": accuracy}
    logger.info("Video categories: %s", metrics)
    return ScoringResult(
        scored.select("id", "split", "category_id", "predicted_id"), metrics
    )
