"""Short-text classification and evaluation of predicted labels against expected labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    try_divide,
)

from fieldlens.functions.text import tokens, with_bigrams
from fieldlens.operators.joins import union_by_name
from fieldlens.sources.literals import single_row_df
from fieldlens.sources.scratch import materialize

_N_FEATURES = 2**14
_PRIOR_WEIGHT = 1e-3


def fit_text_classifier(
    train_df: DataFrame, text: str, label_col: str, labels: Sequence[str]
) -> PipelineModel:
    """Fit a multinomial logistic regression on hashed unigrams and bigrams.

    Duplicate examples are aggregated into one weighted row. An empty example with near-zero weight
    is added per label, so the model can be fitted even if some or all labels have no examples.
    """
    examples_df = train_df.select(
        tokens(text).alias("words"),
        (array_position(lit(list(labels)), col(label_col)) - 1).alias("label"),
        lit(1.0).alias("weight"),
    )
    prior_df = train_df.sparkSession.range(0, len(labels), 1, 1).select(
        tokens(lit("")).alias("words"),
        col("id").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    weighted_df = (
        union_by_name([examples_df, prior_df])
        .groupBy("words", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="grams",
                outputCol="features",
                numFeatures=_N_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                family="multinomial",
                weightCol="weight",
                regParam=0.03,
                maxIter=30,
                tol=1e-3,
            ),
        ]
    )
    return pipeline.fit(
        materialize(weighted_df.withColumn("grams", with_bigrams(col("words"))))
    )


def classify_texts(
    model: PipelineModel, df: DataFrame, text: str, labels: Sequence[str]
) -> DataFrame:
    """Add the ``predicted`` label and its probability as ``confidence``."""
    scored_df = model.transform(df.withColumn("grams", with_bigrams(tokens(text))))
    return scored_df.select(
        *df.columns,
        get(lit(list(labels)), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def confusion_matrix(
    df: DataFrame, expected_col: str, predicted_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return the count ``n``, ``share_of_chosen`` and ``share_of_expected`` for every label pair.

    On the diagonal, the two shares are precision and recall respectively.
    """
    exploded_labels = explode(lit(list(labels)))
    label_pairs_df = single_row_df(
        df.sparkSession,
        exploded_labels.alias(expected_col),
        exploded_labels.alias(predicted_col),
    )
    observed_df = df.filter(col(expected_col).isin(*labels)).select(
        expected_col, predicted_col, lit(1).alias("n")
    )
    counts_df = (
        union_by_name([observed_df, label_pairs_df])
        .groupBy(expected_col, predicted_col)
        .agg(count("n").alias("n"))
    )
    shares = {
        "share_of_chosen": try_divide(
            "n", F.sum("n").over(Window.partitionBy(predicted_col))
        ),
        "share_of_expected": try_divide(
            "n", F.sum("n").over(Window.partitionBy(expected_col))
        ),
    }
    return counts_df.withColumns(shares)
