"""Shared training utilities: a date-based train/test split, holdout evaluation reports and logistic regression."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)

DEFAULT_CUT_OFF = "2025-01-01"


@dataclass(frozen=True)
class Evaluation:
    """The ``metric`` of a model and of a featureless baseline, computed over ``rows`` labelled holdout rows."""

    metric: str
    rows: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class TrainingResult:
    predictions: DataFrame
    evaluation: Evaluation


def with_holdout_flag(headers: DataFrame, cutoff_date: str) -> DataFrame:
    """Flag matches on or after the cutoff date as ``held_out``. A random split would leak future data into training."""
    return headers.withColumn("held_out", col("match_date") >= cutoff_date)


def report(spark: SparkSession, folder: str, evaluation: Evaluation) -> Evaluation:
    """Log an evaluation and save it alongside its model."""
    log.info("model at %s: %s", folder, evaluation)
    HadoopFolder(spark, folder).publish_text(
        "evaluation.json", json.dumps(asdict(evaluation))
    )
    return evaluation


def fit_classifier(
    examples: DataFrame, features: Sequence[str], num_classes: int, folder: str
) -> None:
    """Fit and save a logistic regression of ``label`` on the SQL expressions ``features``, weighted by ``weight``.

    A low-weight pseudo-observation is added for each class at the feature means. This keeps the coefficients
    finite when a class has no examples or the training set is empty.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features)
    feature_means_sql = ", ".join(
        f"coalesce(avg({feature}), 0D)" for feature in features
    )
    prior_df = examples.selectExpr(f"array({feature_means_sql}) AS point").selectExpr(
        "point", f"explode(sequence(0, {num_classes - 1})) AS label", "0.5D AS weight"
    )
    train_df = examples.selectExpr(
        f"array({features_sql}) AS point", "int(label)", "double(weight)"
    ).union(prior_df)
    family = "binomial" if num_classes == 2 else "multinomial"
    estimator = LogisticRegression(
        family=family, weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    estimator.fit(train_df.withColumn("features", array_to_vector("point"))).save(
        f"{folder}/classifier"
    )


def load_score_expressions(features: Sequence[str], folder: str) -> list[str]:
    """Load a saved classifier as SQL expressions: the log odds if it is binary, otherwise one score per class.

    Plain arithmetic keeps scoring within Spark codegen and avoids allocating a vector per row.
    """
    model = LogisticRegressionModel.load(f"{folder}/classifier")
    return [
        " + ".join(
            [
                f"{intercept}D",
                *(
                    f"{weight}D * ({feature})"
                    for weight, feature in zip(weights, features)
                ),
            ]
        )
        for intercept, weights in zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
    ]
