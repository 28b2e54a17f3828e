"""Predict an operation's blocking probability with logistic regression on features known before the outcome."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    hour,
    lit,
    log1p,
    signum,
    struct,
)

from tallymart.models.training import repartition_deterministically
from tallymart.operators.frames import union_all
from tallymart.operators.payments import (
    BLOCKED,
    DONE,
    exclude_test_accounts,
    filter_has_operation_id,
    filter_has_timestamp,
)

CATEGORICAL_FEATURES = [
    "currency_code",
    "country",
    "transaction_type",
    "hour",
    "amount_sign",
]
FEATURES = [*CATEGORICAL_FEATURES, "log_amount"]

N_HASHED_FEATURES = 1 << 14
# Precision of the Gaussian prior on the weights (L2 regularization). Its effect shrinks as the training set grows.
PRIOR_PRECISION = 1.0

_DETAIL_COLUMNS = ["currency_code", "country", "transaction_type", "amount"]


def get_labeled_operations(transactions: DataFrame) -> DataFrame:
    """Return one row per done or blocked non-test operation, with ``is_blocked``, ``decided_at`` and detail columns.

    Details come from the operation's earliest done or blocked row, regardless of which status it has.
    """
    done_or_blocked = filter_has_timestamp(
        filter_has_operation_id(exclude_test_accounts(transactions))
    ).filter(col("status").isin(DONE, BLOCKED))
    earliest = F.min(
        struct(col("transaction_dt").alias("decided_at"), *_DETAIL_COLUMNS)
    )
    return (
        done_or_blocked.groupBy("operation_id")
        .agg(
            bool_or(col("status") == BLOCKED).alias("is_blocked"),
            earliest.alias("earliest"),
        )
        .select("operation_id", "is_blocked", "earliest.*")
    )


def train(operations: DataFrame, model_path: str) -> None:
    """Fit the model on the output of ``get_labeled_operations`` and save it to ``model_path``, which must not exist.

    Operations with identical features and labels are first aggregated into one weighted example, so the
    optimizer iterates over a table whose size is largely independent of the number of operations.
    """
    weighted_examples = (
        operations.withColumns(_derived_features())
        .groupBy(*FEATURES, "is_blocked")
        .count()
    )
    # A pseudo-count of 0.5 per class keeps the fit well defined when a class is missing from the training data.
    pseudo_counts = operations.sparkSession.sql(
        "VALUES (false, 0.5D), (true, 0.5D) AS prior (is_blocked, count)"
    )
    label = col("is_blocked").cast("double")
    examples = repartition_deterministically(
        union_all([weighted_examples, pseudo_counts]).withColumn("label", label)
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / examples.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        numFeatures=N_HASHED_FEATURES,
        outputCol="features",
    )
    Pipeline(stages=[hasher, regression]).fit(examples).save(model_path)


def score(operations: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the predicted blocking probability. Null and unseen feature values have zero weight."""
    predictions = PipelineModel.load(model_path).transform(
        operations.withColumns(_derived_features())
    )
    return predictions.select(
        *operations.columns,
        F.round(vector_to_array(col("probability"))[1], 6).alias("score")
    )


def _derived_features() -> dict[str, Column]:
    return {
        "hour": hour("decided_at"),
        "amount_sign": coalesce(signum("amount").cast("string"), lit("unknown")),
        "log_amount": F.round(log1p(F.abs(col("amount").cast("double"))) * 4) / 4,
    }
