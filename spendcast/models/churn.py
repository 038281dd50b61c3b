"""Churn prediction: the probability that a customer makes no purchase in the label period."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log1p

from spendcast.models.inputs import log_features, repartition_for_training
from spendcast.operators.sampling import SEED, TEST_FRACTION, holdout_split
from spendcast.runtime import log
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS

# Minimal L2 regularization to keep the weights finite when a feature separates the classes perfectly.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class ChurnModel:
    """Linear model of churn log-odds: an intercept and one weight per log1p-transformed feature."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the churn probability as a native column expression over the features."""
        log_odds = sum(
            (weight * log1p(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class ChurnFit:
    """The fitted model, all customers with ``churned``, ``is_test`` and ``churn_probability``, and the test ROC AUC."""

    model: ChurnModel
    scored: DataFrame
    test_auc: float


def fit_churn_model(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> ChurnFit:
    """Fit a logistic regression on log-transformed features, excluding the holdout customers from training.

    The log transform makes ratios such as orders per day of tenure linear. The probabilities are well calibrated, and
    training takes a few dozen passes, compared with hundreds for boosted trees.
    """
    customers = holdout_split(features, test_fraction, seed).withColumn(
        "churned", col("target_spend") == 0
    )
    label = col("churned").cast(DOUBLE).alias("label")
    train_df = customers.where(~col("is_test")).select(
        "customer_id", log_features().alias("features"), label
    )
    lr_model = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        repartition_for_training(train_df)
    )
    model = ChurnModel(
        lr_model.intercept,
        dict(
            zip(FEATURE_COLUMNS, lr_model.coefficients.toArray().tolist(), strict=True)
        ),
    )

    scored = customers.withColumn("churn_probability", model.probability())
    test_df = scored.where("is_test").select("churn_probability", label)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    ).evaluate(test_df)
    log.info("Churn model: test area under the ROC curve=%.4f", auc)
    return ChurnFit(model, scored, auc)
