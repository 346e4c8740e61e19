"""Recovery model: predicts the probability that an open balance will be collected."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.models.logistic import SCORE_PLACES, LogisticModel, bucketize, sigmoid
from claimbook.sources.publishing import Publication

_AGE_BANDS = (15, 30, 45, 60, 75, 90, 105, 120, 150, 180, 270)
_BALANCE_BANDS = (0, 250, 1_000, 2_500, 10_000)


@dataclass(frozen=True)
class RecoveryModel:
    """Logistic regression of collection outcomes on balance age, amount, line of business and state."""

    regression: LogisticModel

    @classmethod
    def fit(cls, closed_balances_df: DataFrame) -> "RecoveryModel":
        """Fit on closed balances with a non-null `was_collected` label."""
        return cls(
            LogisticModel.fit(
                closed_balances_df, _build_features(), F.col("was_collected")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RecoveryModel":
        """Load the latest model saved at `location`."""
        return cls(
            LogisticModel.read(spark, Publication(spark, location).current_folder())
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to `location`, replacing any previous version."""
        Publication(spark, location).replace(partial(self.regression.write, spark))

    def score(self, balances_df: DataFrame) -> DataFrame:
        """Add a non-null `predicted_score` between 0 and 1."""
        score = sigmoid(self.regression.log_odds(_build_features()))
        return balances_df.withColumn("predicted_score", F.round(score, SCORE_PLACES))


def _build_features() -> dict[str, Column]:
    return {
        "age": bucketize(F.col("days_outstanding"), _AGE_BANDS),
        "size": bucketize(F.col("balance_amount"), _BALANCE_BANDS),
        "lob": F.col("lob"),
        "state": F.col("state"),
    }
